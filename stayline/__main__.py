"""Entry point for ``python -m stayline`` and ``spark-submit``."""

from stayline.cli import main

if __name__ == "__main__":
    main()
