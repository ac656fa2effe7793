"""Predefined queries over a data directory, each a function of ``(spark, data_dir)``.

A data directory contains the tables in ``sources.schemas`` as ``<name>.parquet``. Queries that
write output use a new directory under ``spark.checkpoint.dir``; call the job directly to choose
the location. Queries expressible in plain SQL have a DuckDB equivalent in ``sql/<query>.sql``.
"""
