"""Look up predefined queries and their SQL equivalents by name."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from stayline.plans import (
    batch_jobs,
    churn,
    customer_value,
    data_checks,
    models,
    score_quality,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    batch_jobs,
    data_checks,
    churn,
    customer_value,
    score_quality,
    models,
    streams,
)
_SQL_DIR = files("stayline.plans") / "sql"


def all_queries() -> dict[str, Query]:
    """Return all predefined queries keyed by name, in module order."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def queries_with_sql() -> list[str]:
    """Return the sorted names of queries that have a SQL equivalent."""
    return sorted(
        file.name.removesuffix(".sql") for file in _SQL_DIR.iterdir() if file.is_file()
    )


def render_sql(name: str) -> str:
    """Render DuckDB SQL, expanding each ``{{name}}`` to another query or a ``sql/parts`` fragment."""
    sql_dir = _SQL_DIR if name in queries_with_sql() else _SQL_DIR / "parts"
    template = sql_dir.joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: render_sql(match[1]), template)
