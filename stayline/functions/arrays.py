"""Helpers for building array columns from row-level expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, array_remove, lit, when


def names_where(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in order. Names must be non-empty."""
    # ``array_compact`` would also work, but disables codegen for every condition.
    names = [
        when(condition, name).otherwise("") for name, condition in conditions.items()
    ]
    return array_remove(array(lit(""), *names), "")
