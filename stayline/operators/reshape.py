"""Helpers for deduplicating by key, unpivoting columns and filling in missing report rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, explode, lit, max_by, min_by, struct


def latest_per_key(
    df: DataFrame, key_columns: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key.

    Uses an aggregate instead of a window: partial aggregation means that even a heavily skewed
    key shuffles only one row per task.
    """
    return _select_row_per_key(df, key_columns, order_by, max_by)


def earliest_per_key(
    df: DataFrame, key_columns: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the smallest ``order_by`` values for each key; see ``latest_per_key``."""
    return _select_row_per_key(df, key_columns, order_by, min_by)


def _select_row_per_key(
    df: DataFrame,
    key_columns: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    value_struct = struct(*(name for name in df.columns if name not in key_columns))
    deduplicated_df = df.groupBy(*key_columns).agg(
        agg_func(value_struct, struct(*order_by)).alias("_row")
    )
    return deduplicated_df.select(*key_columns, "_row.*").select(*df.columns)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All inputs must have the same columns."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def unpivot_columns(
    df: DataFrame,
    id_columns: Sequence[Column | str],
    values: Mapping[str, Column],
    name_column: str,
    value_column: str,
) -> DataFrame:
    """Unpivot ``values`` to long format as strings, so one scan can serve many groupings."""
    string_columns = [
        value.cast("string").alias(name) for name, value in values.items()
    ]
    return df.unpivot(list(id_columns), string_columns, name_column, value_column)


def columns_by_name(columns: Sequence[str]) -> dict[str, Column]:
    """Map each column name to its ``Column``, for use with ``unpivot_columns``."""
    return {name: col(name) for name in columns}


def fill_missing_keys(
    report_df: DataFrame, key: str, values: Sequence[str | int]
) -> DataFrame:
    """Return one row per key in ``values``, filling missing rows with nulls. Keys must be unique."""
    keys_df = report_df.sparkSession.range(0, 1, 1, 1).select(
        explode(lit(list(values))).alias(key)
    )
    return keys_df.join(broadcast(report_df), key, "left")
