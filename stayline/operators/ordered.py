"""Ranks, running totals, lag and lead over groups of any size.

A standard window sorts each group in one task. These operators range-partition the rows, run the
window within each partition, and propagate summaries across partition boundaries. Only groups that
span a boundary need a summary, so at most two rows per partition are broadcast. The results match
those of a standard window.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    floor,
    lag,
    lit,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from stayline.functions.draws import hash_uniform
from stayline.operators.balance import random_bucket_count
from stayline.sources.tables import create_small_df
from stayline.sources.workspace import materialize

SortOrder = Sequence[Column | str]

_SLICE, _GROUP = _PART = ["_slice", "_group"]


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order: SortOrder,
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add a running total (``name``) and a group total (``name_total``) for each amount.

    Args:
        df: Input rows, which are materialized eagerly.
        group_cols: Columns to group by; null is a valid group key.
        order: Sort keys, which must be unique within each group.
        amounts: Non-null expressions to sum, keyed by output column name.
    """
    partitioned = _range_partition(df, group_cols, order)
    sums = partitioned.groupBy(*_PART).agg(
        *(F.sum(value).alias(n) for n, value in amounts.items())
    )
    group_window = Window.partitionBy(_GROUP)
    preceding_window = group_window.orderBy(_SLICE).rowsBetween(
        Window.unboundedPreceding, -1
    )
    summaries = sums.select(
        *_PART,
        *(F.sum(name).over(preceding_window).alias(name) for name in amounts),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in amounts),
        (count("*").over(group_window) > 1).alias("_is_cut"),
    )
    local_window = Window.partitionBy(*_PART).orderBy(*order)
    running_window = local_window.rowsBetween(Window.unboundedPreceding, 0)
    full_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = {}
    for name, value in amounts.items():
        totals[name] = coalesce(name, lit(0)) + F.sum(value).over(running_window)
        totals[f"{name}_total"] = coalesce(
            f"{name}_total", F.sum(value).over(full_window)
        )
    return (
        _join_partition_summaries(partitioned, summaries.where("_is_cut"))
        .withColumns(totals)
        .drop(*_PART, "_is_cut")
    )


def with_rank(df: DataFrame, group_cols: Sequence[str], order: SortOrder) -> DataFrame:
    """Add each row's 1-based ``rank`` within its group, and the ``group_size``."""
    ranked = with_running_totals(df, group_cols, order, {"rank": lit(1)})
    return ranked.withColumnRenamed("rank_total", "group_size")


def with_random_rank(df: DataFrame, key: str, seed: int, purpose: str) -> DataFrame:
    """Add a pseudorandom ``rank`` determined only by the unique key, the seed and the purpose.

    A uniform hash already gives balanced buckets, so no sampling or materialization is needed.
    """
    spark = df.sparkSession
    rand = hash_uniform(key, seed, purpose)
    bucketed = df.withColumn(_SLICE, floor(rand * random_bucket_count(spark)))
    bucket_sizes = dict(sorted(bucketed.groupBy(_SLICE).count().collect()))
    offset_rows = zip(bucket_sizes, accumulate(bucket_sizes.values(), initial=0))
    offsets = create_small_df(spark, offset_rows, f"{_SLICE} bigint, rank bigint")
    rank = col("rank") + row_number().over(
        Window.partitionBy(_SLICE).orderBy(rand, key)
    )
    return (
        bucketed.join(broadcast(offsets), _SLICE).withColumn("rank", rank).drop(_SLICE)
    )


def with_lag(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    column: str,
    name: str,
) -> DataFrame:
    """Add the previous row's ``column`` value as ``name``; null for each group's first row."""
    return _with_adjacent_value(
        _range_partition(df, group_cols, order), order, column, name, back=1
    )


def with_lead(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    column: str,
    name: str,
) -> DataFrame:
    """Add the next row's ``column`` value as ``name``; null for each group's last row."""
    return _with_adjacent_value(
        _range_partition(df, group_cols, order), order, column, name, back=-1
    )


def top_n(df: DataFrame, order: SortOrder, n: int) -> DataFrame:
    """Return the first ``n`` rows, ranked in ``place``. Each task emits only its local top ``n``."""
    rank = row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(n).select(rank.alias("place"), "*")


def with_range_partition_id(df: DataFrame, order: SortOrder, name: str) -> DataFrame:
    """Range-partition the rows by ``order`` and add the partition id as ``name``.

    The bounds are sampled, so materialize the result if several consumers need the same ids.
    """
    return df.repartitionByRange(*order).withColumn(name, spark_partition_id())


def _with_adjacent_value(
    partitioned: DataFrame, order: Sequence[str], column: str, name: str, back: int
) -> DataFrame:
    boundary_agg = max_by if back > 0 else min_by
    boundaries = partitioned.groupBy(*_PART).agg(
        boundary_agg(column, struct(*order)).alias(name)
    )
    group_window = Window.partitionBy(_GROUP).orderBy(_SLICE)
    summaries = boundaries.withColumn(name, lag(name, back).over(group_window)).where(
        col(name).isNotNull()
    )
    local_window = Window.partitionBy(*_PART).orderBy(*order)
    is_boundary = lag(_SLICE, back).over(local_window).isNull()
    adjacent = when(is_boundary, col(name)).otherwise(
        lag(column, back).over(local_window)
    )
    return (
        _join_partition_summaries(partitioned, summaries)
        .withColumn(name, adjacent)
        .drop(*_PART)
    )


def _range_partition(
    df: DataFrame, group_cols: Sequence[str], order: SortOrder
) -> DataFrame:
    # Structs compare equal on null fields, so joins on this column keep the null groups.
    grouped = df.withColumn(_GROUP, struct(*group_cols) if group_cols else lit(0))
    return materialize(with_range_partition_id(grouped, [*group_cols, *order], _SLICE))


def _join_partition_summaries(
    partitioned: DataFrame, summaries: DataFrame
) -> DataFrame:
    """Broadcast-join the cross-partition summaries, keeping one range partition per task."""
    num_partitions = max(partitioned.rdd.getNumPartitions(), 1)
    return partitioned.join(broadcast(summaries), _PART, "left").repartitionById(
        num_partitions, _SLICE
    )
