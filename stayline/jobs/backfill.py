"""Backfill point-in-time snapshots of customer features, labelled with later outcomes.

Features use only updates whose event time and arrival time both precede the snapshot cutoff,
which prevents data leakage during training.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, greatest, lit, size, trunc

from stayline.functions.arrays import names_where
from stayline.functions.customers import (
    has_churned,
    is_deletion,
    is_notice,
    numeric_features,
)
from stayline.functions.dates import utc_day
from stayline.modeling.encoding import Encoding
from stayline.operators.reshape import latest_per_key, union_all
from stayline.sources import files
from stayline.sources.schemas import UPDATE_ORDER
from stayline.sources.versions import VersionedFolder

_DATES_FILE = "_snapshot_dates.txt"


def build_labelled_snapshots(
    customers: DataFrame, updates: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Build a snapshot of active (not churned or deleted) customers as of 00:00 UTC on each date.

    The one-hot encoding is fitted on ``customers``, the initial extract for the change feed. The
    ``gave_notice`` label flags a cancellation notice in the snapshot's month, even if it arrived late.
    """
    all_dates = lit(sorted(set(dates)))
    key_cols = ["snapshot_date", "customer_id"]
    available_date = utc_day(greatest("changed_at", "received_at"))
    dated_df = updates.withColumn(
        "dates", F.filter(all_dates, lambda day: day > available_date)
    )
    # Deduplicate before exploding: of updates first visible in the same snapshot, only the latest matters.
    latest_df = latest_per_key(
        dated_df.where(size("dates") > 0), ["customer_id", "dates"], UPDATE_ORDER
    )
    history_df = latest_df.unionByName(customers.withColumn("dates", all_dates), True)
    as_of_df = latest_per_key(
        history_df.withColumn("snapshot_date", explode("dates")), key_cols, UPDATE_ORDER
    )

    month = trunc(utc_day("changed_at"), "month").alias("month")
    notices_df = updates.where(is_notice()).select(
        "customer_id", month, lit(1).alias("gave_notice")
    )
    active_df = as_of_df.where(~is_deletion() & ~has_churned())
    labelled_df = active_df.withColumn("month", trunc("snapshot_date", "month")).join(
        notices_df.distinct(), ["customer_id", "month"], "left"
    )
    indicators = sorted(
        Encoding.fit(customers).indicators, key=lambda indicator: indicator.name
    )
    return labelled_df.select(
        *key_cols,
        "update_id",
        *(expr.alias(name) for name, expr in numeric_features().items()),
        names_where(
            {indicator.name: indicator.value() == 1 for indicator in indicators}
        ).alias("indicators"),
        coalesce("gave_notice", lit(0)).alias("gave_notice"),
    )


def write_snapshots(
    customers: DataFrame, updates: DataFrame, dates: Sequence[date], path: str
) -> DataFrame:
    """Atomically overwrite the snapshots for ``dates`` and return the full stored table."""
    spark = customers.sparkSession
    with VersionedFolder(spark, path).publish() as version_dir:
        snapshots_df = build_labelled_snapshots(customers, updates, dates)
        snapshots_df.sortWithinPartitions("snapshot_date").write.parquet(version_dir)
        files.write_text(
            spark, f"{version_dir}/{_DATES_FILE}", "\n".join(map(str, dates))
        )
    return read_snapshots(spark, path)


def read_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest stored version of each snapshot date."""
    dfs, seen_dates = [], set()
    for version in reversed(VersionedFolder(spark, path).versions()):
        version_dates = files.read_text(spark, f"{version.path}/{_DATES_FILE}").split()
        if dates := set(map(date.fromisoformat, version_dates)) - seen_dates:
            dfs.append(
                spark.read.parquet(version.path).where(col("snapshot_date").isin(dates))
            )
            seen_dates |= dates
    if not dfs:
        raise FileNotFoundError(f"no snapshot has been stored in {path}")
    return union_all(dfs)
