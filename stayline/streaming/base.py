"""Base classes and helpers for micro-batch processing and incremental aggregation.

Records can arrive weeks late and must still be counted, so no watermark could safely evict them
from Spark's state store. Jobs keep their state in queryable, compacted ``ChangeLog`` tables
instead. Spark's checkpoint tracks which files have been read. Replaying a micro-batch after a
failure is idempotent because it upserts the same keys. Each batch reads only the pages of stored
state that contain its customers or dates.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    floor,
    greatest,
    inline,
    lit,
    log2,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from stayline.functions.numbers import finite, sum_or_zero
from stayline.operators.reshape import union_all
from stayline.sources.changelog import ChangeLog
from stayline.sources.versions import VersionedFolder
from stayline.sources.workspace import materialize, short_lived

SCALE_COLUMN = "unit"

_RETAINED_VERSIONS = 10


class MicroBatchJob(ABC):
    """Base class for jobs that apply each micro-batch to tables under a common path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def prepare(self) -> None:
        """Write the job's initial state, if any. Called before every start."""

    @abstractmethod
    def apply(self, batch: DataFrame) -> None:
        """Process one micro-batch. Must be idempotent, including after a partial failure."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the stored result."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query, triggering every ``interval`` or else with ``availableNow``."""

        def process_batch(batch: DataFrame, _: int) -> None:
            with short_lived(self.spark):
                self.apply(batch)

        self.prepare()
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            stream.writeStream.foreachBatch(process_batch)
            .option("checkpointLocation", f"{self.path}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def drain(self, stream: DataFrame) -> DataFrame:
        """Process all available data and return the stored result."""
        self.start(stream).awaitTermination()
        return self.read()


class IncrementalTotalsJob(MicroBatchJob):
    """Base class for jobs that incrementally maintain totals over a change log.

    Existing entries affected by a batch are aggregated with and without it, and the delta is added
    to the stored totals. Each published version is tagged with the log position it reflects, so a
    failure between the log and report writes neither drops nor double-counts a batch.
    """

    def __init__(
        self, spark: SparkSession, path: str, log: ChangeLog, group_cols: Sequence[str]
    ) -> None:
        super().__init__(spark, path)
        self.log = log
        self.group = list(group_cols)
        self._totals = VersionedFolder(spark, f"{path}/report")

    @abstractmethod
    def entries_of(self, batch: DataFrame) -> DataFrame:
        """Convert a micro-batch to change log entries."""

    @abstractmethod
    def related(self, existing: DataFrame, incoming: DataFrame) -> DataFrame:
        """Return existing entries that incoming ones may duplicate, replace or otherwise affect."""

    @abstractmethod
    def totals_of(self, entries: DataFrame) -> DataFrame:
        """Aggregate log entries, which may contain duplicates.

        Output columns must be, in order: grouping keys, ``SCALE_COLUMN``, a row count, other sums.
        """

    @abstractmethod
    def figures(self) -> list[Column]:
        """Return the aggregate expressions that compute report metrics from the per-scale sums."""

    def apply(self, batch: DataFrame) -> None:
        self.log.upsert(self.entries_of(batch))
        self.refresh()
        self.log.compact_if_due()

    def read(self) -> DataFrame:
        if not self._totals.versions():
            return (
                self.totals_of(self.log.entries())
                .groupBy(*self.group)
                .agg(*self.figures())
            )
        return self.spark.read.parquet(self._totals.current().path).drop("sums")

    def refresh(self) -> None:
        """Update the stored report to the latest log position."""
        position = self.log.position
        versions = self._totals.versions()
        if not versions:
            totals = self.totals_of(self.log.entries())
        elif int(versions[-1].tag) < position:
            report = self.spark.read.parquet(versions[-1].path)
            stored_totals = report.select(*self.group, inline("sums"))
            totals = self._corrected(
                stored_totals, *self.log.split_at(int(versions[-1].tag))
            )
        else:
            return
        sums = collect_list(struct(*totals.columns[len(self.group) :])).alias("sums")
        with self._totals.publish(str(position)) as version_path:
            totals.groupBy(*self.group).agg(*self.figures(), sums).write.parquet(
                version_path
            )
        self._totals.discard_own_before(
            self._totals.current().number - _RETAINED_VERSIONS
        )

    def _corrected(
        self, totals: DataFrame, existing: DataFrame, incoming: DataFrame
    ) -> DataFrame:
        affected = materialize(self.related(existing, incoming))
        sum_cols = totals.columns[len(self.group) + 1 :]
        retracted = self.totals_of(affected).withColumns(
            {name: -col(name) for name in sum_cols}
        )
        return (
            union_all(
                [totals, retracted, self.totals_of(affected.unionByName(incoming))]
            )
            .groupBy(*self.group, SCALE_COLUMN)
            .agg(*(F.sum(name).alias(name) for name in sum_cols))
            .where(col(sum_cols[0]) > 0)
        )


def scale_factor(amount_col: str) -> Column:
    """Return the power-of-two divisor for an amount: 1 unless it is too large for a decimal sum.

    Sums are grouped by scale factor, so a very large amount causes no overflow and leaves no
    rounding error after it is retracted.
    """
    exponent = log2(greatest(F.abs(finite(col(amount_col))), lit(2.0**16))) - 16
    return F.pow(2.0, 32 * floor(exponent / 32))


def exact_sum(amount: Column) -> Column:
    """Sum scaled amounts as decimals to avoid floating-point drift across incremental updates."""
    return sum_or_zero((amount / col(SCALE_COLUMN)).try_cast("decimal(38, 12)"))


def combine_scaled_sums(sum_col: str) -> Column:
    """Multiply each partial sum by its scale factor and aggregate them into a single total."""
    return F.sum(col(sum_col).cast("double") * col(SCALE_COLUMN))
