"""A merge-on-read Parquet table that supports upserts by key without a full rewrite per batch."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, xxhash64
from pyspark.sql.types import StructType

from stayline.operators.joins import LookupTable
from stayline.operators.reshape import latest_per_key
from stayline.sources import files
from stayline.sources.versions import FULL_SNAPSHOT, Version, VersionedFolder

BATCHES_BEFORE_COMPACTION = 32

_MOST_BATCHES = 1024
_GROWTH_BEFORE_COMPACTION = 0.25
_CHANGES = "changes"
_SHELF = "shelf_no"
_MOST_SHELVES_NAMED = 512
_PAGE_ROWS = 1024


class ChangeLog:
    """A snapshot plus later change batches, merged on read to the latest row per key.

    The cost of an upsert scales with the batch size, not the table size. Precedence is set by
    ``order`` rather than arrival time, so batches may arrive late, overlap or be replayed after a
    restart. A delete is a tombstone row that readers filter out. Tombstones must be retained, or
    a late-arriving older update would restore the deleted key.

    Args:
        spark: The Spark session.
        path: The table location.
        schema: The table schema.
        key: The primary key columns.
        order: The columns that determine the latest row for a key. If empty, rows with the same
            key are assumed to be exact duplicates.
        shelf: An integer bucket expression shared by rows that are read together, such as a day
            or a customer hash. Files are sorted by it, so a read filtered to a batch's buckets
            with ``shelves_of`` can skip the other Parquet pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str],
        order: Sequence[str] = (),
        shelf: Column | None = None,
    ) -> None:
        self._spark = spark
        self._folder = VersionedFolder(spark, path)
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._key = list(key)
        self._order = list(order)
        self._shelf = shelf
        self._size_of = cache(partial(files.size_of, spark))

    @property
    def position(self) -> int:
        """The latest version number, or 0 if nothing has been written."""
        return max((version.number for version in self._folder.versions()), default=0)

    def start_from(self, df: DataFrame) -> None:
        """Write the initial snapshot if no version exists. ``df`` must have one row per key."""
        if self.position == 0:
            self._write(df, FULL_SNAPSHOT)

    def upsert(self, df: DataFrame) -> DataFrame:
        """Deduplicate and atomically upsert a batch, returning the rows written."""
        return self.upsert_unique(self.resolve(df))

    def upsert_unique(self, df: DataFrame) -> DataFrame:
        """Upsert a batch that already has one row per key, skipping the deduplication shuffle."""
        return self._write(df, _CHANGES)

    def resolve(self, df: DataFrame) -> DataFrame:
        """Keep the latest row per key, or drop exact duplicates if ``order`` is empty."""
        return (
            latest_per_key(df, self._key, self._order) if self._order else df.distinct()
        )

    def read(self) -> DataFrame:
        """Read the current table state, with one row per key.

        If the set of changed keys is small enough to broadcast, unchanged snapshot rows are not
        shuffled.
        """
        active_versions = self._live()
        if len(active_versions) <= 1:
            return self._scan(active_versions)
        if active_versions[0].tag == FULL_SNAPSHOT:
            snapshot_df = self._scan(active_versions[:1])
            changes_df = self._scan(active_versions[1:])
            # Hashing makes the join null-safe; collisions only add rows to the deduplication step.
            key_hash = xxhash64(*self._key).alias("key_hash")
            changed_keys = LookupTable(
                changes_df.select(key_hash).distinct(), ["key_hash"]
            )
            if changed_keys.is_small:
                unmatched_df, matched_df = (
                    changed_keys.join_to(snapshot_df.select("*", key_hash), how).drop(
                        "key_hash"
                    )
                    for how in ("left_anti", "left_semi")
                )
                return unmatched_df.unionByName(
                    self.resolve(matched_df.unionByName(changes_df))
                )
        return self.resolve(self._scan(active_versions))

    def entries(self, bucket_filter: Column | None = None) -> DataFrame:
        """Read the stored rows without deduplicating, optionally filtered by bucket."""
        return self._scan(self._live(), bucket_filter)

    def shelves_of(self, df: DataFrame) -> Column:
        """Build a filter for the buckets in ``df``, using a min/max range if there are too many."""
        buckets_df = df.select(self._shelf.cast("long").alias(_SHELF))
        bucket_ids = sorted(
            bucket_id
            for (bucket_id,) in buckets_df.distinct().take(_MOST_SHELVES_NAMED + 1)
        )
        if len(bucket_ids) > _MOST_SHELVES_NAMED:
            return col(_SHELF).between(
                *buckets_df.agg(F.min(_SHELF), F.max(_SHELF)).first()
            )
        return expr(_build_bucket_predicate(bucket_ids) if bucket_ids else "false")

    def split_at(self, version_number: int) -> tuple[DataFrame, DataFrame]:
        """Return the entries up to and including ``version_number``, and the changes after it.

        The earlier entries are filtered to the buckets affected by the later changes. The later
        batches must not have been compacted into a snapshot.
        """
        active_versions = self._live()
        new_versions = [
            v
            for v in active_versions
            if v.tag == _CHANGES and v.number > version_number
        ]
        changes_df = self._scan(new_versions)
        return (
            self._scan(
                sorted(set(active_versions) - set(new_versions)),
                self.shelves_of(changes_df),
            ),
            changes_df,
        )

    def compact_if_due(self) -> None:
        """Compact the table into a new snapshot, clustered by bucket, once enough batches exist.

        For a large snapshot, compaction is deferred until the batches reach a set fraction of its
        size or exceed the batch limit. This keeps rewrite cost proportional to the data upserted.
        """
        active_versions = self._live()
        if len(active_versions) <= BATCHES_BEFORE_COMPACTION:
            return
        base_size, *batch_sizes = (self._size_of(v.path) for v in active_versions)
        if (
            sum(batch_sizes) >= base_size * _GROWTH_BEFORE_COMPACTION
            or len(active_versions) > _MOST_BATCHES
        ):
            merged_df = self.read()
            self._write(
                merged_df if self._shelf is None else self._by_shelf(merged_df),
                FULL_SNAPSHOT,
            )
            snapshot_numbers = [
                v.number for v in self._folder.versions() if v.tag == FULL_SNAPSHOT
            ]
            # Retain the previously active versions for in-flight readers.
            self._folder.discard_own_before(max(snapshot_numbers[:-1], default=0))

    def _live(self) -> list[Version]:
        versions = self._folder.versions()
        snapshot_number = max(
            (v.number for v in versions if v.tag == FULL_SNAPSHOT), default=0
        )
        return [v for v in versions if v.number >= snapshot_number]

    def _by_shelf(self, df: DataFrame) -> DataFrame:
        return df.repartitionByRange(self._shelf, *self._key)

    def _write(self, df: DataFrame, tag: str) -> DataFrame:
        df = df.select(*self._schema.names)
        if self._shelf is None:
            writer = df.write
        else:
            sorted_df = df.withColumn(
                _SHELF, self._shelf.cast("long")
            ).sortWithinPartitions(_SHELF)
            writer = sorted_df.write.option("parquet.page.row.count.limit", _PAGE_ROWS)
        with self._folder.publish(tag) as version_path:
            writer.parquet(version_path)
        return self._spark.read.schema(self._schema).parquet(version_path)

    def _scan(
        self, versions: Sequence[Version], bucket_filter: Column | None = None
    ) -> DataFrame:
        storage_schema = StructType([*self._schema]).add(_SHELF, "long")
        df = self._spark.read.schema(storage_schema).parquet(
            *(v.path for v in versions)
        )
        # Always include rows written without a bucket ID, since they could belong to any bucket.
        predicate = (
            lit(True) if bucket_filter is None else bucket_filter | col(_SHELF).isNull()
        )
        return df.where(predicate).drop(_SHELF)


def _build_bucket_predicate(numbers: Sequence[int]) -> str:
    """Build a SQL predicate, structured as a binary search tree, from ascending bucket IDs.

    With a long IN list, Parquet would prune pages using only the list's minimum and maximum.
    """
    if len(numbers) == 1:
        return f"{_SHELF} = {numbers[0]}"
    lower = numbers[: len(numbers) // 2]
    upper = numbers[len(numbers) // 2 :]
    return (
        f"({_SHELF} <= {lower[-1]} AND {_build_bucket_predicate(lower)}"
        f" OR {_SHELF} >= {upper[0]} AND {_build_bucket_predicate(upper)})"
    )
