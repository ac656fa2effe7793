"""Exact stratified folds and holdout splits that avoid shuffling the full dataset.

Sampling each class by a fraction gives the requested sizes only in expectation. Instead, a seeded
hash orders the rows of each class randomly, and two scans of the key and label columns find the
exact boundary rows. Each row is then assigned by comparing it with those boundaries, so split
sizes are exact and independent of input order and file layout.

The key must be unique and the label must be 0 or 1.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, floor, lit, row_number

from stayline.functions.draws import hash_uniform
from stayline.operators.balance import random_bucket_count


def with_stratified_folds(
    df: DataFrame, key: str, label: str, num_folds: int, seed: int
) -> DataFrame:
    """Add a zero-based ``fold_no``. Within each class, fold sizes differ by at most one row."""
    if num_folds < 2:
        raise ValueError("cross-validation needs at least two folds")
    order = _StratifiedRandomOrder(df, key, label, hash_uniform(key, seed, "fold"))
    split_offsets = [
        [size * fold // num_folds for fold in range(1, num_folds)]
        for size in order.class_sizes
    ]
    return df.withColumn("fold_no", order.cuts_passed(split_offsets))


def with_stratified_holdout(
    df: DataFrame, key: str, label: str, test_share: float, seed: int
) -> DataFrame:
    """Add ``is_test``, true for ``test_share`` of the rows, with the row count rounded up.

    The test set preserves the class proportions as closely as rounding allows.
    """
    if not 0 < test_share < 1:
        raise ValueError("test_share must lie between 0 and 1")
    order = _StratifiedRandomOrder(df, key, label, hash_uniform(key, seed, "holdout"))
    negatives, positives = order.class_sizes
    test_size = math.ceil(Fraction(str(test_share)) * (negatives + positives))
    test_positives = round(
        Fraction(test_size * positives, max(negatives + positives, 1))
    )
    split_offsets = [[test_size - test_positives], [test_positives]]
    return df.withColumn("is_test", order.cuts_passed(split_offsets) == 0)


class _StratifiedRandomOrder:
    """An ordering of each class's rows by a seeded random value, with ties broken by key.

    Rows are bucketed by the random value and counted; only buckets that contain a split boundary
    are sorted.
    """

    def __init__(
        self, df: DataFrame, key: str, label: str, random_value: Column
    ) -> None:
        num_buckets = random_bucket_count(df.sparkSession)
        self._key = col(key)
        self._label = col(label)
        self._draw = random_value
        self._lots = df.select(
            self._label, floor(random_value * num_buckets), random_value, self._key
        ).toDF("label", "slice_no", "draw", "key")
        counts = np.zeros((2, num_buckets + 1), np.int64)
        for label_value, bucket_id, count in (
            self._lots.groupBy("label", "slice_no").count().collect()
        ):
            counts[label_value, bucket_id + 1] = count
        self._rows_before = counts.cumsum(axis=1)

    @property
    def class_sizes(self) -> list[int]:
        """The row counts for labels 0 and 1."""
        return self._rows_before[:, -1].tolist()

    def cuts_passed(self, split_offsets: Sequence[Sequence[int]]) -> Column:
        """Return each row's split index: the number of boundaries at or before it.

        ``split_offsets[label]`` lists the boundaries of that class as zero-based row offsets.
        """
        boundaries = [
            self._spot_after(label, offset)
            for label, size in enumerate(self.class_sizes)
            for offset in split_offsets[label]
            if offset < size
        ]
        split_index = lit(0)
        for label, random_value, key in self._lots_at(boundaries):
            is_at_or_after = (self._draw > random_value) | (
                (self._draw == random_value) & (self._key >= key)
            )
            split_index += ((self._label == label) & is_at_or_after).cast("int")
        return split_index

    def _spot_after(self, label: int, offset: int) -> tuple[int, int, int]:
        """Return the label, bucket ID and one-based rank in the bucket of the row at ``offset``."""
        bucket_offsets = self._rows_before[label]
        bucket_id = int(bucket_offsets.searchsorted(offset, side="right")) - 1
        return label, bucket_id, offset - int(bucket_offsets[bucket_id]) + 1

    def _lots_at(
        self, boundaries: Sequence[tuple[int, int, int]]
    ) -> list[tuple[int, float, object]]:
        if not boundaries:
            return []
        _, bucket_ids, ranks = zip(*boundaries)
        bucket_window = Window.partitionBy("label", "slice_no").orderBy("draw", "key")
        rows = (
            self._lots.where(col("slice_no").isin(*bucket_ids))
            .withColumn("place", row_number().over(bucket_window))
            .where(col("place").isin(*ranks))
            .collect()
        )
        sort_keys = {
            (row.label, row.slice_no, row.place): (row.draw, row.key) for row in rows
        }
        return [(boundary[0], *sort_keys[boundary]) for boundary in boundaries]
