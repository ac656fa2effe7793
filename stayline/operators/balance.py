"""Parallelism helpers for repartitioning small inputs and running independent jobs concurrently."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_SLICES_PER_TASK = 16
_MAX_RANDOM_BUCKETS = 2**16


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def random_bucket_count(spark: SparkSession) -> int:
    """Return the number of random buckets: several per partition, but few enough to collect."""
    return min(_SLICES_PER_TASK * shuffle_partitions(spark), _MAX_RANDOM_BUCKETS)


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition a scanned or materialized DataFrame across all cores if its parallelism is low.

    Call this before expensive per-row work. The splits of just a few files do not count: a Parquet
    row group is read by one task, however many splits it spans.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    is_well_partitioned = (
        df.rdd.getNumPartitions() > cores or len(df.inputFiles()) * 2 > cores
    )
    return df if is_well_partitioned else df.repartition(cores)


def map_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int,
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool, using the caller's job group and context."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run a few independent steps with ``map_concurrently`` and return their results in order."""
    return map_concurrently(spark, lambda step: step(), steps, len(steps))


class WeightedSemaphore:
    """A semaphore that admits threads in arrival order while their total weight is within capacity."""

    def __init__(self) -> None:
        self._queue = threading.Lock()
        self._change = threading.Condition()
        self._taken = 0

    @contextmanager
    def taking(self, weight: int, capacity: int) -> Iterator[None]:
        """Wait for ``weight`` permits and hold them until exit. Requests over capacity run alone."""
        with self._queue, self._change:
            self._change.wait_for(
                lambda: not self._taken or self._taken + weight <= capacity
            )
            self._taken += weight
        try:
            yield
        finally:
            with self._change:
                self._taken -= weight
                self._change.notify()
