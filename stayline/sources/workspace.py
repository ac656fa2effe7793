"""Checkpoints and temporary tables, kept in shared storage to survive executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession

from stayline.session import session_settings
from stayline.sources import files

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_setup_lock = threading.Lock()
_scoped_paths: ContextVar[list[str] | None] = ContextVar("made_in_block", default=None)


def get_workspace_dir(spark: SparkSession) -> str:
    """The application's folder under ``spark.checkpoint.dir``.

    Only a local master may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            configured_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None)
            sc.setCheckpointDir(configured_dir or _create_local_temp_dir(sc.master))
    return sc.getCheckpointDir()


def _create_local_temp_dir(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    return tempfile.mkdtemp(prefix="stayline-")


def new_workspace_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared workspace directory."""
    return f"{get_workspace_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def with_shuffle_cleanup(frame: DataFrame) -> DataFrame:
    """Return a DataFrame for a single action, after which Spark deletes its shuffle files.

    The files would otherwise remain until their shuffle dependencies are garbage-collected.
    """
    with session_settings(frame.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return frame.select("*")


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to truncate its lineage.

    Partitions and their row order are preserved. Upstream shuffle files are released immediately.
    """
    return _checkpoint(with_shuffle_cleanup(frame))


def _checkpoint(frame: DataFrame) -> DataFrame:
    get_workspace_dir(frame.sparkSession)
    checkpointed = frame.checkpoint()
    if (paths := _scoped_paths.get()) is not None:
        paths.append(
            checkpointed._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
        )
    return checkpointed


def materialize_with_counts(
    frame: DataFrame, *counts: Column
) -> tuple[DataFrame, list[int]]:
    """Materialize a DataFrame and compute the given count aggregates in the same pass."""
    # An Observation would make the session unserializable, and MLlib models reference the session.
    observed = frame.observe(
        "counts", *(count.alias(f"_{i}") for i, count in enumerate(counts))
    )
    observed = with_shuffle_cleanup(observed)
    checkpointed = _checkpoint(observed)
    metrics = observed._jdf.queryExecution().observedMetrics().apply("counts")
    return checkpointed, [metrics.getLong(i) for i in range(len(counts))]


@contextmanager
def short_lived(spark: SparkSession) -> Iterator[None]:
    """Delete checkpoints created in the block on exit. Their DataFrames must not be used later."""
    paths: list[str] = []
    token = _scoped_paths.set(paths)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        for path in paths:
            _delete_owned_dir(spark, path)


def _delete_owned_dir(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = files.resolve_hadoop_path(spark, path)
    file_system.delete(hadoop_path, True)


class ScratchSpace:
    """Context manager for temporary tables that are deleted on exit.

    Each instance uses its own directory. Results needed after the ``with`` block must be written
    elsewhere or passed to ``materialize`` inside the block.
    """

    def __init__(self, spark: SparkSession, prefix: str) -> None:
        self._spark = spark
        self._folder = new_workspace_path(spark, prefix)

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_: object) -> None:
        _delete_owned_dir(self._spark, self._folder)

    def new_path(self) -> str:
        """Return a unique path in the scratch directory, which is deleted on exit."""
        return f"{self._folder}/{uuid.uuid4().hex[:12]}"

    def store(self, frame: DataFrame) -> DataFrame:
        """Write a DataFrame to Parquet and read it back for size statistics and column pruning.

        Upstream shuffle files are released immediately.
        """
        path = self.new_path()
        with session_settings(self._spark, _SHUFFLE_CLEANUP_CONF):
            frame.write.parquet(path)
        return self._spark.read.schema(frame.schema).parquet(path)
