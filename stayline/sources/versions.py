"""Versioned outputs with atomic replacement.

An in-place overwrite deletes the old data before writing the new, so a failure in between loses
both. Instead, each write goes to a new subdirectory and is committed by creating an empty marker
file of the same name in ``_published``. Readers use the highest published version number::

    customers/00000001_full_5f0c2a9d/
    customers/00000002_full_c41b77e0/
    customers/_published/00000001_full_5f0c2a9d
    customers/_published/00000002_full_c41b77e0

Concurrent writers to the same output are not supported.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stayline.sources import files

FULL_SNAPSHOT = "full"


@dataclass(frozen=True, order=True)
class Version:
    """A published version's sequence number, writer-supplied tag and directory."""

    number: int
    tag: str
    path: str


class VersionedFolder:
    """Manages the published versions of a single output."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path
        self._written: dict[int, str] = {}

    def versions(self) -> list[Version]:
        """Return all published versions, oldest first."""
        published = []
        for name in files.list_names(self._spark, f"{self._path}/_published"):
            number, tag, _ = name.split("_")
            published.append(Version(int(number), tag, f"{self._path}/{name}"))
        return sorted(published)

    def current(self) -> Version:
        """Return the latest published version."""
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"nothing has been published in {self._path}")
        return versions[-1]

    @contextmanager
    def publish(self, tag: str = FULL_SNAPSHOT) -> Iterator[str]:
        """Yield a new version path to write to, and publish it if the block succeeds."""
        number = max((version.number for version in self.versions()), default=0) + 1
        name = f"{number:08d}_{tag}_{uuid.uuid4().hex[:8]}"
        yield f"{self._path}/{name}"
        files.write_text(self._spark, f"{self._path}/_published/{name}")
        self._written[number] = name

    def discard_own_before(self, min_version: int) -> None:
        """Delete versions older than ``min_version``, but only those written by this instance."""
        for expired_number in [
            number for number in self._written if number < min_version
        ]:
            name = self._written.pop(expired_number)
            for path in (f"{self._path}/_published/{name}", f"{self._path}/{name}"):
                file_system, hadoop_path = files.resolve_hadoop_path(self._spark, path)
                file_system.delete(hadoop_path, True)


def current_version_path(spark: SparkSession, path: str) -> str:
    """Return the directory of an output's latest published version."""
    return VersionedFolder(spark, path).current().path


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Atomically replace a Parquet table and return a DataFrame backed by the new version."""
    with VersionedFolder(df.sparkSession, path).publish() as version_path:
        df.write.parquet(version_path)
    return df.sparkSession.read.schema(df.schema).parquet(version_path)


def read_stored_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table's latest published version, or ``path`` itself if there is none."""
    versions = VersionedFolder(spark, path).versions()
    return spark.read.parquet(versions[-1].path if versions else path)
