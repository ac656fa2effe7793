"""Helpers for small files on any file system Spark supports (local, HDFS, object stores)."""

from __future__ import annotations

from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is a file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    # Fetch the listing from the JVM as one string to avoid several Py4J calls per entry.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        file_system.listStatus(hadoop_path)
    )
    listing = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        paths
    ).mkString("\n")
    return sorted(path.rpartition("/")[2] for path in listing.splitlines())


def size_of(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    return file_system.getContentSummary(hadoop_path).getLength()


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, including its scheme."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write bytes to a new file. Fails if the file exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(content)


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Write UTF-8 text to a new file. Fails if the file exists."""
    write_bytes(spark, path, text.encode())


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file as bytes."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file as UTF-8 text."""
    return read_bytes(spark, path).decode()


def rename_path(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. Fails if the target exists."""
    file_system, target_path = resolve_hadoop_path(spark, target)
    file_system.mkdirs(target_path.getParent())
    if file_system.exists(target_path) or not file_system.rename(
        resolve_hadoop_path(spark, source)[1], target_path
    ):
        raise OSError(f"cannot move {source} to {target}")
