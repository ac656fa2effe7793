"""Batch and streaming readers for Parquet tables."""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from stayline.sources import files
from stayline.sources.schemas import TABLE_SCHEMAS

_BATCH_BYTES_PER_CORE = 2**30


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or directory under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir``, using its declared schema if it has one."""
    reader = (
        spark.read.schema(TABLE_SCHEMAS[name]) if name in TABLE_SCHEMAS else spark.read
    )
    return reader.parquet(table_path(data_dir, name))


def create_small_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so reading it requires no Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def stream_reader(
    spark: SparkSession, batch_bytes: int | None = None
) -> DataStreamReader:
    """Return a reader that limits micro-batch size. The default scales with cluster parallelism."""
    max_bytes = (
        batch_bytes or _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    )
    return spark.readStream.option("maxBytesPerTrigger", max_bytes)


def stream_parquet(
    spark: SparkSession, path: str, schema: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream Parquet files from ``path``, reading about ``batch_bytes`` per micro-batch."""
    if files.is_file(spark, path):
        # The file source requires a directory or glob, so express a single file as a glob.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    return stream_reader(spark, batch_bytes).schema(schema).parquet(path)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a table from ``data_dir`` using its declared schema."""
    return stream_parquet(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])
