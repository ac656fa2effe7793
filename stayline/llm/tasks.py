"""Helpers for running this package's Arrow and NumPy code in Spark tasks."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from importlib.resources import files as package_files
from importlib.resources.abc import Traversable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from stayline.llm.texts import CHUNK_BYTES, iter_chunk_bounds
from stayline.llm.worker_memory import release_memory
from stayline.sources.files import write_bytes
from stayline.sources.workspace import new_workspace_path

Batches = Iterator[pa.RecordBatch]

_BYTES_PER_ROW = 256
_PACKAGE_NAME = "stayline"
_ship_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: pa.Schema
) -> DataFrame:
    """Apply ``func`` to each partition. It must yield record batches that match ``schema``."""
    ship_library(df.sparkSession)

    def apply_and_release_memory(batches: Batches) -> Batches:
        yield from func(batches)
        release_memory()

    return df.mapInArrow(apply_and_release_memory, from_arrow_schema(schema))


def map_texts(
    text_col: Column | str,
    func: Callable[[pa.Array], pa.Array],
    return_type: pa.DataType,
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF that returns one value per row.

    ``func`` receives chunks of a few megabytes, with nulls replaced by empty strings.
    """
    ship_library(SparkSession.active())

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        results = [
            func(texts[start:end].fill_null(""))
            for start, end in iter_chunk_bounds(texts)
        ]
        release_memory()
        return pa.chunked_array(results, return_type).combine_chunks()

    return arrow_udf(apply_in_chunks, from_arrow_type(return_type))(text_col)


def iter_text_chunks(
    batches: Batches, max_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Yield size-bounded chunks of rows, each with its ``text`` column (nulls as empty strings)."""
    for batch in batches:
        for start, end in iter_chunk_bounds(batch["text"], max_bytes):
            chunk = batch[start:end]
            yield chunk, chunk["text"].fill_null("")


def rows_to_batches(rows: Iterable[tuple], schema: pa.Schema) -> Batches:
    """Group Python rows into record batches with at most a few megabytes of binary values each."""
    row_iter = iter(rows)
    while True:
        buffer, buffered_bytes = [], 0
        for row in row_iter:
            buffer.append(row)
            buffered_bytes += _BYTES_PER_ROW + sum(
                len(value) for value in row if isinstance(value, bytes)
            )
            if buffered_bytes >= CHUNK_BYTES:
                break
        if not buffer:
            return
        yield pa.RecordBatch.from_struct_array(pa.array(buffer, pa.struct(schema)))


def ship_library(spark: SparkSession) -> None:
    """Make the library importable on all current and future executors, once per application."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids:
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for name, module in _iter_modules(
                package_files(_PACKAGE_NAME), _PACKAGE_NAME
            ):
                archive.writestr(name, module.read_bytes())
        path = f"{new_workspace_path(spark, _PACKAGE_NAME)}.zip"
        write_bytes(spark, path, zip_buffer.getvalue())
        sc.addPyFile(path)
        _shipped_app_ids.add(sc.applicationId)


def _iter_modules(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, Traversable]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_modules(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry
