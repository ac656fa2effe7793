"""Store a corpus as compressed token ids with random access to individual documents.

A folder contains ``shards/*.zst`` and the Parquet table ``manifest``. Each shard is a seekable
Zstandard file with one frame per document. Token ids are little-endian and 16-bit, or 32-bit if the
vocabulary requires it. The shard metadata records that width and the document ids.

Each task attempt writes to unique file names, and only shards listed in the manifest are read. A
failed or duplicated task therefore leaves at most some orphaned files.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    monotonically_increasing_id,
    when,
    xxhash64,
)

from stayline.llm.corpus import select_id_and_text, deduplicate_by_id
from stayline.llm.seekable import FrameReader, FrameWriter
from stayline.llm.tasks import Batches, rows_to_batches, map_batches, iter_text_chunks
from stayline.llm.tokens import ENCODE_BYTES, get_encoder, read_tokenizer
from stayline.operators.balance import shuffle_partitions
from stayline.operators.joins import semi_join
from stayline.operators.ordered import with_running_totals
from stayline.sources import files
from stayline.sources.workspace import ScratchSpace

_DOCS_PER_SHARD = 2**18
_MANIFEST_SCHEMA = pa.schema(
    {"file": pa.string(), "n_docs": pa.int64(), "n_tokens": pa.int64()}
)
_DOCUMENT_FIELDS = {"doc_id": pa.int64(), "start": pa.int64(), "n_tokens": pa.int64()}
_INDEX_SCHEMA = pa.schema(
    _DOCUMENT_FIELDS | {"file": pa.string(), "frame_no": pa.int64()}
)
_TOKEN_SCHEMA = pa.schema(_DOCUMENT_FIELDS | {"token_ids": pa.binary()})


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_bytes: int = 256 * 2**20,
    level: int = 3,
) -> None:
    """Tokenize the documents and write their token ids in ascending ``doc_id`` order.

    A null or empty text is encoded as just ``end_id``. Rows are deduplicated by ``doc_id``, keeping
    the maximum text; rows with a null id sort first. Empty input produces an empty manifest.

    Args:
        docs: Documents with ``doc_id`` and ``text``; other columns are ignored.
        folder: A new or empty folder accessible to all executors, on an Arrow-supported filesystem.
        tokenizer_path: Path to a ``tokenizers`` JSON file.
        end_id: Token id appended to each document.
        shard_bytes: Target shard size. A shard is closed after the document that reaches it.
        level: The Zstandard compression level.
    """
    spark = docs.sparkSession
    tokenizer_json = read_tokenizer(tokenizer_path)
    if files.list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    uri = files.qualified_uri(spark, f"{folder}/shards")

    def encode_documents(batches: Batches) -> Iterator[tuple[int | None, np.ndarray]]:
        for chunk, texts in iter_text_chunks(batches, ENCODE_BYTES):
            encoder = get_encoder(tokenizer_json)
            dtype = "<u2" if max(encoder.largest_id, end_id) < 2**16 else "<u4"
            for doc_id, ids in zip(
                chunk["doc_id"].to_pylist(), encoder.encode(texts, end_id)
            ):
                yield doc_id, ids.astype(dtype)

    def write_partition(batches: Batches) -> Batches:
        documents = encode_documents(batches)
        rows = (
            _write_shard(uri, chain([first], documents), shard_bytes, level)
            for first in documents
        )
        return rows_to_batches(rows, _MANIFEST_SCHEMA)

    sort_keys = ["doc_id", when(col("doc_id").isNull(), xxhash64("text"))]
    sorted_docs = deduplicate_by_id(select_id_and_text(docs)).orderBy(*sort_keys)
    manifest = map_batches(sorted_docs, write_partition, _MANIFEST_SCHEMA)
    with ScratchSpace(spark, "token-files") as scratch:
        shards = scratch.store(
            manifest.withColumn("place", monotonically_increasing_id())
        )
        with_offsets = with_running_totals(
            shards, [], ["place"], {"end": col("n_tokens")}
        )
        start = (col("end") - col("n_tokens")).alias("start")
        with_offsets.select(*_MANIFEST_SCHEMA.names, start).write.parquet(
            f"{folder}/manifest"
        )


def read_token_files(
    spark: SparkSession, folder: str, doc_ids: DataFrame | None = None
) -> DataFrame:
    """Read all stored documents, or only those whose ``doc_id`` is in ``doc_ids``.

    Frames of other documents are never fetched. A corrupt frame fails only reads that request it.

    Returns:
        ``doc_id``, ``start`` (the document's token offset in the corpus), ``n_tokens`` and
        ``token_ids`` (little-endian, 32 bits each).
    """
    uri = files.qualified_uri(spark, f"{folder}/shards")
    shards = _read_manifest(spark, folder)
    if doc_ids is not None:
        matches_by_file = semi_join(
            read_token_index(spark, folder), doc_ids, ["doc_id"]
        ).groupBy("file")
        shards = shards.join(
            matches_by_file.agg(collect_list("frame_no").alias("frame_nos")), "file"
        )

    def read_partition(batches: Batches) -> Batches:
        rows = (
            _read_shard(uri, **shard)
            for batch in batches
            for shard in batch.to_pylist()
        )
        return rows_to_batches(chain.from_iterable(rows), _TOKEN_SCHEMA)

    return map_batches(shards, read_partition, _TOKEN_SCHEMA)


def read_token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read per-document ``start``, ``n_tokens``, ``file`` and ``frame_no`` from the seek tables."""
    uri = files.qualified_uri(spark, f"{folder}/shards")

    def iter_entries(batches: Batches) -> Iterator[tuple]:
        for shard in (shard for batch in batches for shard in batch.to_pylist()):
            with _open_shard(uri, shard["file"]) as reader:
                for frame_no, document in enumerate(
                    _list_shard_documents(reader, shard["start"])
                ):
                    yield *document, shard["file"], frame_no

    return map_batches(
        _read_manifest(spark, folder),
        lambda b: rows_to_batches(iter_entries(b), _INDEX_SCHEMA),
        _INDEX_SCHEMA,
    )


def _read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    manifest = spark.read.parquet(f"{folder}/manifest").select("file", "start")
    return manifest.repartition(shuffle_partitions(spark))


def _write_shard(
    uri: str,
    documents: Iterator[tuple[int | None, np.ndarray]],
    shard_bytes: int,
    level: int,
) -> tuple[str, int, int]:
    """Write documents to a new shard until it is full, and return its manifest row."""
    file_system, path = FileSystem.from_uri(uri)
    file_system.create_dir(path)
    name = f"{uuid.uuid4().hex}.zst"
    doc_ids = []
    n_tokens = 0
    with file_system.open_output_stream(
        f"{path}/{name}", None, buffer_size=2**20
    ) as stream:
        writer = FrameWriter(stream, level)
        for doc_id, ids in documents:
            writer.add(ids.tobytes())
            doc_ids.append(doc_id)
            n_tokens += len(ids)
            if stream.tell() >= shard_bytes or len(doc_ids) == _DOCS_PER_SHARD:
                break
        writer.finish(
            json.dumps({"id_bytes": ids.itemsize, "doc_ids": doc_ids}).encode()
        )
    return name, len(doc_ids), n_tokens


@contextmanager
def _open_shard(uri: str, name: str) -> Iterator[FrameReader]:
    file_system, path = FileSystem.from_uri(uri)
    with file_system.open_input_file(f"{path}/{name}") as file:
        yield FrameReader(file, name)


def _list_shard_documents(
    reader: FrameReader, start: int
) -> list[tuple[int | None, int, int]]:
    """Return the id, token offset and token count of each document in a shard."""
    metadata = json.loads(reader.notes)
    n_tokens = (reader.content_sizes // metadata["id_bytes"]).tolist()
    return list(zip(metadata["doc_ids"], accumulate(n_tokens, initial=start), n_tokens))


def _read_shard(
    uri: str, file: str, start: int, frame_nos: list[int] | None = None
) -> Iterator[tuple]:
    with _open_shard(uri, file) as reader:
        documents = _list_shard_documents(reader, start)
        requested = range(len(documents)) if frame_nos is None else sorted(frame_nos)
        for frame_no, content in zip(requested, reader.frames(requested)):
            doc_id, token_offset, n_tokens = documents[frame_no]
            ids = np.frombuffer(content, f"<u{len(content) // n_tokens}")
            yield doc_id, token_offset, n_tokens, ids.astype("<u4").tobytes()
