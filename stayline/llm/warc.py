"""Parse and format WARC 1.1 (ISO 28500) records, and read and write WARC files with Spark.

In a DataFrame, each record is one binary value in the ``record`` column, exactly as in a file.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from stayline.llm.tasks import Batches, rows_to_batches, map_batches
from stayline.operators.balance import shuffle_partitions
from stayline.sources import files

Headers = list[tuple[str, str]]

_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_FOLDED_LINE = re.compile(r"\r?\n[ \t]+")
_LINE_BREAK_ESCAPES = str.maketrans({"\r": "%0D", "\n": "%0A"})
_GZIP_MAGIC = b"\x1f\x8b"
_RECORD_SCHEMA = pa.schema(
    {"file": pa.string(), "record_no": pa.int64(), "record": pa.binary()}
)
_MANIFEST_SCHEMA = pa.schema({"file": pa.string(), "n_records": pa.int64()})


class Message(NamedTuple):
    """A WARC record or HTTP message, with a start line, ordered headers and a body."""

    first_line: str
    headers: Headers
    body: bytes

    def get(self, name: str) -> str | None:
        """Return the value of the first header with this name (case-insensitive), or ``None``."""
        name = name.lower()
        return next((value for key, value in self.headers if key.lower() == name), None)


def parse_message(content: bytes) -> Message:
    """Split a message into headers and body at the first blank line.

    Folded headers are unfolded, and header lines without a colon are skipped.
    """
    head, *body = _BLANK_LINE.split(content, 1)
    first_line, *lines = _FOLDED_LINE.sub(" ", head.decode(errors="replace")).split(
        "\n"
    )
    fields = (line.partition(":") for line in lines)
    headers = [(name.strip(), value.strip()) for name, colon, value in fields if colon]
    return Message(first_line.strip(), headers, b"".join(body))


def parse_record(record: bytes) -> Message:
    """Parse a WARC record, using its content block as the body.

    Raises ``ValueError`` if the record is malformed or truncated.
    """
    message = parse_message(record)
    length = _get_content_length(message)
    if len(message.body) < length:
        raise ValueError("the block is shorter than its Content-Length")
    return message._replace(body=message.body[:length])


def format_record(headers: Iterable[tuple[str, str | None]], block: bytes) -> bytes:
    """Serialize a WARC record, omitting empty headers and adding ``Content-Length``."""
    fields = (
        f"{name}: {value.translate(_LINE_BREAK_ESCAPES)}\r\n"
        for name, value in headers
        if value
    )
    head = f"WARC/1.1\r\n{''.join(fields)}Content-Length: {len(block)}\r\n\r\n"
    return b"".join((head.encode(), block, b"\r\n\r\n"))


def compute_digest(content: bytes) -> str:
    """Return the conventional WARC digest: base32-encoded SHA-1 with a ``sha1:`` prefix."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def verify_digest(digest: str | None, content: bytes) -> bool | None:
    """Check a hex or base32 digest against ``content``; return ``None`` for unknown algorithms."""
    algorithm, _, expected = (digest or "").lower().replace("-", "").partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, content).digest()
    return expected == actual.hex() or (
        expected.rstrip("=") == base64.b32encode(actual).decode().lower().rstrip("=")
    )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files as ``file``, ``record_no`` (zero-based) and ``record``.

    ``path`` is a file, folder or glob pattern. For a folder created by ``write_archives``, only the
    files in its manifest are read. Each file is streamed by one task; a corrupt file fails the read.
    """
    if "manifest" in files.list_names(spark, path):
        folder = lit(f"{files.qualified_uri(spark, path)}/")
        uris = spark.read.parquet(f"{path}/manifest").select(concat(folder, "file"))
    else:
        uris = spark.read.format("binaryFile").load(path).select("_metadata.file_path")

    def iter_records(batches: Batches) -> Iterator[tuple]:
        for uri in (uri for batch in batches for uri in batch[0].to_pylist()):
            file_system, location = FileSystem.from_uri(uri)
            with io.BufferedReader(
                file_system.open_input_stream(location, None), 2**20
            ) as raw:
                stream = gzip.open(raw) if raw.peek(2).startswith(_GZIP_MAGIC) else raw
                yield from (
                    (uri, *indexed_record)
                    for indexed_record in enumerate(split_records(stream))
                )

    repartitioned = uris.toDF("uri").repartition(shuffle_partitions(spark))
    return map_batches(
        repartitioned,
        lambda batches: rows_to_batches(iter_records(batches), _RECORD_SCHEMA),
        _RECORD_SCHEMA,
    )


def write_archives(records: DataFrame, folder: str, file_bytes: int = 2**30) -> None:
    """Write the non-null records to a new folder as WARC files with one gzip member per record.

    Each task attempt writes to unique file names, and the Parquet table ``manifest`` lists the
    files from successful attempts.
    """
    spark = records.sparkSession
    if files.list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    uri = files.qualified_uri(spark, folder)

    def write_partition(batches: Batches) -> Iterator[tuple]:
        file_system, location = FileSystem.from_uri(uri)
        file_system.create_dir(location)
        record_iter = (
            record for batch in batches for record in batch["record"].to_pylist()
        )
        for first in record_iter:
            name, count = f"{uuid.uuid4().hex}.warc.gz", 0
            with file_system.open_output_stream(
                f"{location}/{name}", None, 2**20
            ) as stream:
                for record in chain([first], record_iter):
                    stream.write(gzip.compress(record, 6, mtime=0))
                    count += 1
                    if stream.tell() >= file_bytes:
                        break
            yield name, count

    non_null_records = records.select("record").where("record IS NOT NULL")
    manifest = map_batches(
        non_null_records,
        lambda batches: rows_to_batches(write_partition(batches), _MANIFEST_SCHEMA),
        _MANIFEST_SCHEMA,
    )
    manifest.write.parquet(f"{folder}/manifest")


def split_records(stream: BinaryIO) -> Iterator[bytes]:
    """Yield records delimited by ``Content-Length``, so blocks may contain arbitrary bytes."""
    head = b""
    while line := stream.readline():
        if line.strip():
            head += line
        elif head:
            length = _get_content_length(parse_message(head))
            block = stream.read(length)
            if len(block) < length:
                break
            yield b"".join((head, line, block, b"\r\n\r\n"))
            head = b""
    if head:
        raise ValueError("the archive ends inside a record")


def _get_content_length(message: Message) -> int:
    length = message.get("Content-Length") or ""
    if not (
        message.first_line.startswith("WARC/") and length.isascii() and length.isdigit()
    ):
        raise ValueError("not a WARC record with a Content-Length")
    return int(length)
