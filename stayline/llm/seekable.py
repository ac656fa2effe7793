"""Read and write the Zstandard seekable format: independent frames followed by a seek table.

Any Zstandard decoder can read these files sequentially, because the seek table and the metadata
are skippable frames. The seek table provides random access to frames and a checksum for each.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from stayline.llm.ragged import lengths_to_offsets

# Magic numbers, flag and layouts of the format. Metadata uses its own skippable magic number.
_SEEK_TABLE_MAGIC = 0x184D2A5E
_METADATA_MAGIC = 0x184D2A50
_SEEKABLE_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80
_SKIPPABLE_HEADER = struct.Struct("<II")
_FOOTER = struct.Struct("<IBI")
_SEEK_ENTRY_DTYPE = np.dtype(
    [("stored_bytes", "<u4"), ("content_bytes", "<u4"), ("checksum", "<u4")]
)

_BYTES_PER_READ = 4 * 2**20


class CorruptFileError(ValueError):
    """Raised when a file is truncated or fails checksum validation."""


class FrameWriter:
    """Appends frames to a stream. Call ``finish`` to complete the file."""

    def __init__(self, stream: BinaryIO, level: int) -> None:
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._entries: list[tuple[int, int, int]] = []

    def add(self, content: bytes) -> None:
        """Compress ``content`` and write it as an independent frame."""
        self._write(self._compressor.compress(content), content)

    def finish(self, metadata: bytes) -> None:
        """Write the metadata frame and the seek table."""
        compressed = zstandard.ZstdCompressor(write_checksum=True).compress(metadata)
        self._write(_build_skippable_frame(_METADATA_MAGIC, compressed), b"")
        seek_table = np.array(self._entries, _SEEK_ENTRY_DTYPE).tobytes()
        footer = _FOOTER.pack(len(self._entries), _CHECKSUM_FLAG, _SEEKABLE_MAGIC)
        self._stream.write(
            _build_skippable_frame(_SEEK_TABLE_MAGIC, seek_table + footer)
        )

    def _write(self, frame: bytes, content: bytes) -> None:
        self._stream.write(frame)
        self._entries.append((len(frame), len(content), _checksum(content)))


class FrameReader:
    """Loads a file's seek table and metadata (``notes``), then reads frames on demand."""

    def __init__(self, file: pa.NativeFile, name: str) -> None:
        self._file, self._name = file, name
        self._decompressor = zstandard.ZstdDecompressor()
        footer_offset = file.size() - _FOOTER.size
        self._expect(footer_offset >= 0, "no footer")
        n_frames, flags, magic = _FOOTER.unpack(
            file.read_at(_FOOTER.size, footer_offset)
        )
        table_offset = footer_offset - n_frames * _SEEK_ENTRY_DTYPE.itemsize
        is_valid_footer = (flags, magic) == (_CHECKSUM_FLAG, _SEEKABLE_MAGIC)
        self._expect(
            is_valid_footer and n_frames > 0 and table_offset > 0, "no seek table"
        )
        self._entries = np.frombuffer(
            file.read_at(n_frames * _SEEK_ENTRY_DTYPE.itemsize, table_offset),
            _SEEK_ENTRY_DTYPE,
        )
        self.positions = lengths_to_offsets(self._entries["stored_bytes"]).tolist()
        metadata_offset = self.positions[-2] + _SKIPPABLE_HEADER.size
        end = self.positions[-1]
        self._expect(
            end + _SKIPPABLE_HEADER.size == table_offset, "frame sizes do not add up"
        )
        self.notes = self._decompress(
            file.read_at(end - metadata_offset, metadata_offset)
        )
        self.content_sizes = self._entries["content_bytes"][:-1]

    def frames(self, indices: Sequence[int]) -> Iterator[bytes]:
        """Yield the checksum-verified contents of the frames at the given ascending indices.

        Reads of adjacent frames are coalesced.
        """

        def read_group_key(i: int) -> tuple[int, int]:
            return indices[i] - i, self.positions[indices[i]] // _BYTES_PER_READ

        for _, group in groupby(range(len(indices)), read_group_key):
            run = [indices[i] for i in group]
            start = self.positions[run[0]]
            end = self.positions[run[-1] + 1]
            buffer = memoryview(self._file.read_at(end - start, start))
            for size, _, checksum in self._entries[run].tolist():
                content = self._decompress(buffer[:size])
                buffer = buffer[size:]
                self._expect(
                    _checksum(content) == checksum, "a frame fails its checksum"
                )
                yield content

    def _decompress(self, frame: bytes | memoryview) -> bytes:
        try:
            return self._decompressor.decompress(frame)
        except zstandard.ZstdError as error:
            raise CorruptFileError(f"{self._name}: {error}") from error

    def _expect(self, condition: bool, message: str) -> None:
        if not condition:
            raise CorruptFileError(f"{self._name}: {message}")


def _build_skippable_frame(magic: int, payload: bytes) -> bytes:
    return _SKIPPABLE_HEADER.pack(magic, len(payload)) + payload


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
