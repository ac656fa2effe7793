"""Convert Arrow strings to byte, code point or word arrays without per-row Python objects."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stayline.llm.ragged import RaggedArray, lengths_to_offsets

CHUNK_BYTES = 2 * 2**20


def iter_chunk_bounds(
    texts: pa.Array, max_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[int, int]]:
    """Yield row ranges of at most ``max_bytes``. An oversized text gets its own range, unsplit."""
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        max_end = np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1
        end = max(int(max_end), start + 1)
        yield start, end
        start = end


def to_utf8_bytes(texts: pa.Array) -> RaggedArray:
    """Return the UTF-8 bytes of each text."""
    if not len(texts):
        return RaggedArray.from_lists([], np.uint8)
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, texts.offset + len(texts) + 1)[
        texts.offset :
    ]
    return RaggedArray(
        np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]
    )


def sanitize_utf8(texts: pa.Array) -> pa.Array:
    """Replace invalid UTF-8 sequences, which Spark does not reject, with U+FFFD."""
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        return pa.array(
            [str(text, "utf-8", "replace") for text in to_utf8_bytes(texts)], texts.type
        )
    return texts


def to_code_points(texts: pa.Array) -> RaggedArray:
    """Return the Unicode code points of each text."""
    texts = sanitize_utf8(texts)
    utf32 = str(to_utf8_bytes(texts).values, "utf-8").encode("utf-32-le")
    return RaggedArray(
        np.frombuffer(utf32, "<u4"),
        lengths_to_offsets(pc.utf8_length(texts).to_numpy()),
    )


def translate(texts: pa.Array, table: bytes) -> pa.Array:
    """Map every byte of each text through ``table``, as ``bytes.translate`` does."""
    source = to_utf8_bytes(texts)
    data = pa.py_buffer(source.values.tobytes().translate(table))
    return pa.LargeStringArray.from_buffers(
        len(texts), pa.py_buffer(source.offsets), data
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, RaggedArray]:
    """Split on ASCII whitespace and return the distinct words and each text's word indices.

    Words repeat often, so expensive operations should run on the distinct words.
    """
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    encoded = words.dictionary_encode()
    indices = RaggedArray(
        encoded.indices.to_numpy(),
        lengths_to_offsets(word_lists.value_lengths().to_numpy()),
    )
    return encoded.dictionary, indices.where(pc.binary_length(words).to_numpy() > 0)


def lookup_indices(
    values: pa.Array | np.ndarray, value_set: pa.Array | np.ndarray
) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is absent."""
    return pc.index_in(values, value_set=pa.array(value_set)).fill_null(-1).to_numpy()
