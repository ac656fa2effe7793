"""Harmonic bin packing of documents into training sequences (Lee and Lee, 1985).

A piece longer than ``capacity / (k + 1)`` and at most ``capacity / k`` is in size class ``k``, and
a sequence of that class holds exactly ``k`` pieces. Each task therefore needs only one open
sequence per class and runs independently: there is no shuffle or sort, and input order is preserved
within each class.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, monotonically_increasing_id, substring

from stayline.llm.corpus import select_id_and_text
from stayline.llm.tasks import Batches, rows_to_batches, map_batches, iter_text_chunks
from stayline.llm.tokens import ENCODE_BYTES, get_encoder, read_tokenizer

_ID_BYTES = 4
_PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
_SEQUENCE_SCHEMA = pa.schema(
    {
        "size_class": pa.int32(),
        "n_tokens": pa.int64(),
        "token_ids": pa.binary(),
        "pieces": pa.list_(pa.struct(dict.fromkeys(_PIECE_FIELDS, pa.int64()))),
    }
)


class _Piece(NamedTuple):
    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes


def pack_sequences(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 4096,
    max_padding: float = 0.02,
    pad_id: int = 0,
) -> DataFrame:
    """Tokenize the documents and pack each token into exactly one sequence.

    Every row is packed, including duplicates and rows with a null id. A null or empty text encodes
    to just ``end_id``, and empty input produces no sequences. Sequences still open at the end of a
    task are merged, leaving roughly one partially filled sequence per task.

    Args:
        docs: DataFrame with ``doc_id`` and ``text``; other columns are ignored.
        tokenizer_path: Path to a ``tokenizers`` JSON file.
        end_id: Token id appended to each document.
        capacity: Sequence length in tokens.
        max_padding: A document is split at a size class boundary if its padding would exceed this
            fraction of its length. At 1, only documents longer than a sequence are split.
        pad_id: Token id used to pad each sequence to ``capacity``.

    Returns:
        One row per sequence: ``sequence_id`` (unique, not consecutive), ``size_class`` (null if
        merged), ``n_tokens`` excluding padding, ``token_ids`` (32-bit little-endian) and
        ``pieces``. Each piece has its ``doc_id``, ``start`` in the document, ``length``, the
        document's token count ``doc_tokens``, and its ``offset`` in the sequence.
    """
    if capacity < 1 or max_padding < 0:
        raise ValueError(
            "capacity must be positive and max_padding must not be negative"
        )
    tokenizer_definition = read_tokenizer(tokenizer_path)

    def iter_pieces(batches: Batches) -> Iterator[_Piece]:
        for chunk, texts in iter_text_chunks(batches, ENCODE_BYTES):
            encoded = get_encoder(tokenizer_definition).encode(texts, end_id)
            for doc_id, token_ids in zip(chunk["doc_id"].to_pylist(), encoded):
                start = 0
                for length in compute_piece_lengths(
                    len(token_ids), capacity, max_padding
                ):
                    token_bytes = (
                        token_ids[start : start + length]
                        .astype("<u4", copy=False)
                        .tobytes()
                    )
                    yield _Piece(doc_id, start, length, len(token_ids), token_bytes)
                    start += length

    def pack_batches(batches: Batches) -> Batches:
        bins = _fill_bins(iter_pieces(batches), capacity)
        rows = (
            _build_sequence_row(size_class, pieces, capacity, pad_id)
            for size_class, pieces in bins
        )
        return rows_to_batches(rows, _SEQUENCE_SCHEMA)

    sequences = map_batches(select_id_and_text(docs), pack_batches, _SEQUENCE_SCHEMA)
    return sequences.select(monotonically_increasing_id().alias("sequence_id"), "*")


def unpack_pieces(sequences: DataFrame) -> DataFrame:
    """Explode sequences into one row per piece, with its ``sequence_id`` and ``token_ids`` slice."""
    pieces = sequences.select("sequence_id", "token_ids", inline("pieces"))
    start_byte = col("offset") * _ID_BYTES + 1
    n_bytes = col("length") * _ID_BYTES
    return pieces.withColumn("token_ids", substring("token_ids", start_byte, n_bytes))


def compute_piece_lengths(
    n_tokens: int, capacity: int, max_padding: float
) -> list[int]:
    """Split a document length into full sequences and pieces that nearly fill a size class slot.

    The remainder after splitting off a class ``k`` piece is less than ``capacity / k**2``, so more
    than two splits are rarely needed.
    """
    n_full_sequences, remainder = divmod(n_tokens, capacity)
    lengths = [capacity] * n_full_sequences
    while remainder:
        size_class = capacity // remainder
        within_padding_limit = (
            capacity // size_class - remainder <= max_padding * n_tokens
        )
        lengths.append(
            remainder if within_padding_limit else capacity // (size_class + 1)
        )
        remainder -= lengths[-1]
    return lengths


def _fill_bins(
    pieces: Iterable[_Piece], capacity: int
) -> Iterator[tuple[int | None, list[_Piece]]]:
    open_bins: dict[int, list[_Piece]] = defaultdict(list)
    for piece in pieces:
        size_class = capacity // piece.length
        open_bins[size_class].append(piece)
        if len(open_bins[size_class]) == size_class:
            yield size_class, open_bins.pop(size_class)
    remaining_pieces = [piece for open_bin in open_bins.values() for piece in open_bin]
    for merged_bin in _first_fit_decreasing(remaining_pieces, capacity):
        yield None, merged_bin


def _first_fit_decreasing(pieces: list[_Piece], capacity: int) -> list[list[_Piece]]:
    bins: list[list[_Piece]] = []
    free_space: list[int] = []
    for piece in sorted(pieces, key=lambda piece: -piece.length):
        bin_idx = next(
            (i for i, available in enumerate(free_space) if available >= piece.length),
            len(bins),
        )
        if bin_idx == len(bins):
            bins.append([])
            free_space.append(capacity)
        bins[bin_idx].append(piece)
        free_space[bin_idx] -= piece.length
    return bins


def _build_sequence_row(
    size_class: int | None, pieces: list[_Piece], capacity: int, pad_id: int
) -> tuple:
    piece_metadata, n_tokens = [], 0
    for piece in pieces:
        piece_metadata.append(
            (piece.doc_id, piece.start, piece.length, piece.doc_tokens, n_tokens)
        )
        n_tokens += piece.length
    padding = np.full(capacity - n_tokens, pad_id, "<u4").tobytes()
    return (
        size_class,
        n_tokens,
        b"".join([*(piece.ids for piece in pieces), padding]),
        piece_metadata,
    )
