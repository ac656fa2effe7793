"""Locally consistent parsing by deterministic coin tossing (Cole and Vishkin, 1986).

A text is split into phrases at boundaries that depend only on a few neighbouring symbols. Each
phrase is replaced by a hash of its symbols, and the hashes are parsed recursively until one remains
(Mehlhorn, Sundar and Uhrig, 1997). Identical substrings are therefore split and hashed the same way
regardless of position, except for a few phrases per level at either end.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from stayline.llm.ragged import RaggedArray

# Each round reduces an n-bit label to a value below 2n: from 64 bits to under 128, 14, 8 and 6.
_COIN_TOSS_ROUNDS = 4


class ParseLevel(NamedTuple):
    """The phrases at one level of the parse tree, for the texts that reach that level."""

    text_nos: np.ndarray
    names: RaggedArray
    lengths: np.ndarray


def parse_levels(texts: RaggedArray) -> Iterator[ParseLevel]:
    """Yield parse levels bottom-up. A text's last level has one phrase; empty texts are skipped."""
    text_indices = np.flatnonzero(texts.lengths)
    symbols = RaggedArray(texts.values, np.unique(texts.offsets))
    span_lengths = None
    while len(text_indices):
        starts = _find_phrase_starts(symbols)
        phrases = RaggedArray(symbols.values, np.append(starts, len(symbols.values)))
        symbols = RaggedArray(
            phrases.hashes(), np.searchsorted(starts, symbols.offsets)
        )
        span_lengths = (
            phrases.lengths
            if span_lengths is None
            else np.add.reduceat(span_lengths, starts)
        )
        yield ParseLevel(text_indices, symbols, span_lengths)
        unfinished = np.flatnonzero(symbols.lengths > 1)
        if len(unfinished) < len(text_indices):
            span_lengths = (
                RaggedArray(span_lengths, symbols.offsets).take(unfinished).values
            )
            text_indices = text_indices[unfinished]
            symbols = symbols.take(unfinished)


def _find_phrase_starts(symbols: RaggedArray) -> np.ndarray:
    """Return the positions of text starts and local maxima of the reduced labels.

    A run of identical symbols is treated as a single symbol.
    """
    run_starts = np.flatnonzero(symbols.run_starts())
    offsets = np.searchsorted(run_starts, symbols.offsets)
    text_starts = offsets[:-1]
    labels = symbols.values[run_starts]
    for _ in range(_COIN_TOSS_ROUNDS):
        labels = _reduce_labels(labels, text_starts)
    is_start = np.zeros(len(labels) + 1, bool)
    is_start[1:-2] = (labels[1:-1] > labels[:-2]) & (labels[1:-1] > labels[2:])
    # No phrase starts at a text's second or last run, so every level at least halves the text.
    is_start[text_starts + 1] = is_start[offsets[1:] - 1] = False
    is_start[text_starts] = True
    return run_starts[np.flatnonzero(is_start[:-1])]


def _reduce_labels(labels: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Run one coin tossing round, shortening the labels while keeping adjacent ones distinct.

    Each new label encodes the index of the lowest bit that differs from the previous label, and
    its own value at that bit. A text's first label is treated as differing in the lowest bit.
    """
    diff_bits = np.empty_like(labels)
    np.bitwise_xor(labels[1:], labels[:-1], out=diff_bits[1:])
    diff_bits[text_starts] = 1
    diff_bits &= -diff_bits
    return 2 * np.bitwise_count(diff_bits - 1) + ((labels & diff_bits) != 0)
