"""Ragged arrays: variable-length sequences in one flat array, for vectorized NumPy operations."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values in place."""
    values ^= values >> np.uint64(30)
    values *= _MIX_MULTIPLIER_1
    values ^= values >> np.uint64(27)
    values *= _MIX_MULTIPLIER_2
    values ^= values >> np.uint64(31)
    return values


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert sequence lengths to start offsets, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


@dataclass(frozen=True)
class RaggedArray:
    """Sequence ``i`` is ``values[offsets[i]:offsets[i + 1]]``; the offsets span all values."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lists(cls, lists: Sequence[Sequence[int]], dtype: type) -> RaggedArray:
        values = np.fromiter(chain.from_iterable(lists), dtype)
        return cls(values, lengths_to_offsets([len(row) for row in lists]))

    @classmethod
    def from_arrow(cls, lists: pa.ListArray) -> RaggedArray:
        return cls(
            lists.flatten().to_numpy(),
            lengths_to_offsets(lists.value_lengths().to_numpy()),
        )

    @classmethod
    def concat(cls, arrays: Sequence[RaggedArray]) -> RaggedArray:
        lengths = np.concatenate([array.lengths for array in arrays])
        return cls(
            np.concatenate([array.values for array in arrays]),
            lengths_to_offsets(lengths),
        )

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the sequence that each value belongs to."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, rows: np.ndarray) -> RaggedArray:
        """Select the sequences at the given row indices."""
        starts = self.offsets[:-1][rows]
        lengths = self.offsets[1:][rows] - starts
        return RaggedArray(
            self.values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter the values of every sequence with a boolean mask."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.offsets))

    def expand(self, lookup: RaggedArray) -> RaggedArray:
        """Replace each value with the sequence at that index in ``lookup``."""
        expanded = lookup.take(self.values)
        return RaggedArray(expanded.values, expanded.offsets[self.offsets])

    def run_starts(self) -> np.ndarray:
        """Return a mask of the values that start a sequence or differ from the previous value."""
        is_start = np.ones(len(self.values) + 1, bool)
        np.not_equal(self.values[1:], self.values[:-1], out=is_start[1:-1])
        is_start[self.offsets] = True
        return is_start[:-1]

    def as_sets(self) -> RaggedArray:
        """Return a copy with each sequence sorted and deduplicated."""
        sorted_array = RaggedArray(self.values.copy(), self.offsets)
        for sequence in sorted_array:
            sequence.sort()
        return sorted_array.where(sorted_array.run_starts())

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash per sequence that depends only on its values and their order."""
        lengths = self.lengths
        terms = concat_ranges(np.ones(len(self), np.int64), lengths).view(np.uint64)
        terms *= GOLDEN_GAMMA
        terms += self.values
        prefix_sums = np.zeros(len(terms) + 1, np.uint64)
        np.cumsum(mix64(terms), out=prefix_sums[1:])
        return np.diff(prefix_sums[self.offsets])
