"""Executor-side routines for nearest neighbour search on blocks of up to a few hundred points.

Each block is serialized as one row: an array of ids and the coordinates as compressed doubles.
``reach`` is a point's squared search radius, which is known to contain enough neighbours.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Squared distances that agree to this many decimals are ties, broken by id.
TIE_DECIMALS = 6
_TIE_TOLERANCE = 2 * 10.0**-TIE_DECIMALS
_RELATIVE_ERROR = 1e-12
_CODEC = "lz4"
_PAIR_BATCH_SIZE = 4096
_QUERY_BATCH_SIZE = 512
_CURVE_BITS, _DEEPEST_HALVING = 128, 30

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class ZOrderCurve:
    """A Z-order curve for axes of very different scales: each bit bisects the widest one left.

    Axis ranges are estimated from a trimmed sample, so outliers do not use up the bits.
    """

    def __init__(self, sample: np.ndarray) -> None:
        self._halvings = []
        for axis, values in enumerate(sample.T):
            low, high = np.quantile(values, [0.002, 0.998], method="nearest")
            if 0 < high - low < np.inf:
                depths = range(1, 2 if len(set(values)) == 2 else _DEEPEST_HALVING)
                self._halvings += [
                    ((high - low) / 2**d, axis, low, 2**d) for d in depths
                ]
        self._halvings = sorted(self._halvings, reverse=True)[:_CURVE_BITS]

    def positions(self, points: pa.ListArray) -> pa.Array:
        """Return each point's position on the curve as a binary sort key."""
        axes = np.ascontiguousarray(_to_matrix(points).T)
        bits = np.zeros((_CURVE_BITS, len(points)), np.uint8)
        with np.errstate(all="ignore"):
            for i, (width, axis, low, cells) in enumerate(self._halvings):
                bits[i] = ((axes[axis] - low) / width).clip(0, cells - 1).astype(
                    np.int64
                ) & 1
        packed = pa.py_buffer(np.packbits(bits, axis=0).T.tobytes())
        keys = pa.Array.from_buffers(
            pa.binary(_CURVE_BITS // 8), len(points), [None, packed]
        )
        return keys.cast(pa.binary())


def pack(
    batches: Iterable[pa.RecordBatch], k: int, block_rows: int
) -> Iterator[pa.RecordBatch]:
    """Pack points into blocks, each with a bounding box and a block-local ``reach`` per point."""
    for batch in batches:
        sorted_batch = batch.take(pc.sort_indices(batch["id"]))
        points = _to_matrix(sorted_batch["point"])
        for indices in _split_at_median(points, np.arange(len(points)), block_rows):
            block = points[indices]
            sq_radii = np.full(len(block), np.inf)
            rows, _, sq_dists = _find_nearest_members(block, block, sq_radii, k + 1)
            if len(block) > k:
                sq_radii = np.maximum.reduceat(sq_dists, np.arange(0, len(rows), k + 1))
            yield _single_row_batch(
                ids=sorted_batch["id"].take(indices),
                points=_compress_points(block),
                reach=pa.array(sq_radii * (1 + _RELATIVE_ERROR) + _TIE_TOLERANCE),
                low=pa.array(block.min(axis=0)),
                high=pa.array(block.max(axis=0)),
            )


def route(batches: Iterable[pa.RecordBatch], slack: float) -> Iterator[pa.RecordBatch]:
    """Route each query point to the child nodes whose bounding box is within its search radius."""
    for batch in batches:
        for row, ids, points, sq_radii in _iter_query_batches(batch):
            cutoffs = sq_radii / (1 + slack) ** 2
            children = batch["children"][row].values
            low = _to_matrix(children.field("low"))
            high = _to_matrix(children.field("high"))
            query_low = points.min(axis=0)
            query_high = points.max(axis=0)
            indices_by_child = {}
            for child in np.flatnonzero(
                _squared_box_distances(query_low, query_high, low, high)
                <= cutoffs.max()
            ):
                # Only axes on which some point lies outside the box contribute to the distance.
                axes = (query_low < low[child]) | (query_high > high[child])
                coords = points[:, axes]
                in_range = (
                    _squared_box_distances(
                        coords, coords, low[child, axes], high[child, axes]
                    )
                    <= cutoffs
                )
                if in_range.any():
                    indices_by_child[child] = np.flatnonzero(in_range)
            if indices_by_child:
                routed_indices = np.concatenate(list(indices_by_child.values()))
                offsets = np.cumsum([0, *map(len, indices_by_child.values())])
                queries = {
                    "node": children.field("node").take(list(indices_by_child)),
                    "ids": pa.ListArray.from_arrays(offsets, ids.take(routed_indices)),
                    "points": [
                        _compress_points(points[idx])
                        for idx in indices_by_child.values()
                    ],
                    "reach": pa.ListArray.from_arrays(
                        offsets, sq_radii[routed_indices]
                    ),
                }
                yield pa.record_batch(queries)


def search(batches: Iterable[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Find each query point's k + 1 nearest candidates in the block it was routed to."""
    for batch in batches:
        for row, ids, points, sq_radii in _iter_query_batches(batch):
            member_ids, members = _unpack_block(batch, row, "member_ids", "members")
            rows, columns, sq_dists = _find_nearest_members(
                points, members, sq_radii, k + 1
            )
            yield pa.record_batch(
                {
                    "id": ids.take(rows),
                    "neighbor_id": member_ids.take(columns),
                    "squared": sq_dists,
                }
            )


def _iter_query_batches(
    batch: pa.RecordBatch,
) -> Iterator[tuple[int, pa.Array, np.ndarray, np.ndarray]]:
    """Batch consecutive rows for the same node, yielding (first row index, ids, points, reach).

    Batching matters as the block count grows, since more blocks send only a few points to a node.
    """
    nodes = batch["node"].to_numpy()
    batch_ids = batch["ids"].value_lengths().to_numpy().cumsum() // _QUERY_BATCH_SIZE
    for _, group in groupby(
        range(batch.num_rows), lambda row: (nodes[row], batch_ids[row])
    ):
        rows = list(group)
        queries = batch.slice(rows[0], len(rows))
        points = np.concatenate(
            [_unpack_block(batch, row, "ids", "points")[1] for row in rows]
        )
        yield rows[0], queries["ids"].flatten(), points, queries[
            "reach"
        ].flatten().to_numpy()


def _find_nearest_members(
    points: np.ndarray, members: np.ndarray, sq_radii: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find each point's ``count`` nearest block members within its search radius.

    Returns arrays of point indices, member indices and squared distances. A matrix product
    prefilters the candidates, with a margin for rounding error. Exact distances are then computed
    for those candidates, and ties are broken by the lower member index.
    """
    with np.errstate(over="ignore", invalid="ignore"):
        left = points - members[0]
        right = members - members[0]
        left_norms = _squared_norms(left)
        right_norms = _squared_norms(right)
        estimate = (-2 * left) @ right.T
        estimate += right_norms
        margin = _RELATIVE_ERROR * (left_norms + right_norms.max()) + _TIE_TOLERANCE
        pruned = estimate > (sq_radii - left_norms + margin)[:, None]
        if pruned.size - np.count_nonzero(pruned) > 4 * count * len(points):
            kth_estimate = np.partition(estimate, count - 1, axis=1)[:, count - 1]
            pruned |= estimate > (kth_estimate + margin)[:, None]
        rows, columns = np.divmod(np.flatnonzero(~pruned), len(members))
        sq_dists = np.empty(len(rows))
        for start in range(0, len(rows), _PAIR_BATCH_SIZE):
            pairs = slice(start, start + _PAIR_BATCH_SIZE)
            sq_dists[pairs] = _squared_norms(
                points[rows[pairs]] - members[columns[pairs]]
            )
        order = np.lexsort((columns, sq_dists.round(TIE_DECIMALS), rows))
    nearest = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < count]
    return rows[nearest], columns[nearest], sq_dists[nearest]


def _split_at_median(
    points: np.ndarray, indices: np.ndarray, block_rows: int
) -> Iterator[np.ndarray]:
    """Recursively split at the widest axis's median into blocks of at most ``block_rows`` points."""
    if len(indices) <= block_rows:
        yield np.sort(indices)
        return
    split_axis = np.ptp(points[indices], axis=0).argmax()
    for half in np.array_split(
        indices[points[indices, split_axis].argsort(kind="stable")], 2
    ):
        yield from _split_at_median(points, half, block_rows)


def _squared_box_distances(
    low_a: np.ndarray, high_a: np.ndarray, low_b: np.ndarray, high_b: np.ndarray
) -> np.ndarray:
    return _squared_norms(np.maximum(np.maximum(low_b - high_a, low_a - high_b), 0))


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def _to_matrix(arrays: pa.ListArray) -> np.ndarray:
    return arrays.flatten().to_numpy().reshape(len(arrays), -1)


def _compress_points(points: np.ndarray) -> bytes:
    """Compress the mostly 0/1 coordinates, since a join repeats a block for each query row."""
    return pa.compress(points.tobytes(), _CODEC, asbytes=True)


def _unpack_block(
    batch: pa.RecordBatch, row: int, ids_col: str, points_col: str
) -> tuple[pa.Array, np.ndarray]:
    ids = batch[ids_col][row].values
    with pa.input_stream(batch[points_col][row].as_buffer(), _CODEC) as stream:
        return ids, np.frombuffer(stream.read()).reshape(len(ids), -1)


def _single_row_batch(**values: pa.Array | bytes | int) -> pa.RecordBatch:
    def to_column(value: pa.Array | bytes | int) -> pa.Array:
        is_list = isinstance(value, pa.Array)
        return (
            pa.ListArray.from_arrays([0, len(value)], value)
            if is_list
            else pa.array([value])
        )

    return pa.record_batch({name: to_column(value) for name, value in values.items()})
