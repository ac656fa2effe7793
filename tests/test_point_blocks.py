import numpy as np
import pyarrow as pa

from stayline.operators import point_blocks


def test_search_batches_small_queries_per_block():
    def make_query_batch(i):
        return point_blocks._single_row_batch(
            node=nodes[i],
            ids=pa.array([i]),
            points=point_blocks._compress_points(points[i]),
            reach=pa.array([np.inf]),
            member_ids=pa.array(range(20)),
            members=point_blocks._compress_points(blocks[nodes[i]]),
        )

    rng = np.random.default_rng(0)
    nodes = [0] * 600 + [1] * 100
    points = rng.random((700, 3))
    blocks = rng.random((2, 20, 3))
    result_batches = list(
        point_blocks.search(
            [pa.concat_batches(list(map(make_query_batch, range(700))))], k=1
        )
    )
    result = pa.Table.from_batches(result_batches)
    expected_ids = (
        ((points[:, None] - blocks[nodes]) ** 2).sum(axis=2).argsort(axis=1)[:, :2]
    )
    assert result["id"].to_pylist() == np.arange(700).repeat(2).tolist()
    assert result["neighbor_id"].to_pylist() == expected_ids.ravel().tolist()
    assert len(result_batches) == 3
