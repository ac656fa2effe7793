"""Find the k nearest neighbours of every point without comparing all pairs.

1. Keep only the first k + 1 duplicates of each point, since the rest can never be neighbours.
2. Sort the points along a Z-order curve and split them into small blocks. A search within its own
   block gives each point a search radius: an upper bound on the distance to its k-th neighbour.
3. Group the blocks into a tree of bounding boxes. At each level, an equi-join routes a point to
   only those boxes within its search radius.
4. Collect the nearest candidates from each visited block and keep the top k per point.

Every row holds a bounded number of points or boxes regardless of data skew. The layout affects
only performance, never the result of an exact search.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count_if,
    greatest,
    inline,
    least,
    monotonically_increasing_id,
    reduce,
    rint,
    row_number,
    sqrt,
    struct,
    zip_with,
)

from stayline.functions.draws import hash_uniform
from stayline.functions.numbers import trunc_div
from stayline.operators import point_blocks
from stayline.operators.balance import shuffle_partitions
from stayline.operators.joins import LookupTable
from stayline.operators.ordered import with_rank
from stayline.sources.workspace import materialize, materialize_with_counts

_LAYOUT_SAMPLE_ROWS = 2000
_MIN_BLOCKS_PER_TASK = 8


@dataclass(frozen=True)
class SearchLayout:
    """Search tree limits: maximum points per block and maximum children per node."""

    block_rows: int = 512
    fanout: int = 128


def nearest_neighbors(
    points: DataFrame, k: int, slack: float = 0.0, layout: SearchLayout = SearchLayout()
) -> DataFrame:
    """Return up to ``k`` nearest neighbours per point as (id, place, neighbor_id, distance).

    Args:
        points: Rows with a unique ``id`` and a ``point``, a fixed-length array of finite doubles.
        k: Neighbours per point, excluding itself. Euclidean distances whose squares agree to six
            decimals are ties, broken by the smaller id.
        slack: Approximation tolerance, or 0 for exact search. Above 0, blocks that could improve a
            result only slightly are skipped: each distance is at most 1 + slack times the true one.
        layout: Block and node sizes.
    """
    keyed = points.select("id", "point", _z_order_key(points).alias("curve"))
    # Each task applies the rank limit before the shuffle, so duplicate points do not cause skew.
    copy_no = row_number().over(Window.partitionBy("curve", "point").orderBy("id"))
    is_last_copy = col("copy_no") == k + 1
    first_copies = keyed.withColumn("copy_no", copy_no).where(col("copy_no") <= k + 1)
    capped, (count, num_capped_groups) = materialize_with_counts(
        first_copies, F.count("*"), count_if(is_last_copy)
    )

    blocks = _partition_into_blocks(capped.drop("copy_no"), count, k, layout.block_rows)
    distance_key = rint(col("squared") * 10**point_blocks.TIE_DECIMALS)
    rank = row_number().over(
        Window.partitionBy("id").orderBy(distance_key, "neighbor_id")
    )
    neighbors = (
        _find_candidates(blocks, k, slack, layout.fanout)
        .where(col("id") != col("neighbor_id"))
        .select(
            "id", rank.alias("place"), "neighbor_id", sqrt("squared").alias("distance")
        )
        .where(col("place") <= k)
    )
    if not num_capped_groups:
        return neighbors
    return _add_duplicate_neighbors(
        materialize(neighbors), points, capped.where(is_last_copy)
    )


def _partition_into_blocks(
    points: DataFrame, count: int, k: int, block_rows: int
) -> DataFrame:
    max_partitions = 1 + count // (_MIN_BLOCKS_PER_TASK * block_rows)
    num_partitions = min(shuffle_partitions(points.sparkSession), max_partitions)
    sort_cols = ["curve", "point"]
    sorted_df = points.repartitionByRange(
        num_partitions, *sort_cols
    ).sortWithinPartitions(*sort_cols)
    blocks = sorted_df.drop("curve").mapInArrow(
        partial(point_blocks.pack, k=k, block_rows=block_rows),
        f"ids array<{points.schema['id'].dataType.simpleString()}>, points binary, "
        "reach array<double>, low array<double>, high array<double>",
    )
    return blocks.withColumn("node", monotonically_increasing_id())


def _find_candidates(blocks: DataFrame, k: int, slack: float, fanout: int) -> DataFrame:
    """Return candidates (id, neighbor_id, squared) from each block in a point's search radius."""
    id_type = blocks.schema["ids"].dataType.elementType.simpleString()
    blocks, [block_count] = materialize_with_counts(blocks, F.count("*"))
    root, lower_levels = _build_tree_levels(blocks, block_count, fanout)
    route = partial(point_blocks.route, slack=slack)
    query_schema = (
        f"node long, ids array<{id_type}>, points binary, reach array<double>"
    )
    root_queries = blocks.select(
        "node", "ids", "points", "reach", root.alias("children")
    )
    queries = root_queries.mapInArrow(route, query_schema)
    for nodes in lower_levels:
        queries = _join_nodes(queries, nodes.select("node", "children")).mapInArrow(
            route, query_schema
        )
    members = blocks.select("node", "ids", "points").toDF(
        "node", "member_ids", "members"
    )
    return _join_nodes(queries, members).mapInArrow(
        partial(point_blocks.search, k=k),
        f"id {id_type}, neighbor_id {id_type}, squared double",
    )


def _z_order_key(points: DataFrame) -> Column:
    """Return a locality-preserving sort key, fitted to a fixed-size sample."""
    sampled = points.orderBy(hash_uniform("id", 0, "layout")).limit(_LAYOUT_SAMPLE_ROWS)
    curve = point_blocks.ZOrderCurve(
        np.array([row.point for row in sampled.select("point").collect()])
    )
    return arrow_udf(lambda batch: curve.positions(batch), "binary")("point")


def _build_tree_levels(
    blocks: DataFrame, count: int, fanout: int
) -> tuple[Column, list[DataFrame]]:
    """Return the root's children as a scalar subquery, and the lower levels from the top down."""
    children = collect_list(struct("node", "low", "high")).alias("children")
    levels, level = [], blocks
    while count > fanout:
        count = math.ceil(count / fanout)
        ranked = with_rank(level.select("node", "low", "high"), [], ["node"])
        parent = trunc_div(col("rank") - 1, fanout).alias("parent")
        parents = ranked.groupBy(parent).agg(children)
        lows = col("children.low")
        highs = col("children.high")
        level = materialize(
            parents.select(
                col("parent").alias("node"),
                "children",
                reduce(lows, lows[0], _elementwise_min).alias("low"),
                reduce(highs, highs[0], _elementwise_max).alias("high"),
            )
        )
        levels.insert(0, level)
    return level.agg(children).scalar(), levels


def _elementwise_min(one: Column, other: Column) -> Column:
    return zip_with(one, other, lambda a, b: least(a, b))


def _elementwise_max(one: Column, other: Column) -> Column:
    return zip_with(one, other, lambda a, b: greatest(a, b))


def _join_nodes(queries: DataFrame, nodes: DataFrame) -> DataFrame:
    # Force a sort-merge join: Spark underestimates the size of packed rows and may broadcast them.
    return queries.join(nodes.hint("merge"), "node")


def _add_duplicate_neighbors(
    neighbors: DataFrame, points: DataFrame, last_copies: DataFrame
) -> DataFrame:
    """Give duplicates beyond the first k + 1 the same neighbours as the last retained copy."""
    if last_copies.isEmpty():
        return neighbors
    neighbors_by_point = (
        last_copies.join(neighbors.hint("merge"), "id")
        .groupBy("point", col("id").alias("last_id"))
        .agg(
            collect_list(struct("place", "neighbor_id", "distance")).alias("neighbors")
        )
    )
    duplicates = LookupTable(neighbors_by_point, ["point"]).join_to(
        points.select("id", "point")
    )
    excess_duplicates = duplicates.where(col("id") > col("last_id"))
    return neighbors.unionByName(excess_duplicates.select("id", inline("neighbors")))
