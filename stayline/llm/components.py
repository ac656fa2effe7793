"""Connected components for graphs of any size, using only joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from stayline.llm.jvm_memory import release_jvm_memory
from stayline.sources.workspace import ScratchSpace


def connected_components(links: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Label each linked ``node`` with its ``component``, identified by an arbitrary member node.

    Each iteration contracts the graph by mapping every node to the minimum of itself and its
    neighbours, until no edges remain. Ordering by id collapses a clique, or a star centred on its
    smallest node, in one iteration. Every third iteration uses a random order, which shrinks any
    graph by a constant factor, including long chains (Bögeholz, Brand and Todor, 2020).
    High-degree nodes are partially aggregated in each task first, and both sides of each join are
    materialized so that adaptive query execution can split skewed partitions.

    Args:
        links: Edges as two columns of integer node ids. Self-loops and duplicates are ignored.
        scratch: Storage for the intermediate tables and the result.
    """
    contractions: list[DataFrame] = []
    edges = scratch.store(_normalize_edges(links))
    while not edges.isEmpty():
        release_jvm_memory(links.sparkSession)
        mapping = scratch.store(_find_min_neighbours(edges, len(contractions)))
        contractions.append(mapping)
        contracted = edges.join(mapping.toDF("low", "a"), "low").join(
            mapping.toDF("high", "b"), "high"
        )
        edges = scratch.store(_normalize_edges(contracted.select("a", "b")))
    labels = (contractions.pop() if contractions else edges).toDF("node", "component")
    for mapping in reversed(contractions):
        propagated = mapping.join(labels.toDF("target", "component"), "target", "left")
        labels = propagated.select(
            "node", coalesce("component", "target").alias("component")
        )
    return scratch.store(labels)


def _normalize_edges(links: DataFrame) -> DataFrame:
    endpoints = least("a", "b").alias("low"), greatest("a", "b").alias("high")
    return links.toDF("a", "b").where("a != b").select(*endpoints).distinct()


def _find_min_neighbours(edges: DataFrame, iteration: int) -> DataFrame:
    node_edges = edges.withColumn("node", explode(array("low", "high")))
    if iteration % 3 < 2:
        return node_edges.groupBy("node").agg(F.min("low").alias("target"))
    low_hash, high_hash = (
        xxhash64(lit(iteration), endpoint) for endpoint in ("low", "high")
    )
    min_endpoint = when(low_hash < high_hash, col("low")).otherwise(col("high"))
    return node_edges.groupBy("node").agg(
        min_by(min_endpoint, least(low_hash, high_hash)).alias("target")
    )
