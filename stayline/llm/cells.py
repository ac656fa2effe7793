"""Set similarity self-join, partitioned into cells and searched in blocks of bounded size.

Prefix filtering: two similar sets share at least one of their rarest shingles. Each such shingle
assigns a set to the *cell* of the first document that contains it, so near-duplicates land in one
or a few cells. Large cells are split into blocks. Each task indexes one block and queries it with
the sets of another using DivideSkip. It emits link counts and a spanning forest, never the pairs.
"""

from __future__ import annotations

from collections import defaultdict
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from stayline.functions.numbers import sum_or_zero
from stayline.llm.components import connected_components
from stayline.llm.divide_skip import InvertedIndex
from stayline.llm.ragged import RaggedArray
from stayline.llm.shingles import count_shingle_frequencies
from stayline.operators.balance import shuffle_partitions
from stayline.operators.joins import semi_join
from stayline.sources.workspace import ScratchSpace

BLOCK_SETS = 256
BLOCK_SHINGLES = 2**19


def assign_cells(sets: DataFrame, least: Fraction, scratch: ScratchSpace) -> DataFrame:
    """Assign each set to every ``cell`` that may contain a match for it.

    ``blocks`` is the cell's block count. ``reach`` is an upper bound on the number of shingles
    that the set shares with any set it is compared to.
    """
    shared_shingles = scratch.store(
        count_shingle_frequencies(sets, "cell").where("frequency > 1")
    )
    postings = sets.select("doc_id", "n_shingles", explode("shingles").alias("shingle"))
    shingle_groups = postings.join(shared_shingles, "shingle").groupBy(
        "doc_id", "n_shingles", "frequency", "cell"
    )
    # In both sets, all shared shingles are at least as frequent as the rarest shared one, so a
    # running count from the most frequent shingle bounds the overlap.
    frequency_window = Window.partitionBy("doc_id").orderBy(
        desc("frequency"), desc("cell")
    )
    overlap_bounds = shingle_groups.count().withColumn(
        "reach", F.sum("count").over(frequency_window)
    )
    can_meet_threshold = (
        col("reach") * least.denominator >= col("n_shingles") * least.numerator
    )
    assignments = overlap_bounds.where(can_meet_threshold).groupBy(
        "doc_id", "n_shingles", "cell"
    )
    assignments = scratch.store(assignments.agg(F.max("reach").alias("reach")))

    cells = assignments.groupBy("cell").agg(
        count("*").alias("size"), _required_block_count(lit(True))
    )
    cells = scratch.store(cells.where("size > 1").drop("size"))
    cells_per_doc = (
        assignments.join(cells, "cell")
        .groupBy("doc_id", "n_shingles")
        .agg(
            sort_array(collect_list(struct("cell", "blocks"))).alias("route"),
            F.max("reach").alias("reach"),
        )
    )
    exploded = cells_per_doc.select("*", posexplode("route").alias("stop_no", "stop"))
    earlier_cells = F.slice("route.cell", 1, col("stop_no")).alias("earlier_cells")
    return exploded.select("doc_id", "n_shingles", "reach", "stop.*", earlier_cells)


def every_link(
    visits: DataFrame, sets: DataFrame, least: Fraction, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame]:
    """Search all block pairs in each cell and return link counts and connected components.

    The counts are partial: sum them by ``doc_id`` to get each set's total.
    """
    block_columns = {"block": _hash_to_block("blocks"), "open_blocks": col("blocks")}
    matches = scratch.store(_search(visits.withColumns(block_columns), sets, least))
    return matches, connected_components(matches.select("doc_id", "root"), scratch)


def connecting_links(
    visits: DataFrame, sets: DataFrame, least: Fraction, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame]:
    """Find enough links to get the same components as a full search; return links and components.

    The first pass compares each cell's first block with all of its blocks. The remaining sets are
    then assigned to new blocks: those outside the cell's largest component are compared with all
    the others, while those inside it are not compared with each other.
    """
    first_pass = visits.withColumns(
        {"block": _hash_to_block("blocks"), "open_blocks": lit(1)}
    )
    matches = scratch.store(_search(first_pass, sets, least))
    labels = connected_components(matches.select("doc_id", "root"), scratch)
    remaining = visits.where(_hash_to_block("blocks") > 0)
    if remaining.isEmpty():
        return matches, labels

    remaining = remaining.join(labels.toDF("doc_id", "component"), "doc_id", "left")
    remaining = scratch.store(
        remaining.withColumn("component", coalesce("component", "doc_id"))
    )
    is_largest = col("place") == 1
    size_rank = row_number().over(
        Window.partitionBy("cell").orderBy(desc("count"), "component")
    )
    largest_components = (
        remaining.groupBy("cell", "component")
        .count()
        .withColumn("place", size_rank)
        .where(is_largest)
    )
    flagged = scratch.store(
        remaining.join(scratch.store(largest_components), ["cell", "component"], "left")
    )
    block_counts = _required_block_count(
        is_largest.isNull(), "open_blocks"
    ), _required_block_count(is_largest, "main_blocks")
    unresolved_cells = scratch.store(
        flagged.groupBy("cell").agg(*block_counts).where("open_blocks > 0")
    )
    main_block = col("open_blocks") + _hash_to_block("main_blocks")
    block_columns = {
        "block": when(is_largest, main_block).otherwise(_hash_to_block("open_blocks")),
        "blocks": col("open_blocks") + col("main_blocks"),
    }
    second_pass = flagged.join(unresolved_cells, "cell").withColumns(block_columns)
    extra_matches = _search(
        second_pass, semi_join(sets, second_pass, ["doc_id"]), least
    )
    links = labels.union(extra_matches.select("doc_id", "root"))
    return matches, connected_components(links, scratch)


def _required_block_count(condition: Column, name: str = "blocks") -> Column:
    """Return an aggregate for the number of blocks needed by the sets matching ``condition``."""
    total_shingles = sum_or_zero(when(condition, col("n_shingles")))
    load = greatest(count_if(condition) / BLOCK_SETS, total_shingles / BLOCK_SHINGLES)
    return ceil(load).alias(name)


def _hash_to_block(block_count_col: str) -> Column:
    return pmod(xxhash64("doc_id"), col(block_count_col))


def _search(visits: DataFrame, sets: DataFrame, least: Fraction) -> DataFrame:
    """Compare each of a cell's first ``open_blocks`` blocks with all of its ``blocks``.

    Returns one row per linked set and block pair, with the set's ``root`` in that pair's spanning
    forest and its number of ``links``.
    """
    block = col("block")
    partner_count = when(block < col("open_blocks"), col("blocks")).otherwise(
        col("open_blocks")
    )
    other_block = explode(sequence(lit(0), partner_count - 1))
    replicated = (
        visits.hint("merge").join(sets, "doc_id").withColumn("other", other_block)
    )
    block_pairs = replicated.select(
        struct("cell", F.least(block, "other"), greatest(block, "other")).alias(
            "meeting"
        ),
        (block <= col("other")).alias("is_indexed"),
        (block >= col("other")).alias("is_query"),
        *("doc_id", "copies", "n_shingles", "reach", "earlier_cells", "shingles"),
    )
    # This stage is CPU-heavy for its data size, so keep AQE from coalescing small partitions.
    repartitioned = block_pairs.repartition(
        shuffle_partitions(visits.sparkSession), "meeting"
    )
    return repartitioned.groupBy("meeting").applyInArrow(
        lambda block_pair: _search_block_pair(least, block_pair),
        "doc_id long, root long, links long",
    )


def _search_block_pair(least: Fraction, block_pair: pa.Table) -> pa.Table:
    """Index one block and query it with the sets of another block, or with its own sets."""
    doc_ids, copies, sizes, overlap_bounds, is_indexed, is_query = (
        block_pair[name].to_numpy()
        for name in (
            "doc_id",
            "copies",
            "n_shingles",
            "reach",
            "is_indexed",
            "is_query",
        )
    )
    sets = RaggedArray.from_arrow(block_pair["shingles"].combine_chunks())
    earlier_cells = block_pair["earlier_cells"].to_pylist()
    indexed_rows = np.flatnonzero(is_indexed)
    index = InvertedIndex(sets.take(indexed_rows))
    set_ids_by_cell = defaultdict(list)
    for set_id, row in enumerate(indexed_rows):
        for cell in earlier_cells[row]:
            set_ids_by_cell[cell].append(set_id)

    roots = doc_ids.copy()
    link_counts = np.zeros(len(doc_ids), np.int64)
    for row in np.flatnonzero(is_query):
        scaled_size_sums = (sizes[indexed_rows] + sizes[row]) * least.numerator
        min_overlaps = -(-scaled_size_sums // (least.numerator + least.denominator))
        is_candidate = min_overlaps <= np.minimum(
            overlap_bounds[indexed_rows], overlap_bounds[row]
        )
        # Compare each pair only once: in the first cell they share, and in one direction.
        if is_indexed[row]:
            is_candidate &= indexed_rows < row
        for cell in earlier_cells[row]:
            is_candidate[set_ids_by_cell[cell]] = False
        if is_candidate.any():
            set_ids, overlaps = index.search(
                sets[row], min_overlaps[is_candidate].min(), is_candidate
            )
            matched_rows = indexed_rows[set_ids[overlaps >= min_overlaps[set_ids]]]
            link_counts[row] += copies[matched_rows].sum()
            link_counts[matched_rows] += copies[row]
            roots_to_merge = roots[np.append(matched_rows, row)]
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return pa.table({"doc_id": doc_ids, "root": roots, "links": link_counts}).filter(
        link_counts > 0
    )
