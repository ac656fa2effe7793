"""Exact Jaccard self-join of documents on word shingles, and its connected components.

1. Prefilter documents with too many unique shingles to reach the required overlap with any other.
   A subset of the hash range is enough to rule out most of a corpus; the rest remain candidates.
2. Deduplicate identical shingle sets, keeping one representative document for each.
3. Group the remaining sets with their candidate matches in ``cells``, where a T-occurrence search
   keeps the pairs that reach the required overlap.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from stayline.llm.cells import assign_cells, connecting_links, every_link
from stayline.llm.corpus import select_id_and_text, deduplicate_by_id
from stayline.llm.shingles import count_shingle_frequencies, shingle_documents
from stayline.operators.balance import repartition_if_needed
from stayline.sources.workspace import ScratchSpace, materialize


def jaccard_join(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    There are no false negatives, and the comparison uses integer arithmetic, so a pair exactly at
    the threshold is linked. Shingles are compared by 64-bit hash. A null or blank text has an empty
    set and no links. Rows are deduplicated by id, keeping the greatest text; null ids are dropped.

    Args:
        docs: DataFrame with ``doc_id`` and ``text``; other columns are ignored.
        shingle_words: Number of words per shingle; see ``compute_shingle_sets``.
        threshold: Minimum similarity, in (0, 1], with up to six decimal places.

    Returns:
        One row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its
        connected component, possibly its own) and ``n_links`` (its number of direct links).
    """
    return _self_join(docs, shingle_words, threshold, every_link)


def find_jaccard_groups(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return the result of ``jaccard_join`` without ``n_links``.

    Counting links in a large cluster of distinct near-duplicates requires checking every pair. This
    skips pairs already known to be connected, so it stays linear on such clusters.
    """
    return _self_join(docs, shingle_words, threshold, connecting_links).drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each group from ``find_jaccard_groups``.

    All columns are preserved. Rows are deduplicated by id, and rows with a null id are kept.
    """
    groups = find_jaccard_groups(docs, shingle_words, threshold)
    duplicate_ids = groups.where("doc_id != component_id").select("doc_id")
    docs = deduplicate_by_id(docs)
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def _self_join(
    docs: DataFrame,
    shingle_words: int,
    threshold: float,
    find_links: Callable[..., DataFrame],
) -> DataFrame:
    min_similarity = Fraction(threshold).limit_denominator(10**6)
    if shingle_words < 1 or not 0 < min_similarity <= 1:
        raise ValueError(
            "shingle_words must be positive, and threshold above 0 and at most 1"
        )
    docs = deduplicate_by_id(select_id_and_text(docs).where("doc_id IS NOT NULL"))
    with ScratchSpace(docs.sparkSession, "jaccard") as scratch:
        flagged_docs = _prefilter_documents(
            repartition_if_needed(docs), shingle_words, min_similarity, scratch
        )
        candidates = flagged_docs.where("may_link")
        digest_groups = scratch.store(
            candidates.groupBy("digest").agg(
                F.min("doc_id").alias("doc_id"), count("*").alias("copies")
            )
        )
        # The number of digest groups grows with the corpus, so never broadcast them.
        representatives = digest_groups.drop("digest").hint("merge")
        shingle_sets = scratch.store(
            shingle_documents(
                docs.join(representatives, "doc_id", "left_semi"), shingle_words
            )
        )
        cell_assignments = scratch.store(
            assign_cells(shingle_sets, min_similarity, scratch).join(
                representatives, "doc_id"
            )
        )
        link_counts, labels = find_links(
            cell_assignments,
            shingle_sets.select("doc_id", "shingles"),
            min_similarity,
            scratch,
        )

        digest_components = scratch.store(
            _resolve_digest_components(digest_groups, link_counts, labels, scratch)
        )
        singletons = flagged_docs.where("NOT may_link").withColumns(
            {"component_id": col("doc_id"), "n_links": lit(0)}
        )
        all_docs = candidates.join(digest_components, "digest").unionByName(singletons)
        return materialize(
            all_docs.select("doc_id", "n_shingles", "component_id", "n_links")
        )


def _prefilter_documents(
    docs: DataFrame, shingle_words: int, min_similarity: Fraction, scratch: ScratchSpace
) -> DataFrame:
    """Return each document's shingle count, digest and ``may_link`` candidate flag.

    At most ``1 - min_similarity`` of a linked document's shingles are unique to it. Counting
    frequencies over twice that fraction of the hash range, across all documents, rules out those
    in which more than about half of the shingles are unique.
    """
    with ScratchSpace(docs.sparkSession, "screen") as prefilter_scratch:
        shingle_sets = prefilter_scratch.store(
            shingle_documents(docs, shingle_words, 2 * (1 - min_similarity))
        )
        unique_shingles = count_shingle_frequencies(shingle_sets, "doc_id").where(
            "frequency = 1"
        )
        unique_counts = unique_shingles.groupBy("doc_id").agg(count("*").alias("own"))
        max_overlap = col("n_shingles") - coalesce("own", lit(0))
        can_reach_threshold = (
            max_overlap * min_similarity.denominator
            >= col("n_shingles") * min_similarity.numerator
        )
        flagged_docs = shingle_sets.join(unique_counts, "doc_id", "left").withColumn(
            "may_link", can_reach_threshold & (max_overlap > 0)
        )
        return scratch.store(
            flagged_docs.select("doc_id", "n_shingles", "digest", "may_link")
        )


def _resolve_digest_components(
    digest_groups: DataFrame,
    link_counts: DataFrame,
    labels: DataFrame,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return the ``component_id`` and ``n_links`` shared by the documents with each ``digest``."""
    min_ids = scratch.store(
        labels.groupBy("component").agg(F.min("node").alias("first"))
    )
    doc_components = labels.join(min_ids, "component").select(
        col("node").alias("doc_id"), "first"
    )
    link_totals = link_counts.groupBy("doc_id").agg(F.sum("links").alias("links"))
    joined = digest_groups.join(doc_components, "doc_id", "left").join(
        link_totals, "doc_id", "left"
    )
    return joined.select(
        "digest",
        coalesce("first", "doc_id").alias("component_id"),
        (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
    )
