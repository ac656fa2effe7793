"""Exact top-k inner product search with MaxScore (Turtle and Flood, 1995).

Rows are sparse integer vectors: an ``id``, distinct ``terms`` and their signed ``weights``.
They can hold term impact scores or quantised embeddings. Candidates are partitioned into shards and
queries into blocks, both of bounded size. Each task indexes one shard, runs one query block against
it, and emits only the top ``k`` rows per query. These partial results are then merged.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    arrays_zip,
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
)

from stayline.functions.numbers import finite, sum_or_zero
from stayline.llm.corpus import deduplicate_by_id
from stayline.llm.ragged import RaggedArray
from stayline.llm.tasks import ship_library
from stayline.llm.texts import lookup_indices

SHARD_POSTINGS = 2**19
BLOCK_POSTINGS = 2**19

_SEED_TERMS = 8
_SEEDS_PER_RESULT = 8
_MOST_TASKS = 2**16
_HITS = "query_id long, id long, score long"


def quantize(vectors: DataFrame, key: str, column: str, scale: int = 256) -> DataFrame:
    """Quantise dense vectors for search, mapping component ``x`` to weight ``floor(scale * x)``.

    Vectors that are null or contain a null or non-finite component are dropped.
    """
    typed_vectors = vectors.select(
        col(key).alias("id"), col(column).cast("array<double>").alias("x")
    )
    return typed_vectors.where(forall("x", lambda x: finite(x).isNotNull())).select(
        "id",
        transform("x", lambda _, i: i).alias("terms"),
        transform("x", lambda x: floor(x * scale)).alias("weights"),
    )


def top_k(
    queries: DataFrame, candidates: DataFrame, k: int, skip_self: bool = True
) -> DataFrame:
    """Return up to ``k`` candidates per query by highest inner product, then by smallest id.

    Missing terms have weight 0, so vectors may differ in length or be empty. Rows with a null id,
    term or weight are dropped, rows are deduplicated by id, and other columns are ignored. Weights
    whose products could exceed 63 bits raise an error instead of silently overflowing.

    Args:
        queries: DataFrame with ``id``, ``terms`` and ``weights``.
        candidates: DataFrame with the same columns as ``queries``.
        k: Number of results per query.
        skip_self: Whether to exclude the candidate with the same id as the query.

    Returns:
        ``query_id``, ``rank`` (1-based), the candidate's ``id``, and ``score``.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries = _get_valid_vectors(queries)
    candidates = _get_valid_vectors(candidates)
    n_blocks = _count_partitions(queries, BLOCK_POSTINGS)
    n_shards = _count_partitions(candidates, SHARD_POSTINGS)
    query_rows = _partition_and_replicate(
        queries, "block", n_blocks, "shard", n_shards
    ).withColumn("asks", lit(True))
    candidate_rows = _partition_and_replicate(
        candidates, "shard", n_shards, "block", n_blocks
    ).withColumn("asks", lit(False))
    # The search is compute-heavy for its input size, so give each (block, shard) pair its own task.
    n_tasks = min(n_blocks * n_shards, _MOST_TASKS)
    task_id = ((col("block").cast("long") * n_shards + col("shard")) % n_tasks).cast(
        "int"
    )
    partitioned = (
        query_rows.unionByName(candidate_rows)
        .withColumn("task", task_id)
        .repartitionById(n_tasks, "task")
    )
    ship_library(queries.sparkSession)
    hits = partitioned.groupBy("task", "block", "shard").applyInArrow(
        lambda group: _search_shard(group, k, skip_self), _HITS
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    return hits.select("query_id", rank.alias("rank"), "id", "score").where(
        col("rank") <= k
    )


class Postings:
    """An inverted index that maps each term to its sorted row indices and their weights."""

    def __init__(self, terms: RaggedArray, weights: np.ndarray) -> None:
        self.row_count = len(terms)
        self.terms, term_indices = np.unique(terms.values, return_inverse=True)
        order = np.argsort(term_indices, kind="stable")
        offsets = np.searchsorted(term_indices[order], np.arange(len(self.terms) + 1))
        self._rows = list(RaggedArray(terms.owners[order], offsets))
        self._weights = list(RaggedArray(weights[order], offsets))
        # Rows without the term contribute 0, so the bounds must include 0.
        self._highest = np.array(
            [term_weights.max(initial=0) for term_weights in self._weights], np.int64
        )
        self._lowest = np.array(
            [term_weights.min(initial=0) for term_weights in self._weights], np.int64
        )

    def search(
        self, term_indices: np.ndarray, query_weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` rows and their scores for a query's term indices and weights."""
        max_weights = self._highest[term_indices]
        min_weights = self._lowest[term_indices]
        if (
            np.abs(query_weights * 1.0)
            @ np.maximum(max_weights * 1.0, min_weights * -1.0)
            >= 2.0**62
        ):
            raise OverflowError(
                "the scores may not fit in 64 bits; use a smaller scale"
            )
        upper_bounds = np.maximum(
            query_weights * max_weights, query_weights * min_weights
        )
        order = np.argsort(-upper_bounds)
        terms = list(zip(term_indices[order].tolist(), query_weights[order].tolist()))
        # Upper bound on the combined contribution of each term and all terms after it.
        suffix_bounds = np.append(np.cumsum(upper_bounds[order][::-1])[::-1], 0)

        partial_scores = np.zeros(self.row_count, np.int64)
        self._traverse(terms[:_SEED_TERMS], partial_scores)
        threshold = self._first_threshold(terms[_SEED_TERMS:], partial_scores, k)
        # Terms after this cutoff are non-essential: even combined, they cannot reach the threshold.
        n_essential = max(
            np.count_nonzero(suffix_bounds[:-1] >= threshold), _SEED_TERMS
        )
        self._traverse(terms[_SEED_TERMS:n_essential], partial_scores)
        rows = np.arange(self.row_count)
        for term, suffix_bound in zip(terms[n_essential:], suffix_bounds[n_essential:]):
            competitive = np.flatnonzero(partial_scores >= threshold - suffix_bound)
            rows = rows[competitive]
            partial_scores = partial_scores[competitive] + self._probe(term, rows)
        qualifying_indices = np.flatnonzero(partial_scores >= threshold)
        top_indices = qualifying_indices[
            np.argsort(-partial_scores[qualifying_indices], kind="stable")[:k]
        ]
        return rows[top_indices], partial_scores[top_indices]

    def _first_threshold(
        self, terms: list[tuple[int, int]], partial_scores: np.ndarray, k: int
    ) -> int:
        """Return a lower bound on the ``k``-th best score by fully scoring the best rows so far."""
        n_seeds = min(_SEEDS_PER_RESULT * k, self.row_count)
        seed_rows = np.argpartition(partial_scores, -n_seeds)[-n_seeds:]
        scores = sum(
            (self._probe(term, seed_rows) for term in terms), partial_scores[seed_rows]
        )
        return np.sort(scores)[-min(k, n_seeds)]

    def _traverse(
        self, terms: list[tuple[int, int]], partial_scores: np.ndarray
    ) -> None:
        for term_idx, query_weight in terms:
            np.add.at(
                partial_scores,
                self._rows[term_idx],
                self._weights[term_idx] * query_weight,
            )

    def _probe(self, term: tuple[int, int], rows: np.ndarray) -> np.ndarray:
        term_idx, query_weight = term
        posting_rows = self._rows[term_idx]
        weights = self._weights[term_idx]
        if len(posting_rows) == self.row_count:
            return weights[rows] * query_weight
        positions = np.minimum(posting_rows.searchsorted(rows), len(posting_rows) - 1)
        return np.where(
            posting_rows[positions] == rows, weights[positions] * query_weight, 0
        )


def _get_valid_vectors(vectors: DataFrame) -> DataFrame:
    array_cols = [
        col(name).cast("array<long>").alias(name) for name in ("terms", "weights")
    ]
    typed_vectors = vectors.select(col("id").cast("long"), *array_cols)
    size = array_size(arrays_zip("terms", "weights"))
    is_complete = [
        array_size(array_compact(name)) == size for name in ("terms", "weights")
    ]
    valid_vectors = typed_vectors.where(
        col("id").isNotNull() & is_complete[0] & is_complete[1]
    )
    return deduplicate_by_id(valid_vectors, "id", ["weights", "terms"])


def _count_partitions(vectors: DataFrame, postings_per_partition: int) -> int:
    n_postings = vectors.agg(sum_or_zero(array_size("terms") + 1)).first()[0]
    return max(math.ceil(n_postings / postings_per_partition), 1)


def _partition_and_replicate(
    vectors: DataFrame,
    partition_col: str,
    n_partitions: int,
    replica_col: str,
    n_replicas: int,
) -> DataFrame:
    """Hash-partition rows by id and replicate each one for every partition of the other side."""
    partitioned = vectors.withColumn(
        partition_col, pmod(F.hash("id"), lit(n_partitions))
    )
    return partitioned.withColumn(
        replica_col, explode(sequence(lit(0), lit(n_replicas - 1)))
    )


def _search_shard(group: pa.Table, k: int, skip_self: bool) -> pa.Table:
    is_query = group["asks"].to_numpy()
    query_ids, query_terms, query_weights = _unpack_vectors(group.filter(is_query))
    candidate_ids, terms, weights = _unpack_vectors(
        group.filter(~is_query).sort_by("id")
    )
    postings = Postings(terms, weights.values)
    query_term_indices = RaggedArray(
        lookup_indices(query_terms.values, postings.terms), query_terms.offsets
    )
    hits = [np.empty((3, 0), np.int64)]
    for query_id, term_indices, term_weights in zip(
        query_ids if len(candidate_ids) else [], query_term_indices, query_weights
    ):
        affects_score = (term_indices >= 0) & (term_weights != 0)
        exclude_self = skip_self and query_id in candidate_ids
        rows, scores = postings.search(
            term_indices[affects_score], term_weights[affects_score], k + exclude_self
        )
        query_hits = np.stack(
            [np.full(len(rows), query_id), candidate_ids[rows], scores]
        )
        hits.append(
            query_hits[:, query_hits[1] != query_id][:, :k]
            if exclude_self
            else query_hits
        )
    return pa.table(list(np.hstack(hits)), ["query_id", "id", "score"])


def _unpack_vectors(table: pa.Table) -> tuple[np.ndarray, RaggedArray, RaggedArray]:
    terms, weights = (
        RaggedArray.from_arrow(table[c].combine_chunks()) for c in ("terms", "weights")
    )
    return table["id"].to_numpy(), terms, weights
