import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from stayline.llm import maxscore
from stayline.llm.maxscore import Postings, quantize, top_k
from stayline.llm.queries import nearest_vectors
from stayline.llm.ragged import RaggedArray
from stayline.sources.tables import create_small_df
from tests.support import collect_rows, read_table_rows

SPARSE_VECTORS = st.dictionaries(st.integers(0, 24), st.integers(-4, 9), max_size=25)


def build_index(vectors):
    weights = np.array(
        [weight for vector in vectors for weight in vector.values()], np.int64
    )
    return Postings(
        RaggedArray.from_lists([list(vector) for vector in vectors], np.int64), weights
    )


def brute_force_top_k(vectors, k, query_modulus):
    quantized = {
        vec_id: [math.floor(256 * x) for x in vector]
        for vec_id, vector in vectors
        if None not in (vec_id, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    expected = []
    for query_id in (vec_id for vec_id in quantized if vec_id % query_modulus == 0):
        dot_products = {
            vec_id: sum(a * b for a, b in zip(quantized[query_id], quantized[vec_id]))
            for vec_id in quantized
        }
        top_ids = sorted(
            set(quantized) - {query_id},
            key=lambda vec_id: (-dot_products[vec_id], vec_id),
        )[:k]
        expected += [
            (query_id, rank, vec_id, dot_products[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return sorted(expected)


def search(spark, vectors, k, query_modulus):
    vectors_df = create_small_df(
        spark, vectors, "key long, x array<double>"
    ).withColumn("id", lit("a"))
    quantized_df = quantize(vectors_df, "key", "x").withColumns(
        {"shard": lit(0), "asks": lit(0)}
    )
    return sorted(
        top_k(
            quantized_df.where(col("id") % query_modulus == 0), quantized_df, k
        ).collect()
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(SPARSE_VECTORS, min_size=1, max_size=40), SPARSE_VECTORS, st.integers(1, 4)
)
def test_pruning_does_not_change_results(vectors, query, k):
    index = build_index(vectors)
    query_weights = np.array([query.get(term, 0) for term in index.terms], np.int64)
    actual_ids, scores = index.search(np.arange(len(query_weights)), query_weights, k)
    dot_products = [
        sum(w * query.get(term, 0) for term, w in vector.items()) for vector in vectors
    ]
    expected_ids = sorted(range(len(vectors)), key=lambda i: -dot_products[i])[:k]
    assert (actual_ids.tolist(), scores.tolist()) == (
        expected_ids,
        [dot_products[i] for i in expected_ids],
    )


def test_low_weight_terms_are_probed_instead_of_fully_scanned(monkeypatch):
    rng = np.random.default_rng(0)
    base_vectors = [
        dict(enumerate(rng.integers(1, 4, 20).tolist())) for _ in range(3000)
    ]
    index = build_index(
        [vector | {20 + i % 100: 1000} for i, vector in enumerate(base_vectors)]
    )
    original_probe, probe_sizes = index._probe, []
    monkeypatch.setattr(
        index,
        "_probe",
        lambda term, candidates: probe_sizes.append(len(candidates))
        or original_probe(term, candidates),
    )
    index.search(np.arange(21), np.ones(21, np.int64), 5)
    assert len(probe_sizes) >= 20 and max(probe_sizes) <= 40


def test_sharded_search_matches_brute_force_with_ties_and_edge_cases(
    spark, monkeypatch
):
    monkeypatch.setattr(maxscore, "SHARD_POSTINGS", 1500)
    monkeypatch.setattr(maxscore, "BLOCK_POSTINGS", 400)
    dense = np.random.default_rng(0).normal(0, 0.2, (300, 24)).tolist()
    edge_cases = [
        None,
        [],
        [0.0] * 24,
        [None, 1.0],
        [math.nan],
        [-math.inf],
        [-3.0],
        [0.5] * 40,
    ]
    vectors = [
        *enumerate([*dense, *[dense[0]] * 150, *edge_cases * 7], -7),
        (None, dense[1]),
    ]
    assert search(spark, [*vectors, *vectors[:30]], 5, 7) == brute_force_top_k(
        vectors, 5, 7
    )


@pytest.mark.parametrize(
    "vectors", [[], [(0, [1.0])], [(1, [1.0])], [(0, [1.0]), (1, [-1.0])]]
)
def test_handles_fewer_than_k_candidates(spark, vectors):
    assert search(spark, vectors, 5, 50) == brute_force_top_k(vectors, 5, 50)


def test_raises_on_int64_score_overflow():
    with pytest.raises(OverflowError):
        build_index([{0: 2**40}]).search(np.array([0]), np.array([2**40]), 1)


def test_nearest_vectors_query_matches_brute_force(spark, medium_dir):
    vectors = [
        (row["vec_id"], row["embedding"])
        for row in read_table_rows(medium_dir, "embeddings")
    ]
    actual = collect_rows(nearest_vectors(spark, medium_dir))
    assert list(actual[0]) == ["query_id", "rank", "vec_id", "score"]
    assert sorted(tuple(row.values()) for row in actual) == brute_force_top_k(
        vectors, 5, 50
    )
