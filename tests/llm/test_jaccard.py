import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stayline.llm import cells
from stayline.llm.components import connected_components
from stayline.llm.divide_skip import InvertedIndex, merge_skip
from stayline.llm.jaccard import drop_near_duplicates, find_jaccard_groups, jaccard_join
from stayline.llm.queries import near_duplicate_groups
from stayline.llm.ragged import RaggedArray
from stayline.sources.tables import create_small_df
from stayline.sources.workspace import ScratchSpace
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_random_words,
    reference_connected_components,
    with_doc_ids,
    random_text,
)
from tests.support import collect_rows, read_table_rows

INT_SETS = st.sets(st.integers(-8, 8), min_size=1).map(sorted)


def shingles(text, size):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force_clusters(docs, shingle_size, threshold):
    shingle_sets = {doc_id: shingles(text, shingle_size) for doc_id, text in docs}
    edges = []
    for a, b in combinations(shingle_sets, 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and overlap >= Fraction(str(threshold)) * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            edges.append((a, b))
    component_ids = reference_connected_components(shingle_sets, edges)
    degrees = Counter(node for edge in edges for node in edge)
    return sorted(
        (i, len(shingle_sets[i]), component_ids[i], degrees[i]) for i in shingle_sets
    )


def make_near_duplicate_corpus():
    """Build a corpus with exact and near duplicates, a long chain, prefixes and a shared passage."""
    base_text = random_text(1, 120)
    words = random_text(2, 400).split()
    passage = random_text(3, 60)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:5],
        "two words",
        *[base_text] * 30,
        base_text.title().replace(" ", "\n"),
        *(replace_random_words(base_text, seed, 1 + seed % 5) for seed in range(90)),
        *(" ".join(words[start : start + 100]) for start in range(0, 300, 4)),
        *(" ".join(words[:end]) for end in range(1, 40)),
        *(f"{passage} {random_text(seed, seed % 25)}" for seed in range(100, 160)),
        *(random_text(seed, 40) for seed in range(200, 260)),
    ]
    random.Random(0).shuffle(texts)
    return with_doc_ids(texts, first=-20)


@given(st.lists(INT_SETS, max_size=8), st.integers(1, 6))
def test_merge_skip_matches_naive_count(lists, min_count):
    counts = Counter(value for values in lists for value in values)
    expected = sorted((value, n) for value, n in counts.items() if n >= min_count)
    assert (
        list(merge_skip(RaggedArray.from_lists(lists, np.int64), min_count)) == expected
    )


@settings(deadline=None)
@given(
    st.lists(st.tuples(INT_SETS, st.booleans()), min_size=1, max_size=12),
    INT_SETS,
    st.integers(1, 9),
)
def test_search_finds_all_allowed_sets_with_min_overlap(entries, query, min_overlap):
    sets, allowed = zip(*entries)
    index = InvertedIndex(RaggedArray.from_lists(sets, np.int64))
    overlaps = {i: len(set(query) & set(sets[i])) for i in np.flatnonzero(allowed)}
    actual = dict(zip(*index.search(np.array(query), min_overlap, np.array(allowed))))
    assert actual == {
        i: overlap for i, overlap in overlaps.items() if overlap >= min_overlap
    }


@pytest.mark.parametrize(("size", "threshold"), [(3, 0.9), (5, 0.8), (1, 0.4)])
def test_groups_and_degrees_match_brute_force_across_blocks(
    spark, monkeypatch, no_broadcast, size, threshold
):
    monkeypatch.setattr(cells, "BLOCK_SETS", 8)
    docs_df = create_documents_df(spark, make_near_duplicate_corpus())
    expected = brute_force_clusters(make_near_duplicate_corpus(), size, threshold)
    assert sorted(jaccard_join(docs_df, size, threshold).collect()) == expected
    assert sorted(find_jaccard_groups(docs_df, size, threshold).collect()) == [
        row[:3] for row in expected
    ]


def test_large_cluster_is_connected_without_cross_block_comparisons(spark, monkeypatch):
    monkeypatch.setattr(cells, "BLOCK_SETS", 16)
    original_search, block_counts = cells._search, []

    def search_spy(visits_df, *args):
        block_counts.append(
            visits_df.agg(F.max("open_blocks"), F.max("blocks")).first()
        )
        return original_search(visits_df, *args)

    monkeypatch.setattr(cells, "_search", search_spy)
    near_duplicates = with_doc_ids(
        replace_random_words(random_text(1, 200), seed, 1) for seed in range(1600)
    )
    assert {
        row.component_id
        for row in find_jaccard_groups(
            create_documents_df(spark, near_duplicates)
        ).collect()
    } == {0}
    assert block_counts == [(1, 100), (None, None)]


def test_near_duplicate_groups_query_matches_brute_force(spark, medium_dir):
    docs = [
        (row["doc_id"], row["text"]) for row in read_table_rows(medium_dir, "documents")
    ]
    expected = [row[:3] for row in brute_force_clusters(docs, 3, 0.9)]
    assert sorted(near_duplicate_groups(spark, medium_dir).collect()) == expected


def test_deduplication_uses_inclusive_threshold_and_keeps_one_row_per_group(spark):
    # Of the first text's ten shingles, the second has eight and the third five.
    words = random_text(5, 14).split()
    docs = [
        (doc_id, " ".join(words[:end])) for doc_id, end in ((1, 14), (2, 12), (3, 9))
    ]
    docs_df = create_documents_df(
        spark, [*docs, *docs, (4, None), (5, ""), (6, ""), (None, docs[0][1])]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.schema.names == docs_df.schema.names
    assert Counter(row["doc_id"] for row in collect_rows(deduplicated_df)) == Counter(
        [1, 3, 4, 5, 6, None]
    )


def test_empty_input_returns_no_groups(spark):
    assert collect_rows(find_jaccard_groups(create_documents_df(spark, []))) == []


def test_connected_components_on_chain_star_and_sparse_graphs(spark):
    rng = random.Random(0)
    edges = [
        *((node, node + 1) for node in range(300)),
        *((2**62, leaf) for leaf in range(1000, 1300)),
        *((rng.randrange(-400, 0), rng.randrange(-400, 0)) for _ in range(250)),
    ]
    with ScratchSpace(spark, "test") as scratch:
        edges_df = create_small_df(spark, edges, "a long, b long")
        actual = connected_components(edges_df, scratch).collect()
    non_loop_edges = [(a, b) for a, b in edges if a != b]
    expected = reference_connected_components(
        {node for edge in non_loop_edges for node in edge}, non_loop_edges
    )
    assert sorted(node for node, _ in actual) == sorted(expected)
    assert all(expected[node] == expected[component] for node, component in actual)
    assert len({component for _, component in actual}) == len(set(expected.values()))
