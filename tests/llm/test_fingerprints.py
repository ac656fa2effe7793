from itertools import groupby

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from stayline.llm.fingerprints import fingerprint, fingerprint_similarity, phrases
from stayline.llm.parsing import parse_levels
from stayline.llm.ragged import RaggedArray
from stayline.llm.texts import to_code_points
from stayline.sources.tables import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    with_doc_ids,
    random_text,
)
from tests.support import collect_rows


def reference_parse(text):
    """Return the phrase hashes at each level, parsing one symbol at a time."""
    symbols, levels = list(map(ord, text)), []
    while symbols and (len(symbols) > 1 or not levels):
        runs = [list(run) for _, run in groupby(symbols)]
        labels = [run[0] for run in runs]
        for _ in range(4):
            differences = [a ^ b for a, b in zip(labels, [labels[0] ^ 1, *labels])]
            bits = [
                (difference & -difference).bit_length() - 1
                for difference in differences
            ]
            labels = [2 * bit + (label >> bit & 1) for label, bit in zip(labels, bits)]
        assert max(labels) < 6 and all(a != b for a, b in zip(labels, labels[1:]))
        segments = [[]]
        for i, run in enumerate(runs):
            if 1 < i < len(runs) - 1 and labels[i - 1] < labels[i] > labels[i + 1]:
                segments.append([])
            segments[-1] += run
        symbols = RaggedArray.from_lists(segments, np.uint64).hashes().tolist()
        levels.append(symbols)
    return levels


def compute_similarities(spark, pairs):
    pairs_df = create_small_df(spark, pairs, "one string, other string")
    fingerprints_df = pairs_df.select(
        fingerprint("one").alias("one"), fingerprint("other").alias("other")
    )
    return [
        value
        for (value,) in fingerprints_df.select(
            fingerprint_similarity("one", "other")
        ).collect()
    ]


@settings(deadline=None)
@given(st.lists(st.text() | st.text("ab", max_size=200), min_size=1, max_size=6))
def test_batch_parsing_matches_per_text_reference(texts):
    actual = [[] for _ in texts]
    for text_indices, hashes, lengths in parse_levels(to_code_points(pa.array(texts))):
        for i, phrase_hashes, phrase_lengths in zip(
            text_indices, hashes, RaggedArray(lengths, hashes.offsets)
        ):
            actual[i].append(phrase_hashes.tolist())
            assert phrase_lengths.sum() == len(texts[i])
    assert actual == [reference_parse(text) for text in texts]


def test_interior_phrases_are_shift_invariant(spark):
    passage = random_text(1, 600)
    docs = [
        (shift, random_text(shift, 50)[:shift] + passage + random_text(-shift, 20))
        for shift in range(12)
    ]
    interior_phrases = {shift: set() for shift, _ in docs}
    for phrase in collect_rows(
        phrases(create_documents_df(spark, docs), min_chars=1).where("level <= 4")
    ):
        start = phrase["start"] - phrase["doc_id"]
        if 500 <= start <= len(passage) - 500 - phrase["length"]:
            interior_phrases[phrase["doc_id"]].add(
                (phrase["level"], start, phrase["length"], phrase["name"])
            )
    assert len(interior_phrases[0]) > 500 and all(
        actual == interior_phrases[0] for actual in interior_phrases.values()
    )
    hash_text_pairs = {
        (phrase_hash, passage[start : start + length])
        for _, start, length, phrase_hash in interior_phrases[0]
    }
    assert len(hash_text_pairs) == len(dict(hash_text_pairs))


def test_similarity_reflects_text_overlap(spark):
    a, b, c, d = (random_text(seed, 500) for seed in range(4))
    variants = [a + b + c, c + a + b, a + b + d, d]
    identical, reordered, edited, unrelated = compute_similarities(
        spark, [(a + b + c, variant) for variant in variants]
    )
    assert (
        identical == 1 and reordered > 0.85 and 0.3 < edited < 0.7 and unrelated < 0.05
    )


def test_texts_below_min_phrase_length_are_similar_only_if_equal(spark):
    pairs = [(None, ""), ("a", "a"), ("a", "b"), ("", random_text(1, 50))]
    assert compute_similarities(spark, pairs) == [1, 1, 0, 0]


def test_fingerprint_is_deterministic_and_covers_full_text(spark):
    texts = [*EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[-1] + ".", "a" * 3001]
    docs_df = create_documents_df(
        spark, [*with_doc_ids(texts), *((None, text) for text in reversed(texts))], 5
    )
    rows = docs_df.select("text", fingerprint("text")).collect()
    distinct_pairs = {(text or "", text_fingerprint) for text, text_fingerprint in rows}
    assert (
        len(distinct_pairs)
        == len({text_fingerprint for _, text_fingerprint in distinct_pairs})
        == len(texts) - 1
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_rows(create_documents_df(spark, []).select(fingerprint("text"))) == []
    )
    assert (
        collect_rows(
            phrases(create_documents_df(spark, [(1, None), (2, "")]), min_chars=0)
        )
        == []
    )
