"""Test the array helpers and the encoder against plain Python reference implementations."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stayline.llm import tokens
from stayline.llm.ragged import RaggedArray
from stayline.llm.texts import iter_chunk_bounds, to_code_points, split_words
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    reference_token_ids,
    random_text,
    tokenizer_path,
)

INT_LISTS = st.lists(st.lists(st.integers(0, 5), max_size=6), max_size=8)
TEXTS = st.lists(st.text() | st.text("aB' \n\t\x0b\x1c ́s1."), min_size=1, max_size=6)


def as_lists(sequences: RaggedArray) -> list[list[int]]:
    return [sequence.tolist() for sequence in sequences]


@given(INT_LISTS)
def test_sets_and_hashes_are_computed_per_sequence(lists):
    sequences = RaggedArray.from_lists(lists, np.uint64)
    assert as_lists(sequences.as_sets()) == [sorted(set(values)) for values in lists]
    hash_pairs = set(zip(map(tuple, lists), sequences.hashes().tolist()))
    assert (
        len(hash_pairs)
        == len(set(map(tuple, lists)))
        == len({hash_value for _, hash_value in hash_pairs})
    )


@settings(deadline=None)
@given(TEXTS)
def test_split_words_and_to_code_points_handle_sliced_arrays(texts):
    array = pa.array(["skipped", *texts])[1:]
    words, word_indices = split_words(array)
    actual = [words.take(sequence).to_pylist() for sequence in word_indices]
    assert actual == [re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts]
    assert as_lists(to_code_points(array)) == [list(map(ord, text)) for text in texts]


def test_chunks_cover_all_rows_without_splitting_long_texts():
    texts = pa.array(["ab", None, "c" * 50, "", "de", "fgh"])
    assert list(iter_chunk_bounds(texts, 4)) == [(0, 2), (2, 3), (3, 5), (5, 6)]


@settings(deadline=None)
@given(TEXTS)
def test_encoding_with_word_cache_matches_tokenizer(texts):
    encoder = tokens.get_encoder(tokens.read_tokenizer(tokenizer_path()))
    assert as_lists(encoder.encode(pa.array(texts), 2)) == [
        reference_token_ids(text, 2) for text in texts
    ]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoding_matches_tokenizer_after_cache_overflow(name, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 1000)
    encoder = tokens.Encoder(tokens.read_tokenizer(tokenizer_path(name)))
    for texts in (
        [text or "" for text in EDGE_CASE_TEXTS],
        [random_text(1, 500), random_text(2, 500)],
        [""],
    ):
        expected = [reference_token_ids(text, 7, name) for text in texts]
        assert as_lists(encoder.encode(pa.array(texts), 7)) == expected
