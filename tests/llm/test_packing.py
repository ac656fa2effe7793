from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from stayline.llm.packing import pack_sequences, compute_piece_lengths, unpack_pieces
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    unpack_token_ids,
    create_documents_df,
    with_doc_ids,
    reference_token_ids,
    random_text,
    tokenizer_path,
)
from tests.support import physical_plan, collect_rows

CAPACITY = 256
DOCS = with_doc_ids(
    [*EDGE_CASE_TEXTS, *(random_text(seed, seed % 170) for seed in range(600))]
)


@pytest.fixture(scope="module")
def packed(spark):
    return pack_sequences(
        create_documents_df(spark, DOCS), tokenizer_path(), 2, CAPACITY, pad_id=9
    )


@given(st.integers(1, 20_000), st.integers(1, 4096), st.sampled_from([0, 0.02, 0.5]))
def test_piece_lengths_respect_max_padding(n_tokens, capacity, max_padding):
    lengths = compute_piece_lengths(n_tokens, capacity, max_padding)
    assert sum(lengths) == n_tokens and min(lengths) > 0
    padded_length = sum(capacity // (capacity // length) for length in lengths)
    assert padded_length - n_tokens <= max_padding * n_tokens


def test_documents_within_capacity_are_not_split_when_padding_allows():
    assert all(
        compute_piece_lengths(n_tokens, 4096, 1.0) == [n_tokens]
        for n_tokens in range(1, 4097)
    )


def test_unpacked_pieces_reconstruct_all_documents(packed):
    restored = defaultdict(list)
    for piece in sorted(
        collect_rows(unpack_pieces(packed)), key=lambda piece: piece["start"]
    ):
        assert piece["start"] == len(restored[piece["doc_id"]])
        restored[piece["doc_id"]] += unpack_token_ids(piece["token_ids"])
    assert restored == {doc_id: reference_token_ids(text, 2) for doc_id, text in DOCS}


def test_sequence_pieces_are_contiguous_and_match_size_class(packed):
    sequences = collect_rows(packed)
    assert len({sequence["sequence_id"] for sequence in sequences}) == len(sequences)
    for sequence in sequences:
        offset = 0
        for piece in sequence["pieces"]:
            assert piece["offset"] == offset
            assert sequence["size_class"] in (None, CAPACITY // piece["length"])
            offset += piece["length"]
        assert sequence["size_class"] in (None, len(sequence["pieces"]))
        assert sequence["n_tokens"] == offset <= CAPACITY
        assert unpack_token_ids(sequence["token_ids"])[offset:] == [9] * (
            CAPACITY - offset
        )
    assert sum(sequence["n_tokens"] for sequence in sequences) > 0.98 * CAPACITY * len(
        sequences
    )


def test_packs_duplicate_rows_and_null_ids(spark):
    docs_df = create_documents_df(spark, [(1, "hello")] * 3 + [(None, None)])
    pieces = collect_rows(unpack_pieces(pack_sequences(docs_df, tokenizer_path(), 2)))
    assert Counter((p["doc_id"], p["doc_tokens"]) for p in pieces) == {
        (1, 2): 3,
        (None, 1): 1,
    }


def test_empty_input_returns_no_sequences(spark):
    assert (
        collect_rows(
            pack_sequences(create_documents_df(spark, []), tokenizer_path(), 2)
        )
        == []
    )


def test_packing_prunes_columns_and_avoids_shuffle(spark, small_dir):
    docs_df = spark.read.parquet(f"{small_dir}/documents.parquet")
    plan = physical_plan(pack_sequences(docs_df, tokenizer_path(), 2))
    assert "Exchange" not in plan and "struct<doc_id:bigint,text:string>" in plan
