"""Tests for the built-in queries on the sample tables and the stages that chain the operators."""

import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from stayline.llm import plain_sql, queries
from stayline.sources.workspace import materialize
from tests.llm.corpora import create_documents_df, reference_token_ids
from tests.support import (
    assert_same_rows,
    pairwise_auc,
    collect_rows,
    run_duckdb_sql,
    read_table_rows,
)


def checksum(token_ids):
    return zlib.crc32(np.array(token_ids, "<u4").tobytes())


def read_texts_by_id(data_dir):
    return {
        row["doc_id"]: row["text"] for row in read_table_rows(data_dir, "documents")
    }


def with_source_metadata(docs_df):
    return docs_df.withColumns(
        {"source": lit("web"), "n_chars": F.length("text").cast("long")}
    )


@pytest.mark.parametrize("name", ["near_duplicate_groups", "nearest_vectors"])
def test_query_matches_reference_sql(spark, small_dir, name):
    expected = run_duckdb_sql(small_dir, getattr(plain_sql, name.upper()))
    assert_same_rows(collect_rows(getattr(queries, name)(spark, small_dir)), expected)


def test_packed_pieces_cover_all_documents_with_low_padding(spark, medium_dir):
    tokens_by_doc = {
        doc_id: reference_token_ids(text, 2)
        for doc_id, text in read_texts_by_id(medium_dir).items()
    }
    pieces = sorted(queries.packed_pieces(spark, medium_dir).collect())
    token_counts = Counter()
    for doc_id, start, length, crc, doc_tokens, _, offset in pieces:
        assert (start, doc_tokens) == (token_counts[doc_id], len(tokens_by_doc[doc_id]))
        assert (
            crc == checksum(tokens_by_doc[doc_id][start : start + length])
            and offset + length <= 4096
        )
        token_counts[doc_id] += length
    assert token_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert token_counts.total() > 0.98 * 4096 * len(
        {piece.sequence_id for piece in pieces}
    )


def test_stored_token_ids_match_tokenizer_output(spark, small_dir):
    expected, start = [], 0
    for doc_id, text in sorted(read_texts_by_id(small_dir).items()):
        token_ids = reference_token_ids(text, 1)
        expected.append((doc_id, start, len(token_ids), checksum(token_ids)))
        start += len(token_ids)
    assert sorted(queries.stored_token_ids(spark, small_dir).collect()) == expected


def test_toxicity_scores_have_high_auc_on_holdout_set(spark, medium_dir):
    predictions = {
        row["doc_id"]: row
        for row in collect_rows(queries.toxicity_scores(spark, medium_dir))
    }
    assert set(predictions) == set(read_texts_by_id(medium_dir))
    for doc_id, row in predictions.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert row["predicted"] == (row["score"] >= 0.3)
    holdout_rows = [
        row
        for row in read_table_rows(medium_dir, "labels")
        if predictions[row["doc_id"]]["held_out"]
    ]
    scores = [predictions[row["doc_id"]]["score"] for row in holdout_rows]
    assert pairwise_auc([row["toxic"] for row in holdout_rows], scores) > 0.95
