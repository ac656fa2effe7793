"""Convert documents to sets of hashed word n-grams (shingles)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode

from stayline.llm.ragged import (
    GOLDEN_GAMMA,
    RaggedArray,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)
from stayline.llm.tasks import Batches, map_batches, iter_text_chunks
from stayline.llm.texts import split_words, to_utf8_bytes

_SHINGLE_SET_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_shingles": pa.int64(),
        "digest": pa.binary(),
        "shingles": pa.list_(pa.int64()),
    }
)


def shingle_documents(
    docs_df: DataFrame, shingle_size: int, sample_fraction: float = 1.0
) -> DataFrame:
    """Return each ``doc_id`` with its ``shingles`` and the full set's size and 128-bit ``digest``.

    ``shingles`` contains only the hashes in the lowest ``sample_fraction`` of the hash range.
    """
    max_hash = min(int(sample_fraction * 2**64) - 2**63, 2**63 - 1)

    def shingle_batches(batches: Batches) -> Batches:
        for chunk, texts in iter_text_chunks(batches):
            sets = compute_shingle_sets(texts, shingle_size)
            digests = [xxhash.xxh3_128_digest(shingles) for shingles in sets]
            sampled = sets.where(sets.values <= max_hash).to_arrow()
            yield pa.record_batch(
                [chunk["doc_id"], sets.lengths, digests, sampled],
                schema=_SHINGLE_SET_SCHEMA,
            )

    return map_batches(docs_df, shingle_batches, _SHINGLE_SET_SCHEMA)


def count_shingle_frequencies(sets_df: DataFrame, min_id_col: str) -> DataFrame:
    """Return each ``shingle`` with its document ``frequency`` and lowest ID (``min_id_col``)."""
    postings_df = sets_df.select("doc_id", explode("shingles").alias("shingle"))
    return postings_df.groupBy("shingle").agg(
        count("*").alias("frequency"), F.min("doc_id").alias(min_id_col)
    )


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> RaggedArray:
    """Return the sorted, distinct 64-bit hashes of each text's ``shingle_size``-word n-grams.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer words
    than ``shingle_size`` produces one shingle of all its words; a text with no words produces none.
    """
    words, word_ids = split_words(pc.ascii_lower(texts))
    lengths = word_ids.lengths
    # Zero-pad between texts so that a text with too few words still fills one shingle.
    padded_offsets = lengths_to_offsets(lengths + shingle_size - 1)
    word_hashes = np.zeros(padded_offsets[-1], np.uint64)
    word_hashes[concat_ranges(padded_offsets[:-1], lengths)] = to_utf8_bytes(
        words
    ).hashes()[word_ids.values]
    counts = np.maximum(lengths - shingle_size + 1, lengths > 0)
    starts = concat_ranges(padded_offsets[:-1], counts)
    hashes = word_hashes[starts]
    for offset in range(1, shingle_size):
        hashes *= GOLDEN_GAMMA
        hashes += word_hashes[offset:][starts]
    return RaggedArray(
        mix64(hashes).view(np.int64), lengths_to_offsets(counts)
    ).as_sets()
