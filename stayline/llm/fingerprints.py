"""Document fingerprints built from the phrases of a locally consistent parse.

A fingerprint has the format ``root:hash,hash,...``. The root is a hash of the whole text. The rest
is a bottom-k sketch of the phrase hashes from all levels, used to estimate the fraction of phrases
that two texts share. Phrases do not depend on their offset, so moved text still matches.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_remove,
    array_size,
    array_union,
    greatest,
    lit,
    sort_array,
    split,
    substring_index,
    when,
)

from stayline.llm.corpus import select_id_and_text
from stayline.llm.parsing import parse_levels
from stayline.llm.ragged import RaggedArray, lengths_to_offsets
from stayline.llm.tasks import Batches, map_batches, map_texts, iter_text_chunks
from stayline.llm.texts import iter_chunk_bounds, to_code_points

SKETCH_SIZE = 64

_PARSE_CHUNK_BYTES = 2**18
_PHRASE_SCHEMA = pa.schema(
    dict.fromkeys(("doc_id", "level", "start", "length", "name"), pa.int64())
)


def fingerprint(text: Column | str, min_chars: int = 8) -> Column:
    """Compute a text's fingerprint from its phrases of at least ``min_chars`` code points.

    The result depends only on the text. A null text is treated as empty and has a root of 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        chunks = (
            texts[start:end]
            for start, end in iter_chunk_bounds(texts, _PARSE_CHUNK_BYTES)
        )
        return pa.array(
            [
                value
                for chunk in chunks
                for value in _compute_fingerprints(chunk, min_chars)
            ]
        )

    return map_texts(text, fingerprint_batch, pa.string())


def fingerprint_similarity(first: Column | str, second: Column | str) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two texts' phrases from their fingerprints.

    Identical texts score 1. Different texts that are too short to contain a phrase score 0.
    """
    roots = [substring_index(col, ":", 1) for col in (first, second)]
    sketches = [
        array_remove(split(substring_index(col, ":", -1), ","), "")
        for col in (first, second)
    ]
    union_sketch = F.slice(sort_array(array_union(*sketches)), 1, SKETCH_SIZE)
    shared_count = array_size(array_intersect(union_sketch, array_intersect(*sketches)))
    estimate = shared_count / greatest(array_size(union_sketch), lit(1))
    return when(roots[0] == roots[1], 1.0).otherwise(estimate)


def phrases(docs: DataFrame, min_chars: int = 64) -> DataFrame:
    """Extract every phrase of at least ``min_chars`` code points.

    Rows are parsed independently, regardless of id. A null or empty text has no phrases.

    Returns:
        ``doc_id``, the 1-based ``level``, ``start`` and ``length`` in code points, and the phrase
        hash as ``name``. Equal hashes indicate a shared passage.
    """

    def extract_phrases(batches: Batches) -> Batches:
        for chunk, texts in iter_text_chunks(batches, _PARSE_CHUNK_BYTES):
            for level_idx, (text_indices, hashes, lengths) in enumerate(
                parse_levels(to_code_points(texts))
            ):
                owners = hashes.owners
                char_offsets = lengths_to_offsets(lengths)
                columns = [
                    chunk["doc_id"].take(text_indices[owners]),
                    np.full(len(lengths), level_idx + 1),
                    char_offsets[:-1] - char_offsets[hashes.offsets[owners]],
                    lengths,
                    hashes.values.view(np.int64),
                ]
                yield pa.record_batch(columns, schema=_PHRASE_SCHEMA).filter(
                    lengths >= min_chars
                )

    return map_batches(select_id_and_text(docs), extract_phrases, _PHRASE_SCHEMA)


def _compute_fingerprints(texts: pa.Array, min_chars: int) -> list[str]:
    roots = np.zeros(len(texts), np.uint64)
    packed_keys = [np.empty(0, np.int64)]
    for text_indices, hashes, lengths in parse_levels(to_code_points(texts)):
        roots[text_indices] = hashes.values[hashes.offsets[:-1]]
        long_phrases = hashes.where(lengths >= min_chars)
        packed_keys.append(
            text_indices[long_phrases.owners] << 32
            | long_phrases.values.astype(np.uint32)
        )
    sorted_keys = np.sort(np.concatenate(packed_keys))
    keys_by_text = RaggedArray(
        sorted_keys, np.searchsorted(sorted_keys, np.arange(len(texts) + 1) << 32)
    )
    sketches = (
        hashes[:SKETCH_SIZE].astype(">u4")
        for hashes in keys_by_text.where(keys_by_text.run_starts())
    )
    return [
        f"{root:016x}:{sketch.tobytes().hex(',', 4)}"
        for root, sketch in zip(roots.tolist(), sketches)
    ]
