"""Detect licence notices using a positional index of their rarest words.

The first pass computes the document frequency of each template word. The rarest words of each key
phrase (its anchors) are then indexed with their template positions. The second pass looks up each
document's anchors, intersects their postings by relative position, and verifies the candidates.
A match contains every key phrase, and therefore every anchor, so the index has no false negatives.
"""

from __future__ import annotations

import re
import string
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.llm.corpus import select_id_and_text
from stayline.llm.license_templates import TEMPLATES, Template
from stayline.llm.ragged import RaggedArray
from stayline.llm.tasks import Batches, map_batches, iter_text_chunks
from stayline.llm.texts import lookup_indices, split_words, translate

_ANCHORS_PER_PHRASE = 2
_WORD_DELIMITERS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _WORD_DELIMITERS,
    string.ascii_lowercase.encode() + b" " * len(_WORD_DELIMITERS),
)
_MATCH_FIELDS = {
    "template_no": pa.int32(),
    "label": pa.string(),
    "first_word": pa.int64(),
    "end_word": pa.int64(),
    "score": pa.float64(),
}
_SCAN_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
        "matches": pa.list_(pa.struct(_MATCH_FIELDS)),
    }
)
_DOC_FREQUENCY_SCHEMA = pa.schema({"word": pa.int64(), "documents": pa.int64()})


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_score: float = 0.5,
    max_drift: int = 6,
) -> DataFrame:
    """Find all licence template matches in the full text of each document.

    Words are runs of letters, digits and non-ASCII characters; only A to Z are lower-cased.
    Each input row produces one output row, regardless of its id. A null or empty text has no words
    and no matches.

    Args:
        docs: DataFrame with ``doc_id`` and ``text``; other columns are ignored.
        templates: Templates to search for. The words of a key phrase must appear consecutively.
        min_score: Minimum fraction of a template's words, weighted by inverse document frequency,
            that must appear at their expected positions.
        max_drift: Maximum distance, in words, of a key phrase or word from its expected position.

    Returns:
        ``doc_id``, ``n_words`` and ``matches`` in text order. Each match has a ``template_no``,
        ``label``, ``score``, and the ``first_word`` (0-based) and ``end_word`` (exclusive) spanning
        its key phrases.
    """
    docs = select_id_and_text(docs)
    vocabulary, _ = _tokenize(
        pa.array([template.wording for template in templates], pa.string())
    )
    patterns = [_compile_template(template, vocabulary) for template in templates]
    index = _RareWordIndex(patterns, _compute_idf(docs, vocabulary), max_drift)

    def scan_batches(batches: Batches) -> Batches:
        for chunk, texts in iter_text_chunks(batches):
            words = _encode_words(texts, vocabulary)
            matches: list[list[tuple]] = [[] for _ in range(len(words))]
            for row in np.flatnonzero(
                words.where(index.is_anchor[words.values]).lengths
            ):
                row_matches = (
                    match
                    for match in index.matches(words[row])
                    if match[-1] >= min_score
                )
                matches[row] = sorted(
                    row_matches, key=lambda match: (match[2], match[0])
                )
            yield pa.record_batch(
                [chunk["doc_id"], words.lengths, matches], schema=_SCAN_SCHEMA
            )

    return map_batches(docs, scan_batches, _SCAN_SCHEMA)


class _CompiledTemplate(NamedTuple):
    """A template encoded as vocabulary ids, with the position range of each key phrase."""

    label: str
    words: np.ndarray
    phrases: list[range]


class _RareWordIndex:
    def __init__(
        self, patterns: list[_CompiledTemplate], idf: np.ndarray, max_drift: int
    ) -> None:
        self._patterns = patterns
        self._rarity = idf
        self._max_drift = max_drift
        self._postings = defaultdict(list)
        for pattern_idx, pattern in enumerate(patterns):
            for phrase in pattern.phrases:
                words = pattern.words[phrase]
                for offset in np.argsort(-idf[words], kind="stable")[
                    :_ANCHORS_PER_PHRASE
                ]:
                    self._postings[words[offset]].append(
                        (pattern_idx, phrase, int(offset))
                    )
        # The extra last entry covers out-of-vocabulary words, which are encoded as -1.
        self.is_anchor = np.zeros(len(idf) + 1, bool)
        self.is_anchor[list(self._postings)] = True

    def matches(self, words: np.ndarray) -> Iterator[tuple]:
        """Yield a match for each occurrence of a first key phrase followed by all the others."""
        phrase_positions = self._phrase_places(words)
        for pattern_idx in {pattern_idx for pattern_idx, _ in phrase_positions}:
            pattern = self._patterns[pattern_idx]
            phrase_starts = [
                phrase_positions.get((pattern_idx, phrase), [])
                for phrase in pattern.phrases
            ]
            for match_start in phrase_starts[0]:
                if (
                    shifts := self._align(pattern, phrase_starts, match_start)
                ) is not None:
                    match_end = pattern.phrases[-1].stop + int(shifts[-1])
                    yield pattern_idx, pattern.label, match_start, match_end, self._score(
                        pattern, shifts, words
                    )

    def _phrase_places(self, words: np.ndarray) -> dict[tuple[int, range], list[int]]:
        """Return each key phrase's sorted start positions, found by anchor and then verified."""
        anchor_counts = Counter(
            (pattern_idx, phrase, position - offset)
            for position in np.flatnonzero(self.is_anchor[words]).tolist()
            for pattern_idx, phrase, offset in self._postings[words[position]]
        )
        phrase_positions = defaultdict(list)
        for (pattern_idx, phrase, start), n_anchors in anchor_counts.items():
            if n_anchors == min(_ANCHORS_PER_PHRASE, len(phrase)) and start >= 0:
                expected_words = self._patterns[pattern_idx].words[phrase]
                if np.array_equal(words[start : start + len(phrase)], expected_words):
                    phrase_positions[pattern_idx, phrase].append(start)
        return phrase_positions

    def _align(
        self,
        pattern: _CompiledTemplate,
        phrase_starts: list[list[int]],
        match_start: int,
    ) -> np.ndarray | None:
        """Return each template word's shift in the text, or None if a key phrase does not align."""
        shifts = np.full(len(pattern.words), match_start - pattern.phrases[0].start)
        for prev_phrase, phrase, positions in zip(
            pattern.phrases, pattern.phrases[1:], phrase_starts[1:]
        ):
            min_start = (
                max(prev_phrase.stop, phrase.start - self._max_drift) + shifts[-1]
            )
            idx = bisect_left(positions, min_start)
            if (
                idx == len(positions)
                or positions[idx] > phrase.start + shifts[-1] + self._max_drift
            ):
                return None
            shifts[phrase.start :] = positions[idx] - phrase.start
        return shifts

    def _score(
        self, pattern: _CompiledTemplate, shifts: np.ndarray, words: np.ndarray
    ) -> float:
        expected_positions = np.arange(len(shifts)) + shifts
        windows = expected_positions[:, None] + np.arange(
            -self._max_drift, self._max_drift + 1
        )
        in_bounds = (windows >= 0) & (windows < len(words))
        is_match = in_bounds & (
            words.take(windows, mode="clip") == pattern.words[:, None]
        )
        weights = self._rarity[pattern.words]
        return float((weights * is_match.any(axis=1)).sum() / weights.sum())


def _tokenize(texts: pa.Array) -> tuple[pa.Array, RaggedArray]:
    return split_words(translate(texts, _NORMALIZATION_TABLE))


def _encode_words(texts: pa.Array, vocabulary: pa.Array) -> RaggedArray:
    """Encode each text as vocabulary ids, using -1 for out-of-vocabulary words."""
    distinct_words, words = _tokenize(texts)
    return RaggedArray(
        lookup_indices(distinct_words, vocabulary)[words.values], words.offsets
    )


def _compile_template(template: Template, vocabulary: pa.Array) -> _CompiledTemplate:
    segments = _encode_words(
        pa.array(re.split(r"\{([^{}]*)\}", template.wording)), vocabulary
    )
    phrases = [
        range(*segments.offsets[i : i + 2].tolist()) for i in range(1, len(segments), 2)
    ]
    if not phrases or not all(phrases):
        raise ValueError(
            f"a template of {template.label} needs key phrases with words in them"
        )
    return _CompiledTemplate(template.label, segments.values, phrases)


def _compute_idf(docs: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """Compute each vocabulary word's IDF over all documents. Each task emits one row per word."""
    vocab_size = len(vocabulary)

    def count_doc_frequencies(batches: Batches) -> Batches:
        doc_counts = np.zeros(vocab_size + 1, np.int64)
        for _, texts in iter_text_chunks(batches):
            words = _encode_words(texts, vocabulary)
            np.add.at(doc_counts, words.where(words.values >= 0).as_sets().values, 1)
            doc_counts[vocab_size] += len(words)
        yield pa.record_batch(
            [np.arange(vocab_size + 1), doc_counts], schema=_DOC_FREQUENCY_SCHEMA
        )

    totals = (
        map_batches(docs, count_doc_frequencies, _DOC_FREQUENCY_SCHEMA)
        .groupBy("word")
        .agg(F.sum("documents"))
    )
    doc_counts = np.zeros(vocab_size + 1)
    for word_id, total in totals.collect():
        doc_counts[word_id] = total
    return 1 + np.log((1 + doc_counts[vocab_size]) / (1 + doc_counts[:vocab_size]))
