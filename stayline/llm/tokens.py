"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from stayline.llm.ragged import RaggedArray
from stayline.llm.texts import iter_chunk_bounds, lookup_indices, split_words
from stayline.llm.worker_memory import get_or_create_cached

ENCODE_BYTES = 4 * 2**20

_REMEMBERED_BYTES = 64 * 2**20
_BYTES_PER_CALL = 2**14
_SPACING_PROBE = " It's  a test,\tof 12 words.\r\n\nÜber 'll (x) 3 . 4 中 文 "


def read_tokenizer(path: str) -> str:
    """Read a tokenizer's JSON. It is serialized with the tasks, so executors don't need the file."""
    return Path(path).read_text(encoding="utf-8")


def get_encoder(tokenizer_json: str) -> Encoder:
    """Return the per-process encoder, so that a worker's tasks share its word cache."""
    return get_or_create_cached(Encoder, tokenizer_json)


class Encoder:
    """Batch encoder that matches ``Tokenizer.encode(text, add_special_tokens=False)``.

    If the tokenizer splits on whitespace and discards it, a text's ids are the concatenated ids of
    its words. Each word is then encoded once and stored in a size-bounded cache.
    """

    def __init__(self, tokenizer_json: str) -> None:
        # A task has one core; the library would otherwise start one thread per core on the host.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.largest_id = max(self._tokenizer.get_vocab().values())
        full_text_ids = self._encode_each(pa.array([_SPACING_PROBE]))
        per_word_ids = self._encode_each(pa.array(_SPACING_PROBE.split()))
        self._goes_by_word = np.array_equal(full_text_ids.values, per_word_ids.values)
        self._forget()

    def encode(self, texts: pa.Array, end_id: int) -> RaggedArray:
        """Return the uint32 token ids of each text, with ``end_id`` appended."""
        if self._goes_by_word:
            words, word_indices = split_words(texts)
            ids = word_indices.expand(self._encode_words(words.cast(pa.large_string())))
        else:
            ids = self._encode_each(texts)
        terminated_ids = np.insert(ids.values, ids.offsets[1:], end_id)
        return RaggedArray(terminated_ids, ids.offsets + np.arange(len(ids) + 1))

    def _encode_words(self, words: pa.Array) -> RaggedArray:
        if self._words.nbytes + self._ids.values.nbytes > _REMEMBERED_BYTES:
            self._forget()
        input_indices = lookup_indices(self._words, words)
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = words.take(misses)
        self._ids = RaggedArray.concat([self._ids, self._encode_each(new_words)])
        self._words = pa.concat_arrays([self._words, new_words])
        # Arrow's memory pool would otherwise retain every previous copy of the word cache.
        pa.default_memory_pool().release_unused()
        return self._ids.take(cache_indices)

    def _encode_each(self, texts: pa.Array) -> RaggedArray:
        parts = [RaggedArray.from_lists([], np.uint32)]
        for start, end in iter_chunk_bounds(texts, _BYTES_PER_CALL):
            raw = (
                texts[start:end].cast(pa.large_binary()).to_numpy(zero_copy_only=False)
            )
            encodings = self._tokenizer.encode_batch_fast(
                [text.decode(errors="replace") for text in raw],
                add_special_tokens=False,
            )
            parts.append(
                RaggedArray.from_lists(
                    [encoding.ids for encoding in encodings], np.uint32
                )
            )
        return RaggedArray.concat(parts)

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._ids = RaggedArray.from_lists([], np.uint32)
