"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable, Sequence
from functools import cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from stayline.sources.tables import create_small_df

Doc = tuple[int | None, str | None]

_SYLLABLES = (
    "ba ce di fo gu ha je ki lo mu na pe qui ro su ta ve wi xo zu än él".split()
)
# Column names the operators use internally, plus one that needs quoting.
_CONFLICTING_COLUMNS = (
    "count cell copies digest document draw first kept line line_no line_nos lines n_lines origin "
    "rate row score shingles size start toxic words a.b"
).split()


def random_text(seed: int, num_words: int) -> str:
    """Generate a text of synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return the text with `num_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "one",
    "Two WORDS",
    "  leading and trailing  ",
    "nul\x00 form\x0cfeed no break line separator next\u0085line",
    "İSTANBUL ΟΔΟΣ straße é ́ 漢字かな 🙂🙂 it's 12345 <|endoftext|>!",
    "a" * 3000,
    "ab " * 2000,
    random_text(1, 60_000),
]


def with_doc_ids(texts: Iterable[str | None], first: int = 0) -> list[Doc]:
    return list(enumerate(texts, first))


def create_documents_df(
    spark: SparkSession, docs: Sequence[Doc], num_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame with extra columns to expose column name collisions."""
    df = create_small_df(spark, docs, "doc_id long, text string").repartition(
        num_partitions
    )
    return df.select("*", *(lit(name).alias(name) for name in _CONFLICTING_COLUMNS))


def tokenizer_path(file_name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], file_name)


@cache
def _tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def reference_token_ids(
    text: str | None, eos_id: int, tokenizer_file: str = "word_bpe_49k.json"
) -> list[int]:
    """Encode the text directly with the tokenizer and append the EOS token ID."""
    encoding = _tokenizer(tokenizer_path(tokenizer_file)).encode(
        text or "", add_special_tokens=False
    )
    return [*encoding.ids, eos_id]


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()


def reference_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
