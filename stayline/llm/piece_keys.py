"""MinHash blocking keys for similar lines with many edits, using built-in Spark functions.

Similar lines share substrings between their edits. Each line is split into overlapping character
n-grams (*pieces*), and those with the smallest hashes become its keys (Broder, 1997). Two lines
with a common n-gram are missed only if all the keys of one of them overlap its edits.

Boilerplate phrases make poor keys because their buckets keep growing with unrelated lines. Each
line therefore generates some spare keys, then drops the same number of its most frequent keys.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    array_size,
    col,
    desc,
    encode,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    row_number,
    sequence,
    sort_array,
    substring,
    transform,
    when,
    xxhash64,
)

from stayline.llm.simhash import allowed_edits

MIN_KEYED_CHARS = 40

_KEYS_PER_LINE = 32
_SPARE_KEYS = 8
# N-gram size by minimum line length; long lines would share short n-grams by chance.
_PIECE_WIDTH_BY_LENGTH = {MIN_KEYED_CHARS: 10, 65: 12, 100: 16, 300: 20}
_WIDTH_REFERENCE_SIMILARITY = 0.8


def generate_piece_keys(lines: DataFrame, min_similarity: float) -> Iterator[DataFrame]:
    """Yield a DataFrame per length class, with a (``line``, ``bucket``) row per key of ``text``.

    A pair belongs to the class of the line with more ``chars``, so each class also includes shorter
    lines that could reach ``min_similarity``. A low similarity threshold uses shorter n-grams.
    Each row also has ``spare``, the number of keys its line can drop, and ``at``, the n-gram's start
    position. ``at`` is null if the line has a repeated n-gram or contains UTF-16 surrogate pairs.
    """
    n_chars = col("chars")
    class_starts = list(_PIECE_WIDTH_BY_LENGTH)
    width_scale = (1 - _WIDTH_REFERENCE_SIMILARITY) / (
        1 - min(min_similarity, _WIDTH_REFERENCE_SIMILARITY)
    )
    for start, end in zip(class_starts, [*class_starts[1:], 2**31]):
        class_lines = lines.where(
            n_chars.between(start - allowed_edits(lit(start), min_similarity), end - 1)
        )
        yield _select_min_hashes(
            class_lines, round(_PIECE_WIDTH_BY_LENGTH[start] * width_scale)
        )


def drop_spare_keys(keys: DataFrame) -> DataFrame:
    """Drop each line's ``spare`` keys with the largest bucket ``size``.

    The keys come from ``generate_piece_keys``. All lines in a ``length_class`` rank buckets in the
    same order, so two lines that share more keys than either can drop still share a bucket.
    """
    size_window = Window.partitionBy("line", "length_class").orderBy(
        desc("size"), "bucket"
    )
    ranked_keys = keys.withColumn("place", row_number().over(size_window))
    return ranked_keys.where("place > spare").drop("place")


def _select_min_hashes(lines: DataFrame, ngram_size: int) -> DataFrame:
    def hash_ngrams(utf16_bytes: Column) -> Column:
        last_start = greatest(octet_length(utf16_bytes) - 2 * ngram_size + 1, lit(1))
        starts = sequence(lit(1), last_start, lit(2))
        return transform(
            starts,
            lambda start: xxhash64(substring(utf16_bytes, start, 2 * ngram_size)),
        )

    # Bind the bytes to a lambda variable for constant-time slicing. For each n-gram, a string would
    # be scanned from its start and a binary column would be copied in full.
    hashes = transform(array(encode("text", "UTF-16BE")), hash_ngrams)[0]
    # Spark interprets lambdas, so use a separate projection to let the sort use code generation.
    hashed_lines = lines.select("line", "chars", hashes.alias("hashes"))
    hashed_lines = hashed_lines.withColumn("pieces", array_distinct("hashes"))
    keys = F.slice(sort_array("pieces"), 1, _KEYS_PER_LINE + _SPARE_KEYS)
    n_distinct = array_size("pieces")
    has_exact_positions = (n_distinct == array_size("hashes")) & (
        n_distinct + ngram_size - 1 == col("chars")
    )
    return hashed_lines.withColumn("bucket", explode(keys)).select(
        "line",
        "chars",
        "bucket",
        when(
            has_exact_positions, array_position("hashes", col("bucket")).cast("int")
        ).alias("at"),
        greatest(least(n_distinct - _KEYS_PER_LINE, lit(_SPARE_KEYS)), lit(0)).alias(
            "spare"
        ),
    )
