"""Pigeonhole blocking keys for lines that differ in one place, using only built-in functions.

A changed date or a typo flips about a seventh of the SimHash bits of a ten-word line, too many for
any block to still match. If the line is split into runs of words, however, the change falls within
one run, and the two lines match before and after that *gap*.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_size,
    col,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    sequence,
    shiftright,
    split,
    struct,
    when,
    xxhash64,
)

from stayline.llm.simhash import allowed_edits

END_KEY_COLUMNS = ["head", "tail", "longer_head", "longer_tail"]

_MIN_RUNS = 12


def end_keys(words_col: str) -> dict[str, Column]:
    """Build the ``END_KEY_COLUMNS``, which hash a line's prefix and suffix.

    Usually two are set, occasionally all four, and the rest are null. Lines that share a gap key
    also share an end key, so these act as a prefilter and few lines need gap keys at all.
    """

    def affix_length(word_count: Column) -> Column:
        return least(
            _words_per_run(word_count) * (_MIN_RUNS // 2), shiftright(word_count, 1)
        )

    def hash_affixes(length: Column, condition: Column) -> list[Column]:
        return [
            when(condition, xxhash64(F.slice(words_col, start, length)))
            for start in (lit(1), -length)
        ]

    base_length, extended_length = (
        affix_length(array_size(words_col) + extra_words) for extra_words in (0, 1)
    )
    return dict(
        zip(
            END_KEY_COLUMNS,
            hash_affixes(base_length, base_length > 0)
            + hash_affixes(extended_length, extended_length > base_length),
        )
    )


def generate_gap_keys(lines: DataFrame, min_similarity: float) -> DataFrame:
    """Assign each ``line`` a ``bucket`` per gap in its ``text``, at most 47 regardless of length.

    Each line is also split as if it had one more word, so that it can match lines that do. Gaps
    that exceed the edit budget for ``min_similarity`` produce no key. This keeps all lines in a
    bucket similar, so a template with a long variable part cannot fill one with dissimilar lines.
    """
    word_count = array_size("words")

    def build_split_spec(num_words: Column) -> Column:
        run_length = _words_per_run(num_words)
        return struct(
            run_length.alias("run"),
            (num_words - num_words % run_length - run_length).alias("kept"),
        )

    tokenized = lines.select(
        "line",
        split("text", " ").alias("words"),
        allowed_edits(F.length("text"), min_similarity).alias("allowed"),
    )
    splits = tokenized.select(
        "*",
        inline(
            array_distinct(
                array(build_split_spec(word_count), build_split_spec(word_count + 1))
            )
        ),
    )
    gaps = splits.withColumn("before", explode(sequence(lit(0), "kept", "run")))
    gap_start = col("before") + 1
    gap_width = word_count - col("kept")
    is_short_gap = F.length(
        array_join(F.slice("words", gap_start, gap_width), " ")
    ) < col("allowed")
    prefix_and_suffix = F.slice("words", 1, "before"), F.slice(
        "words", gap_start + gap_width, word_count
    )
    return gaps.where(is_short_gap).select(
        "line", xxhash64("before", *prefix_and_suffix).alias("bucket")
    )


def _words_per_run(word_count: Column) -> Column:
    """Return the run length in words, a power of two so lines of similar length split alike."""
    exponent = floor(log2(greatest(word_count / _MIN_RUNS, lit(1))))
    return F.pow(lit(2), exponent).cast("int")
