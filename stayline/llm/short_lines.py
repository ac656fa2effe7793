"""An exact edit-similarity join of short lines (Pass-Join; Li, Deng, Wang and Feng, 2011).

A single typo can change every blocking key of a short line. However, if a line that allows k edits
is split into k + 1 segments, every similar line of equal or shorter length must contain one of
those segments at a nearby position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    bitwise_not,
    call_function,
    col,
    explode,
    floor,
    get,
    least,
    lit,
    max_by,
    regexp_extract_all,
    sequence,
    sort_array,
    substring,
    transform,
    when,
    xxhash64,
)

from stayline.llm.simhash import allowed_edits
from stayline.sources.workspace import ScratchSpace

_CHAR_MASK_COLUMNS = ["once", "twice", "thrice"]


def find_short_line_links(
    lines_df: DataFrame, threshold: float, scratch: ScratchSpace
) -> DataFrame:
    """Return the similar (``line``, ``other``) pairs that belong to different components.

    Args:
        lines_df: One row per distinct ``text``, with its ``line`` ID, its length in ``chars``, and
            a ``component`` shared by lines that are already known to be connected.
        threshold: Minimum edit similarity.
        scratch: Storage for intermediate results.
    """
    char_masks = {
        name: _char_bitmask(col("sorted"), i)
        for i, name in enumerate(_CHAR_MASK_COLUMNS)
    }
    chars_df = lines_df.withColumn(
        "sorted", sort_array(regexp_extract_all("text", lit("."), 0))
    )
    masks_df = chars_df.withColumns(
        {"allowed": allowed_edits(col("chars"), threshold), **char_masks}
    )
    lines_df = scratch.store(masks_df.drop("sorted"))
    segments_df = scratch.store(_bucket_by_shifted_parts(lines_df))
    widths = [width for (width,) in segments_df.select("width").distinct().collect()]

    # Skip the self-join of each bucket's largest component, so its cost is linear in its size.
    sizes_df = segments_df.groupBy("bucket", "component").count()
    largest_df = scratch.store(
        sizes_df.groupBy("bucket").agg(max_by("component", "count").alias("top"))
    )
    is_outside_largest = col("component") != col("top")
    sides = explode(when(is_outside_largest, lit([True, False])).otherwise(lit([True])))
    left_df = segments_df.join(largest_df, "bucket").withColumn("side", sides)
    right_df = (
        _bucket_by_substrings(lines_df, widths)
        .join(largest_df, "bucket")
        .withColumn("side", is_outside_largest)
    )
    right_df = right_df.select(
        "bucket", "side", *(col(c).alias(f"its_{c}") for c in lines_df.columns)
    )

    length_diff = col("chars") - col("its_chars")
    max_edits = col("allowed")
    missing_chars = sum(
        bit_count(col(c).bitwiseAND(bitwise_not(f"its_{c}")))
        for c in _CHAR_MASK_COLUMNS
    )
    is_candidate = (
        (length_diff >= 0)
        & (F.abs(length_diff + col("shift")) <= max_edits - col("no"))
        & (missing_chars <= max_edits)
        & (col("component") != col("its_component"))
    )
    distance = call_function("levenshtein", col("text"), col("its_text"), max_edits)
    matches_df = left_df.join(right_df, ["bucket", "side"]).where(
        is_candidate & (distance >= 0)
    )
    return matches_df.select("line", col("its_line").alias("other"))


def _bucket_by_shifted_parts(lines_df: DataFrame) -> DataFrame:
    """Assign each line a ``bucket`` per segment and per ``shift`` that edits could cause.

    At least one unchanged segment is preceded by exactly as many edits as segments, which bounds
    its shift.
    """
    index, max_edits = col("no"), col("allowed")
    start, end = (
        floor(i * col("chars") / (max_edits + 1)).cast("int")
        for i in (index, index + 1)
    )
    segment = substring("text", start + 1, end - start)
    return (
        lines_df.where(max_edits > 0)
        .withColumn("no", explode(sequence(lit(0), max_edits)))
        .withColumn("shift", explode(sequence(-index, least(index, max_edits - index))))
        .withColumns(
            {"width": end - start, "bucket": xxhash64(segment, start + col("shift"))}
        )
    )


def _bucket_by_substrings(lines_df: DataFrame, widths: list[int]) -> DataFrame:
    """Assign each line a ``bucket`` for every substring whose length is in ``widths``."""
    offset, width = col("at"), col("width")
    return (
        lines_df.withColumn("width", explode(lit(widths).cast("array<int>")))
        .where("width <= chars")
        .withColumn("at", explode(sequence(lit(0), col("chars") - width)))
        .withColumn("bucket", xxhash64(substring("text", offset + 1, width), offset))
    )


def _char_bitmask(sorted_chars: Column, n: int) -> Column:
    """Build a bitmask of the characters that occur more than ``n`` times.

    A single edit clears at most one bit.
    """
    frequent_chars = F.filter(
        sorted_chars, lambda char, i: get(sorted_chars, i + n) == char
    )
    zero, one = (lit(value).cast("long") for value in (0, 1))
    bits = transform(
        frequent_chars, lambda char: call_function("shiftleft", one, F.ascii(char))
    )
    return aggregate(bits, zero, lambda acc, bit: acc.bitwiseOR(bit))
