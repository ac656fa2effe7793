"""SimHash (Charikar, 2002) of word lists and edit similarity of lines, in built-in functions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import product
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_max,
    array_repeat,
    array_size,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    floor,
    get,
    greatest,
    instr,
    isnull,
    levenshtein,
    lit,
    log2,
    octet_length,
    regexp_extract_all,
    replace,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    split,
    sqrt,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from stayline.functions.numbers import sum_or_zero

BLOCK_BITS = 32
BLOCK_COLUMNS = [f"block_{number}" for number in range(6)]

# Votes are counted in the lanes of a long. Seven features vote together in lanes of 4 bits, and
# these tallies are summed in lanes of 16. Words are hashed to 2**15 features, about half of which
# vote for any one bit, so no line is long enough to overflow a lane.
_FEATURES_PER_ROW = 7
_NARROW_LANE_MASK = 0x1111_1111_1111_1111
_WIDE_LANE_MASK = 0x0001_0001_0001_0001
_MAX_FEATURES = 2**15
_MAJORITY_BIT = 14

_PIECE_CHARS = 256
# Up to here the quadratic steps cost less than editing word by word or piece by piece.
_LONG_CHARS = 1536
# Up to here they cost less than looking for anchors.
_SHORT_CHARS = 80
_PART_CHARS = 4
# Unrelated stretches of text take an edit for so many of their characters, or for fewer.
_UNRELATED_CHARS_PER_EDIT = 1.5


def compute_simhash_blocks(
    lines: DataFrame, keys: Sequence[str], words: str
) -> DataFrame:
    """The keys of each row with the SimHash of its distinct words, cut into the integer ``BLOCKS``.

    Two hashes that differ in fewer bits than there are blocks agree in a whole block. The keys must
    tell the rows apart; if the rows are partitioned by some of them, nothing is shuffled.
    """
    features = array_distinct(
        transform(words, lambda w: F.hash(w).bitwiseAND(_MAX_FEATURES - 1))
    )
    longs = range(len(BLOCK_COLUMNS) // 2)
    voters = range(_FEATURES_PER_ROW)
    shifts = range(4)
    count = array_size("features")
    starts = when(count > 0, sequence(lit(0), count - 1, lit(_FEATURES_PER_ROW)))
    rows = lines.select(*keys, features.alias("features")).withColumn(
        "start", explode(starts)
    )

    def ballot(no: int, voter: int) -> Column:
        feature = get("features", col("start") + voter)
        return when(feature.isNull(), 0).otherwise(xxhash64(feature, lit(no)))

    def tally(no: int, shift: int) -> Column:
        bits = (shiftrightunsigned(f"ballot_{no}_{voter}", shift) for voter in voters)
        return reduce(add, (some.bitwiseAND(_NARROW_LANE_MASK) for some in bits))

    # With this added, a lane reaches its majority bit just if it has more than half of the votes.
    head_start = (2**_MAJORITY_BIT - 1 - shiftright(count, 1)) * _WIDE_LANE_MASK
    majorities = (
        rows.withColumns(
            {f"ballot_{n}_{v}": ballot(n, v) for n, v in product(longs, voters)}
        )
        .withColumns(
            {
                f"tally_{n}_{shift}": tally(n, shift)
                for n, shift in product(longs, shifts)
            }
        )
        .withColumn("head_start", when(col("start") == 0, head_start).otherwise(0))
        .groupBy(*keys)
        .agg(*(_majority_bits(f"tally_{no}").alias(f"bits_{no}") for no in longs))
    )
    halves = (
        shiftright(
            shiftleft(f"bits_{number // 2}", number % 2 * BLOCK_BITS), BLOCK_BITS
        )
        for number in range(len(BLOCK_COLUMNS))
    )
    return majorities.select(
        *keys, *(h.cast("int").alias(name) for h, name in zip(halves, BLOCK_COLUMNS))
    )


def allowed_edits(length: Column, least: float) -> Column:
    """The most edits that leave a text of this length a similarity of ``least``."""
    return floor(length * (1 - least) + 1e-6).cast("int")


def with_edit_verdict(
    pairs: DataFrame, first: str, second: str, least: float
) -> DataFrame:
    """Add ``is_similar``: whether ``1 - Levenshtein distance / longer length`` reaches ``least``.

    The distance takes quadratic time, so it is computed in full only where no bound decides.
    Editing between anchors, word by word or piece by piece can only overstate it. Editing just the
    stretch in which the texts differ most, or counting ``_spoilt_parts``, can only understate it.
    """
    one, other = col(first), col(second)
    longer, allowed, surplus, gaps = map(
        col, ["_longer", "_allowed", "_surplus", "_gaps"]
    )
    is_short = longer <= _SHORT_CHARS
    is_long = longer > _LONG_CHARS
    spaces = [
        octet_length(t) - octet_length(replace(t, lit(" "))) for t in (one, other)
    ]
    may_match_by_word = is_long | (spaces[0] == spaces[1])
    at_once = (
        when(F.abs(surplus) > allowed, False)
        .when(is_short, _is_within_edit_distance(one, other, allowed))
        .when(may_match_by_word & (_distance_by_word(one, other) <= allowed), True)
    )
    anchors = _find_anchors(one, other, longer, allowed, surplus)
    lengths = F.length(one), F.length(other)
    steps = [
        {"_longer": greatest(*lengths), "_surplus": lengths[0] - lengths[1]},
        {"_allowed": allowed_edits(longer, least)},
        {"_at_once": at_once},
        {
            "_gaps": when(
                isnull("_at_once"),
                _evaluate_once(anchors, lambda at: _split_at_anchors(one, other, at)),
            )
        },
    ]
    piece = lit(f"(?s).{{1,{_PIECE_CHARS}}}")
    pieces = (regexp_extract_all(text, piece, 0) for text in (one, other))
    verdict = (
        when(gaps.isNull(), col("_at_once"))
        .when(
            _distance_at_widest_gap(one, other, gaps, longer, allowed) > allowed, False
        )
        .when(_distance_in_gaps(one, other, gaps) <= allowed, True)
        .when(is_long & (_distance_in_parts(*pieces, gap=0) <= allowed), True)
        .when(
            is_long & (_unmatched_parts(first, second, allowed, surplus) > allowed),
            False,
        )
        .otherwise(_is_within_edit_distance(one, other, allowed))
    )
    prepared = reduce(lambda frame, columns: frame.withColumns(columns), steps, pairs)
    return prepared.select(*pairs.columns, verdict.alias("is_similar"))


def _majority_bits(tallies: str) -> Column:
    """An aggregate: the long whose bits are those that more than half of the voters chose.

    The steps after the sums are kept few: they become one Java method, and the JVM only interprets
    a method of over 8,000 bytes.
    """
    winners = []
    for bit in range(16):
        lanes = shiftrightunsigned(f"{tallies}_{bit % 4}", bit - bit % 4)
        votes = sum_or_zero(lanes.bitwiseAND(0xF * _WIDE_LANE_MASK) + col("head_start"))
        shift = shiftleft if bit > _MAJORITY_BIT else shiftrightunsigned
        has_won = votes.bitwiseAND(_WIDE_LANE_MASK << _MAJORITY_BIT)
        winners.append(shift(has_won, abs(bit - _MAJORITY_BIT)))
    return reduce(lambda bits, more: bits.bitwiseOR(more), winners)


def _unmatched_parts(
    first: str, second: str, allowed: Column, surplus: Column
) -> Column:
    """The parts of the first text that are nowhere in reach in the second. Each takes an edit."""

    def is_missing(part: Column, no: Column) -> Column:
        start = greatest(no * _PART_CHARS - shiftright(allowed + surplus, 1), lit(0))
        return ~substring(second, start + 1, allowed + _PART_CHARS).contains(part)

    parts = regexp_extract_all(first, lit(f"(?s).{{{_PART_CHARS}}}"), 0)
    return array_size(F.filter(parts, is_missing))


def _is_within_edit_distance(one: Column, other: Column, allowed: Column) -> Column:
    return call_function("levenshtein", one, other, allowed) >= 0


def _find_anchors(
    one: Column, other: Column, longer: Column, allowed: Column, surplus: Column
) -> Column:
    """The rising ``_places`` of evenly spaced snippets of one text that the other has in reach."""
    # Long texts would share narrow snippets by chance.
    width = (2 * log2(allowed / 2 + 2)).cast("int")
    stride = (2 * sqrt(longer + 1)).cast("int")

    def anchor(at: Column) -> Column:
        start = greatest(at - shiftright(allowed + surplus, 1), lit(1))
        found = instr(
            substring(other, start, allowed + width), substring(one, at, width)
        )
        return struct(at.alias("at"), start.alias("start"), found.alias("found"))

    def in_order(anchors: Column) -> Column:
        other_places = transform(
            anchors, lambda anchor: anchor["start"] + anchor["found"] - 1
        )
        return zip_with(anchors["at"], sort_array(other_places), _position_pair)

    tried = transform(sequence(lit(1), greatest(F.length(one), lit(1)), stride), anchor)
    return _evaluate_once(
        F.filter(tried, lambda snippet: snippet["found"] > 0), in_order
    )


def _position_pair(at: Column, other_at: Column) -> Column:
    return struct(at.alias("at"), other_at.alias("other_at"))


def _split_at_anchors(one: Column, other: Column, anchors: Column) -> Column:
    """Both texts cut at the anchors, as each part's ``size`` and the place it starts ``at``."""

    def gap(start: Column, end: Column) -> Column:
        return struct(
            (end["at"] - start["at"]).alias("size"),
            (end["other_at"] - start["other_at"]).alias("other_size"),
            start["at"].alias("at"),
            start["other_at"].alias("other_at"),
        )

    first = _position_pair(lit(1), lit(1))
    last = _position_pair(F.length(one) + 1, F.length(other) + 1)
    return zip_with(concat(array(first), anchors), concat(anchors, array(last)), gap)


def _distance_in_gaps(one: Column, other: Column, gaps: Column) -> Column:
    """The edits between two texts if none crosses an anchor."""
    parts = transform(gaps, lambda gap: substring(one, gap["at"], gap["size"]))
    others = transform(
        gaps, lambda gap: substring(other, gap["other_at"], gap["other_size"])
    )
    return _distance_in_parts(parts, others, gap=0)


def _distance_at_widest_gap(
    one: Column, other: Column, gaps: Column, longer: Column, allowed: Column
) -> Column:
    """The edits in a stretch just long enough to need too many; null if no gap is about as long.

    Taking equally many characters off the starts of two texts, or off their ends, never adds to
    their distance.
    """
    width = F.least(((allowed + 2) * _UNRELATED_CHARS_PER_EDIT).cast("int"), longer)

    def distance(gap: Column) -> Column:
        centred = gap["at"] + shiftright(
            gap["size"] - width + longer - F.length(one), 1
        )
        start = F.least(greatest(centred, lit(1)), longer - width + 1)
        parts = (
            substring(text, start, F.length(text) - longer + width)
            for text in (one, other)
        )
        return when(
            greatest(gap["size"], gap["other_size"]) > allowed, levenshtein(*parts)
        )

    return _evaluate_once(array_max(gaps), distance)


def _distance_by_word(one: Column, other: Column) -> Column:
    """The edits if surplus words go where the texts first differ in two words running."""

    def distance(texts: Column) -> Column:
        marks = zip_with(
            texts[0], texts[1], lambda a, b: when(a == b, "=").otherwise("x")
        )
        most = greatest(array_size(texts[0]), array_size(texts[1]))

        def padded(words: Column, parting: Column) -> Column:
            blanks = array_repeat(lit(None), most - array_size(words))
            return concat(
                F.slice(words, 1, parting - 1), blanks, F.slice(words, parting, most)
            )

        return _evaluate_once(
            instr(concat(array_join(marks, ""), lit("xx")), "xx"),
            lambda at: _distance_in_parts(
                padded(texts[0], at), padded(texts[1], at), gap=1
            ),
        )

    return _evaluate_once(array(split(one, " "), split(other, " ")), distance)


def _evaluate_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return transform(array(value), use)[0]


def _distance_in_parts(first: Column, second: Column, gap: int) -> Column:
    """The edits that turn each part into its counterpart; ``gap`` characters precede a part."""

    def edits(one: Column, other: Column) -> Column:
        unpaired = F.length(coalesce(one, other)) + gap
        return when(one == other, 0).otherwise(
            coalesce(levenshtein(one, other), unpaired)
        )

    return aggregate(zip_with(first, second, edits), lit(0), lambda total, n: total + n)
