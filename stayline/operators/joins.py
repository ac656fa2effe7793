"""Many-to-one joins from fact tables to lookup tables that avoid skew from hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from stayline.functions.numbers import sum_or_zero
from stayline.operators.balance import shuffle_partitions
from stayline.sources.workspace import materialize

BROADCAST_BYTES = 128 * 2**20

_BYTES_PER_FIELD = 16
_MAX_SALTS = 2048


class LookupTable:
    """A lookup table that chooses a broadcast or salted join based on its size.

    The table is materialized and measured once. A small table is broadcast to avoid shuffling the
    facts, since Spark would only learn its size after that shuffle. A large one uses a salted join.
    """

    def __init__(self, table: DataFrame, key: Sequence[str]) -> None:
        self._table = materialize(table)
        self._key = list(key)
        text_bytes = octet_length(struct("*").cast("string"))
        row_bytes = text_bytes + _BYTES_PER_FIELD * len(table.columns)
        self.is_small = (
            self._table.agg(sum_or_zero(row_bytes)).first()[0] <= BROADCAST_BYTES
        )

    def join_to(self, facts: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``facts`` to this table. See ``salted_join`` for the supported join types."""
        if self.is_small:
            return facts.join(broadcast(self._table), self._key, how)
        return salted_join(facts, self._table, self._key, how)


def semi_join(facts: DataFrame, other_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the facts whose join key appears in ``other_df``, which is usually much smaller."""
    return LookupTable(other_df.select(*key).distinct(), key).join_to(
        facts, "left_semi"
    )


def salted_join(
    facts: DataFrame, lookup: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Join facts to a lookup table of any size, salting hot keys.

    One pass over the join key finds every key with more than one partition's share of the facts;
    there are fewer such keys than partitions. Their facts are spread across all partitions, and
    only their lookup rows are replicated. ``how`` must be a join type that drops unmatched lookup
    rows: inner, left, left_semi or left_anti.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat the copied lookup rows")
    num_salts = min(max(shuffle_partitions(facts.sparkSession), 2), _MAX_SALTS)
    key_hash = xxhash64(*key)
    hot_hashes = (
        facts.select(key_hash.alias("key")).freqItems(["key"], 1 / num_salts).first()[0]
    )
    is_hot = key_hash.isin(hot_hashes)
    salt = when(is_hot, pmod(F.hash(*facts.columns), lit(num_salts))).otherwise(0)
    all_salts = explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    salted_lookup = lookup.withColumn("_salt", all_salts)
    return (
        facts.withColumn("_salt", salt)
        .join(salted_lookup, [*key, "_salt"], how)
        .drop("_salt")
    )
