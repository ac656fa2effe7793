"""SMOTE (Chawla et al., 2002): oversample the minority class by interpolating between neighbours.

The input is a DataFrame of *examples*: a unique ``id``, a ``label`` of 0 or 1, and a ``point``.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from contextvars import copy_context
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    floor,
    least,
    lit,
    sequence,
    when,
    zip_with,
)

from stayline.functions.draws import hash_uniform
from stayline.operators.neighbors import nearest_neighbors
from stayline.operators.ordered import with_random_rank
from stayline.sources.workspace import materialize, short_lived

_DRAWS_PER_TASK = 250_000
_DRAWS_PER_ROW = 256
_FEW_DRAWS = 8


@dataclass(frozen=True)
class MinorityClass:
    """The minority class's examples, label, size and row shortfall against the majority class."""

    examples: DataFrame
    label: int
    size: int
    shortfall: int

    @classmethod
    def of(cls, examples: DataFrame) -> MinorityClass:
        """Count both classes and return the minority. Ties resolve to label 1."""
        is_positive = col("label") == 1
        negatives, positives = examples.agg(
            count_if(~is_positive), count_if(is_positive)
        ).first()
        label = int(positives <= negatives)
        members = examples.where(col("label") == label)
        return cls(
            members, label, min(negatives, positives), abs(negatives - positives)
        )

    @property
    def synthetic_count(self) -> int:
        """The row count of ``generate_smote_samples``: the shortfall, or 0 if ``size`` is below 2."""
        return self.shortfall if self.size > 1 else 0


def generate_smote_samples(
    minority: MinorityClass, k: int, seed: int, slack: float = 0.0
) -> DataFrame:
    """Generate rows that balance the classes, as (base_id, neighbor_id, gap, label, point).

    Each point lies ``gap`` of the way from a minority row to one of its ``k`` nearest neighbours.
    Base rows are chosen round-robin in random order, which uses them evenly and has lower variance
    than sampling with replacement. ``slack`` is passed to ``nearest_neighbors``; at 0 the output
    depends only on the data and the seed.
    """
    members = materialize(minority.examples.select("id", "point"))
    num_samples = minority.synthetic_count
    size = max(minority.size, 1)
    spark = members.sparkSession
    caller_context = copy_context()

    def sample_neighbor_rank(draw: Column) -> Column:
        return floor(hash_uniform(draw, seed, "neighbor") * min(k, size - 1)) + 1

    # Release the search's intermediate results before joining points to just the sampled links.
    with short_lived(spark):
        base_ranks = with_random_rank(members.select("id"), "id", seed, "base").where(
            col("rank") <= num_samples
        )
        links = nearest_neighbors(members, k, slack).join(
            base_ranks.hint("merge"), "id"
        )
        links = caller_context.run(
            materialize,
            _select_sampled_links(links, num_samples, size, sample_neighbor_rank),
        )
    with_base = links.join(members.hint("merge"), "id")
    point_pairs = with_base.join(members.toDF("end_id", "end").hint("merge"), "end_id")
    draws = _explode_draws(point_pairs, num_samples, size).where(
        col("place") == sample_neighbor_rank(col("draw"))
    )
    return draws.withColumn("gap", hash_uniform("draw", seed, "gap")).select(
        col("id").alias("base_id"),
        "neighbor_id",
        "gap",
        lit(minority.label).alias("label"),
        zip_with("point", "end", lambda a, b: a + col("gap") * (b - a)).alias("point"),
    )


def _select_sampled_links(
    links: DataFrame,
    num_samples: int,
    size: int,
    sample_neighbor_rank: Callable[[Column], Column],
) -> DataFrame:
    """Keep the sampled neighbour links, or all if each row has many draws, and add ``end_id``."""
    if 0 < num_samples <= size * _FEW_DRAWS:
        draws = (col("rank") - 1 + offset for offset in range(0, num_samples, size))
        links = links.where(col("place").isin(*map(sample_neighbor_rank, draws)))
    # Duplicate points all share the same few neighbours. Use the row's own id in place of an
    # identical neighbour's, so those neighbours do not become hot join keys.
    end_id = when(col("distance") == 0, col("id")).otherwise(col("neighbor_id"))
    return links.withColumn("end_id", end_id).drop("distance")


def _explode_draws(members: DataFrame, num_samples: int, size: int) -> DataFrame:
    """Explode each row into one row per ``draw`` index, from ``rank - 1`` in steps of ``size``."""

    def explode_range(step: int, first: Column, last: Column) -> Column:
        return explode(sequence(first, last, lit(step)))

    first, last = col("rank") - 1, lit(num_samples - 1)
    if num_samples > (stride := size * _DRAWS_PER_ROW):
        # Repartition so that a tiny minority class does not generate all rows in a few tasks.
        chunks = members.withColumn("first", explode_range(stride, first, last))
        members = chunks.repartition(math.ceil(num_samples / _DRAWS_PER_TASK), "first")
        first, last = col("first"), least(col("first") + stride - 1, last)
    return members.withColumn("draw", explode_range(size, first, last))
