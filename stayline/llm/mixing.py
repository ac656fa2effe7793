"""Mix sources to target weights using Poisson resampling.

Each document is replicated a Poisson-distributed number of times, with a mean equal to its source's
target size divided by its current size. Documents are sampled independently, so a source of any
size is sampled within its existing partitions. All random draws are hash-based, so reruns and
recomputed tasks produce the same rows in the same order.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    exp,
    explode,
    floor,
    length,
    lit,
    log,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
)

from stayline.functions.draws import hash_uniform
from stayline.llm.corpus import deduplicate_by_id
from stayline.operators.balance import shuffle_partitions
from stayline.operators.joins import LookupTable
from stayline.sources.tables import create_small_df
from stayline.sources.workspace import materialize


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Upsample or downsample each source to its target proportion, then shuffle the documents.

    A null source is treated as a separate source, and a null text as empty. Rows are deduplicated
    by id, keeping the greatest text; rows with a null id are sampled by a hash of their text. Empty
    input produces empty output.

    Args:
        docs: DataFrame with ``doc_id``, ``text``, ``source`` and any other columns.
        weights: Target weight per source; unlisted sources get weight 0. Weights are normalised to
            sum to 1 over the sources present in the input.
        temperature: Without ``weights``, each source is weighted by ``size ** (1 / temperature)``.
        epochs: Expected output size, as a multiple of the input size.
        size: Document size used to measure proportions. Defaults to the character count plus one
            for the end of the document.
        seed: Random seed for sampling and shuffling.

    Returns:
        One row per copy, sorted by ``shuffle_key`` (0 to 1) within and across partitions. Columns
        are ``shuffle_key``, ``copy_no`` (1-based), the document's number of ``copies``, its
        source's sampling ``rate``, and the full input row as ``document``.
    """
    if temperature <= 0 or not 0 <= epochs < math.inf:
        raise ValueError(
            "temperature must be positive, and epochs finite and not negative"
        )
    if weights is not None and not all(
        0 <= weight < math.inf for weight in weights.values()
    ):
        raise ValueError("weights must be finite and not negative")
    size = coalesce(length("text"), lit(0)) + 1 if size is None else size
    # Null struct fields compare equal, so wrapping the source makes the join key null-safe.
    source_key = struct(col("source").cast("string").alias("source")).alias("origin")
    docs = deduplicate_by_id(docs)
    rates = _compute_sampling_rates(
        docs.select(source_key, size.alias("size")), weights, temperature, epochs
    )

    sampling_key = coalesce(col("doc_id").cast("long"), xxhash64("text")).alias(
        "identity"
    )
    keyed_docs = docs.select(struct("*").alias("document"), source_key, sampling_key)
    with_draws = (
        LookupTable(rates, ["origin"])
        .join_to(keyed_docs)
        .withColumn("draw", hash_uniform("identity", seed, "copies"))
    )
    with_copy_counts = with_draws.withColumn(
        "copies", poisson_quantile(col("rate"), col("draw"))
    )
    copy_numbers = when(col("copies") > 0, sequence(lit(1), "copies"))
    replicated = with_copy_counts.withColumn("copy_no", explode(copy_numbers)).select(
        hash_uniform(struct("identity", "copy_no"), seed, "order").alias("shuffle_key"),
        *("copy_no", "copies", "rate", "document"),
    )
    # The key is uniform, so equal-width ranges give balanced partitions without a sampling pass.
    n_partitions = shuffle_partitions(docs.sparkSession)
    partitioned = replicated.repartitionById(
        n_partitions, floor(col("shuffle_key") * n_partitions).cast("int")
    )
    return partitioned.sortWithinPartitions("shuffle_key")


def poisson_quantile(mean: Column, probability: Column) -> Column:
    """Return the smallest count whose Poisson CDF exceeds ``probability``, a value in [0, 1).

    Terms are kept in log space because ``exp(-mean)`` underflows for means above about 750.
    The search range covers enough counts for the CDF to reach 1 in double precision.
    """

    def make_state(log_pmf: Column, cdf: Column, count: Column) -> Column:
        return struct(
            log_pmf.alias("log_term"), cdf.alias("below"), count.alias("count")
        )

    def update_state(acc: Column, count: Column) -> Column:
        cdf = acc["below"] + exp(acc["log_term"])
        next_state = make_state(acc["log_term"] + log(mean / count), cdf, count)
        return when(cdf <= probability, next_state).otherwise(acc)

    counts = sequence(lit(1), ceil(mean + 9 * sqrt(mean) + 12).cast("int"))
    return aggregate(counts, make_state(-mean, lit(0.0), lit(0)), update_state)["count"]


def _compute_sampling_rates(
    doc_sizes: DataFrame,
    weights: Mapping[str | None, float] | None,
    temperature: float,
    epochs: float,
) -> DataFrame:
    """Return the expected copies per document for each source with a positive size and weight."""
    source_sizes = doc_sizes.groupBy("origin").agg(
        F.sum("size").cast("double").alias("size")
    )
    if weights is None:
        weighted_sources = source_sizes.withColumn(
            "weight", F.pow("size", 1 / temperature)
        )
    else:
        weight_rows = ((source, float(weight)) for source, weight in weights.items())
        target_weights = create_small_df(
            doc_sizes.sparkSession, weight_rows, "source string, weight double"
        )
        weighted_sources = source_sizes.join(
            target_weights.withColumn("origin", struct("source")), "origin", "left"
        )
    weighted_sources = materialize(weighted_sources.where("size > 0"))
    total_size, total_weight = weighted_sources.agg(
        F.sum("size"), F.sum("weight")
    ).first()
    if total_size and not total_weight:
        raise ValueError("none of the documents' sources has a weight")
    size_per_weight = epochs * total_size / total_weight if total_size else 0.0
    rate = col("weight") * size_per_weight / col("size")
    return weighted_sources.where("weight > 0").select(
        "origin", _round_rate(rate).alias("rate")
    )


def _round_rate(rate: Column) -> Column:
    """Round to single precision, since the low bits depend on the order the weights were summed."""
    return rate.cast("float").cast("double")
