"""Associations between churn and customer attributes, individually and in combination."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_sort,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    explode,
    get,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    signum,
    sqrt,
    stddev_pop,
    try_divide,
    when,
)

from stayline.functions.customers import has_churned, numeric_features
from stayline.functions.numbers import trunc_div
from stayline.operators.balance import shuffle_partitions
from stayline.operators.reshape import (
    columns_by_name,
    unpivot_columns,
    fill_missing_keys,
)
from stayline.roles import TELECOM_ROLES, ColumnRoles
from stayline.sources.workspace import materialize

_MAX_PROFILE_ATTRIBUTES = 3


def _count_by_level(customers: DataFrame, roles: ColumnRoles) -> DataFrame:
    unpivoted = unpivot_columns(
        customers,
        [roles.label],
        columns_by_name(roles.discrete),
        "column_name",
        "level",
    )
    return unpivoted.groupBy("column_name", "level").agg(
        count("*").alias("customers"), count_if(has_churned(roles)).alias("churned")
    )


def compute_churn_associations(
    customers: DataFrame, roles: ColumnRoles = TELECOM_ROLES
) -> DataFrame:
    """Compute Pearson's chi-square and Cramér's V between each discrete attribute and churn.

    Null is treated as its own level. Both statistics are 0 if only one level or one label occurs.
    """
    level_counts = materialize(_count_by_level(customers, roles))
    churn_rates = level_counts.groupBy("column_name").agg(
        (F.sum("churned") / F.sum("customers")).alias("rate")
    )
    # With a binary label, a level's two contingency table cells simplify to a single term.
    expected = col("customers") * col("rate")
    chi_square_term = try_divide(
        (col("churned") - expected) ** 2, expected * (1 - col("rate"))
    )
    chi_square = when(count("*") > 1, F.sum(chi_square_term))
    phi_squared = chi_square / F.sum("customers")
    associations = (
        level_counts.join(broadcast(churn_rates), "column_name")
        .groupBy("column_name")
        .agg(
            count("*").alias("level_count"),
            chi_square.alias("chi_square"),
            sqrt(when(phi_squared > 1, 1.0).otherwise(phi_squared)).alias("cramers_v"),
        )
    )
    return fill_missing_keys(associations, "column_name", roles.discrete).fillna(0)


def compute_correlations(
    customers: DataFrame, roles: ColumnRoles = TELECOM_ROLES
) -> DataFrame:
    """Compute pairwise Pearson correlations of the numeric features and the label in one scan.

    Each pair uses only rows where both values are non-null. The correlation is null if either
    feature is constant over those rows.
    """
    features = numeric_features(roles) | {roles.label: has_churned(roles)}
    feature_names = sorted(features)
    indices_a, indices_b = map(list, zip(*combinations(range(len(feature_names)), 2)))
    index_a = get(lit(indices_a), "pair_no")
    index_b = get(lit(indices_b), "pair_no")
    pair_ids = list(range(len(indices_a)))
    values = array(*(features[name].cast("double") for name in feature_names))
    value_pairs = (
        customers.select(values.alias("values"))
        .withColumn("pair_no", explode(lit(pair_ids)))
        .select(
            "pair_no",
            get("values", index_a).alias("a"),
            get("values", index_b).alias("b"),
        )
    )
    both_vary = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    # In ANSI mode, the built-in corr() raises on a constant column instead of returning null.
    pearson = try_divide(covar_pop("a", "b"), stddev_pop("a") * stddev_pop("b"))
    clipped = signum(pearson) * least(F.abs(pearson), lit(1.0))
    correlations = (
        value_pairs.where(col("a").isNotNull() & col("b").isNotNull())
        .groupBy("pair_no")
        .agg(
            count("*").alias("pair_count"),
            when(both_vary, clipped).alias("correlation"),
        )
    )
    return fill_missing_keys(correlations, "pair_no", pair_ids).select(
        get(lit(feature_names), index_a).alias("feature_a"),
        get(lit(feature_names), index_b).alias("feature_b"),
        coalesce("pair_count", lit(0)).alias("pair_count"),
        "correlation",
    )


def find_churn_profiles(
    customers: DataFrame,
    min_share_pct: int = 1,
    min_lift: int = 2,
    roles: ColumnRoles = TELECOM_ROLES,
) -> DataFrame:
    """Find frequent combinations of up to three attribute values with high churn lift.

    A profile must cover at least ``min_share_pct`` percent of customers and churn at no less than
    ``min_lift`` times the overall rate. Its support cannot exceed that of its rarest condition, so
    infrequent values are pruned first and customers are pre-aggregated by the remaining values.
    Only these groups are expanded into profiles, each encoded as a single integer.
    """
    if min_share_pct < 1:
        raise ValueError("min_share_pct must be at least 1")
    total_customers, total_churned = customers.agg(
        count("*"), count_if(has_churned(roles))
    ).first()
    has_min_support = col("customers") * 100 >= total_customers * min_share_pct
    # Safe to collect: at most 100 values per attribute can reach 1% support.
    frequent_levels = _count_by_level(customers, roles).where(
        has_min_support & col("level").isNotNull()
    )
    conditions = {
        f"{row.column_name}={row.level}": row for row in frequent_levels.collect()
    }
    codes_by_column: dict[str, dict[str, int]] = {
        column: {} for column in roles.discrete
    }
    for code, row in enumerate(conditions.values(), start=1):
        codes_by_column[row.column_name][row.level] = code
    radix = len(conditions) + 1

    condition_codes = array(
        *(_encode_condition(column, codes) for column, codes in codes_by_column.items())
    )
    group_counts = customers.groupBy(condition_codes.alias("codes")).agg(
        count("*").alias("customers"), count_if(has_churned(roles)).alias("churned")
    )
    profiles = (
        _expand_profiles(
            group_counts.repartition(shuffle_partitions(customers.sparkSession)), radix
        )
        .groupBy("packed")
        .agg(F.sum("customers").alias("customers"), F.sum("churned").alias("churned"))
    )

    customer_count, churned_count = (
        col(name).cast("decimal(19,0)") for name in ("customers", "churned")
    )
    has_min_lift = (churned_count > 0) & (
        churned_count * total_customers >= customer_count * (total_churned * min_lift)
    )
    condition_names = lit([None, *conditions]).cast("array<string>")
    digits = [
        trunc_div(col("packed"), radix**position) % radix
        for position in range(_MAX_PROFILE_ATTRIBUTES)
    ]
    decoded_conditions = array_sort(
        array(*(get(condition_names, digit.cast("int")) for digit in digits))
    )
    churn_rate = col("churned") / col("customers")
    return profiles.where(has_min_support & has_min_lift).select(
        array_join(decoded_conditions, " & ").alias("profile"),
        col("customers").alias("customer_count"),
        col("churned").alias("churned_count"),
        churn_rate.alias("churn_rate"),
        try_divide(churn_rate * total_customers, lit(total_churned)).alias("lift"),
    )


def _encode_condition(column: str, codes: Mapping[str, int]) -> Column:
    """Map an attribute's value to its condition code, or to null if it has no code."""
    value = col(column).cast("string")
    matches = [when(value == level, code) for level, code in codes.items()]
    return coalesce(*matches, lit(None)).cast("int")


def _expand_profiles(group_counts: DataFrame, radix: int) -> DataFrame:
    """Explode each group into one row per combination of one to three of its codes.

    The codes are stored as the base-``radix`` digits of ``packed``.
    """
    compacted = group_counts.withColumn("codes", array_compact("codes"))
    itemsets = compacted.select("*", posexplode("codes").alias("earlier", "packed"))
    for _ in range(_MAX_PROFILE_ATTRIBUTES - 1):
        # Append a code from a lower array index, or 0 (index -1) to terminate the itemset.
        next_index = explode(sequence(lit(-1), greatest(col("earlier") - 1, lit(-1))))
        code = coalesce(get("codes", "earlier"), lit(0))
        itemsets = itemsets.withColumn("earlier", next_index)
        itemsets = itemsets.withColumn(
            "packed", col("packed").cast("bigint") * radix + code
        )
    return itemsets
