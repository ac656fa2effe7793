"""Churn rates by segment, add-on count, tenure and price."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count_if,
    desc,
    explode,
    grouping_id,
    lit,
    map_from_arrays,
    percentile_approx,
    try_divide,
    when,
)

from stayline.functions.customers import (
    addon_count,
    cohort_label,
    cohort_number,
    has_churned,
)
from stayline.functions.numbers import finite, percent, trunc_div, sum_or_zero
from stayline.operators.ordered import with_rank, with_running_totals, top_n
from stayline.operators.reshape import columns_by_name, unpivot_columns
from stayline.roles import TELECOM_ROLES, ColumnRoles

ADDON_COUNT = "num_addon_services"
TENURE_COHORT = "tenure_cohort"

# The relative rank error of percentile_approx is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def get_segment_columns(roles: ColumnRoles = TELECOM_ROLES) -> dict[str, Column]:
    """Return the reporting dimension columns, keyed by title."""
    return {title: col(column) for title, column in roles.segments}


def unpivot_segments(
    customers: DataFrame,
    id_columns: Sequence[Column | str],
    roles: ColumnRoles = TELECOM_ROLES,
    **extra_dimensions: Column,
) -> DataFrame:
    """Unpivot to one row per customer and dimension, as ``segment_type`` and ``segment_value``."""
    return unpivot_columns(
        customers,
        id_columns,
        get_segment_columns(roles) | extra_dimensions,
        "segment_type",
        "segment_value",
    )


def _churn_aggregates(roles: ColumnRoles) -> list[Column]:
    return [
        F.count("*").alias("customer_count"),
        percent(count_if(has_churned(roles)), F.count("*")).alias("churn_rate_pct"),
        F.round(avg(finite(col(roles.monthly))), 2).alias("avg_monthly_charges"),
    ]


def compute_churn_by_segment(
    customers: DataFrame, roles: ColumnRoles = TELECOM_ROLES, **extra_dimensions: Column
) -> DataFrame:
    """Compute customer count, churn rate and average monthly charges per segment in one scan.

    Segment values are not normalized, and null forms its own group. ``extra_dimensions`` are
    reported in addition to the dimensions defined in ``roles``.
    """
    unpivoted = unpivot_segments(
        customers, [roles.label, roles.monthly], roles, **extra_dimensions
    )
    return unpivoted.groupBy("segment_type", "segment_value").agg(
        *_churn_aggregates(roles)
    )


def get_top_churn_segments(report: DataFrame, count: int = 8) -> DataFrame:
    """Return the segments with the highest churn rate in a ``compute_churn_by_segment`` report."""
    order_by = [desc("churn_rate_pct"), "segment_type", asc_nulls_last("segment_value")]
    return top_n(report, order_by, count)


def build_segment_chart_data(
    customers: DataFrame, segment_type: str, roles: ColumnRoles = TELECOM_ROLES
) -> DataFrame:
    """Build bar chart data for one dimension, with segments ranked by descending churn rate."""
    segment_value = (
        get_segment_columns(roles)[segment_type].cast("string").alias("segment_value")
    )
    report = customers.groupBy(segment_value).agg(*_churn_aggregates(roles))
    ranked = with_rank(
        report, [], [desc("churn_rate_pct"), asc_nulls_last("segment_value")]
    )
    bar_no = col("rank").cast("int").alias("bar_no")
    return ranked.select("segment_value", bar_no, *report.columns[1:])


def compute_churn_by_addon_count(
    customers: DataFrame, roles: ColumnRoles = TELECOM_ROLES
) -> DataFrame:
    """Compute customer count and churn rate by number of add-on services."""
    grouped = customers.groupBy(addon_count(roles).alias(ADDON_COUNT))
    return grouped.agg(*_churn_aggregates(roles)).drop("avg_monthly_charges")


def compute_churn_by_tenure_cohort(
    customers: DataFrame, roles: ColumnRoles = TELECOM_ROLES
) -> DataFrame:
    """Compute customer count, churn rate and average monthly charges by tenure cohort."""
    return customers.groupBy(cohort_label(roles).alias(TENURE_COHORT)).agg(
        *_churn_aggregates(roles)
    )


def build_segment_cube(
    customers: DataFrame, roles: ColumnRoles = TELECOM_ROLES
) -> DataFrame:
    """Build a churn and revenue cube over the segment dimensions and tenure cohort.

    ``rolled_up`` is the grouping ID, a bitmask with one bit set per rolled-up dimension, which
    distinguishes subtotals from actual nulls. Subtotals are computed from the finest-grain
    aggregates rather than from individual customer rows.
    """
    segment_columns = [column for _, column in roles.segments]
    dimensions = [*segment_columns, "cohort_no"]
    base_aggregates = customers.groupBy(
        *segment_columns, cohort_number(roles).alias("cohort_no")
    ).agg(
        F.count("*").alias("customers"),
        count_if(has_churned(roles)).alias("churned"),
        F.sum(roles.monthly).alias("revenue"),
    )
    measures = {
        "customer_count": F.sum("customers"),
        "churned_count": F.sum("churned"),
        "churn_rate": F.sum("churned") / F.sum("customers"),
        "monthly_revenue": sum_or_zero("revenue"),
    }
    cube = base_aggregates.cube(*dimensions).agg(
        grouping_id().cast("int").alias("rolled_up"),
        *(measure.alias(name) for name, measure in measures.items()),
    )
    return cube.select("rolled_up", *dimensions, *measures)


def compute_addon_effects(
    customers: DataFrame, roles: ColumnRoles = TELECOM_ROLES
) -> DataFrame:
    """Compare churn rates with and without each add-on, by contract type.

    Customers who are ineligible for the add-on or have an unknown value are excluded from both
    groups.
    """
    id_columns = [roles.contract, has_churned(roles).cast("int").alias("churned")]
    unpivoted = unpivot_columns(
        customers, id_columns, columns_by_name(roles.addons), "addon", "answer"
    )
    has_addon = col("answer") == "Yes"
    lacks_addon = col("answer") == "No"
    churn_rates = unpivoted.groupBy("addon", roles.contract).agg(
        count_if(has_addon).alias("with_count"),
        count_if(lacks_addon).alias("without_count"),
        avg(when(has_addon, col("churned"))).alias("churn_rate_with"),
        avg(when(lacks_addon, col("churned"))).alias("churn_rate_without"),
    )
    return churn_rates.withColumn(
        "relative_risk", try_divide("churn_rate_with", "churn_rate_without")
    )


def compute_churn_by_price_band(
    customers: DataFrame, num_bands: int = 10, roles: ColumnRoles = TELECOM_ROLES
) -> DataFrame:
    """Compute churn rate by exact quantile band of monthly charges within each internet service.

    Tied charges fall in the same band, so some bands may be missing from the result.
    """
    price_counts = (
        customers.where(col(roles.monthly).isNotNull())
        .groupBy(roles.internet, roles.monthly)
        .agg(
            F.count("*").alias("customers"),
            count_if(has_churned(roles)).alias("churned"),
        )
    )
    running_total_columns = {"up_to": col("customers")}
    cumulative_counts = with_running_totals(
        price_counts, [roles.internet], [roles.monthly], running_total_columns
    )
    lower_price_count = col("up_to") - col("customers")
    band = (1 + trunc_div(lower_price_count * num_bands, col("up_to_total"))).cast(
        "int"
    )
    return cumulative_counts.groupBy(roles.internet, band.alias("price_band")).agg(
        F.sum("customers").alias("customer_count"),
        F.min(roles.monthly).alias("min_charge"),
        F.max(roles.monthly).alias("max_charge"),
        (F.sum("churned") / F.sum("customers")).alias("churn_rate"),
    )


def compute_charge_quantiles(
    customers: DataFrame,
    percentiles: Sequence[int] = (5, 25, 50, 75, 95),
    roles: ColumnRoles = TELECOM_ROLES,
) -> DataFrame:
    """Compute approximate percentiles of monthly charges by segment and churn status."""
    billed_customers = customers.where(col(roles.monthly).isNotNull())
    id_columns = [has_churned(roles).cast("int").alias("churn"), roles.monthly]
    group_columns = ["segment_type", "segment_value", "churn"]
    probabilities = [percentile / 100 for percentile in percentiles]
    approx_quantiles = (
        unpivot_segments(billed_customers, id_columns, roles)
        .groupBy(*group_columns)
        .agg(
            F.count("*").alias("customer_count"),
            percentile_approx(roles.monthly, probabilities, _QUANTILE_ACCURACY).alias(
                "charges"
            ),
        )
    )
    quantiles = explode(map_from_arrays(lit(list(percentiles)), "charges"))
    return approx_quantiles.select(
        "*", quantiles.alias("quantile_pct", "charge")
    ).select(*group_columns, "quantile_pct", "customer_count", "charge")
