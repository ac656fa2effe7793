"""Queries for churn drivers, retention and the customer lifecycle."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stayline.analytics import associations, campaigns, history, lifecycle, segments
from stayline.analytics.value import attach_scores
from stayline.functions.risk import risk_tier
from stayline.plans.inputs import read_next_extract, read_subscribers
from stayline.roles import ColumnRoles
from stayline.sources.tables import read_table

REPORTING_DATE = date(2024, 6, 30)

# Wholesale data has orders instead of subscriptions: customers who stop ordering count as lapsed.
WHOLESALE_LAPSE_DATE = date(2000, 9, 15)
WHOLESALE = ColumnRoles(
    customer_id="c_custkey",
    label="has_lapsed",
    positive=True,
    monthly="o_totalprice",
    segments=(
        ("Market Segment", "c_mktsegment"),
        ("Order Status", "o_orderstatus"),
        ("Order Priority", "o_orderpriority"),
    ),
)


def churn_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn rate and average charges by contract, payment method and internet service."""
    return segments.compute_churn_by_segment(read_subscribers(spark, data_dir))


def top_risk_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight segments with the highest churn rate."""
    return segments.get_top_churn_segments(churn_drivers(spark, data_dir))


def segment_slice(
    spark: SparkSession, data_dir: str, segment_type: str = "Payment Method"
) -> DataFrame:
    """Build churn bar chart data for the segment type selected in the dashboard slicer."""
    return segments.build_segment_chart_data(
        read_subscribers(spark, data_dir), segment_type
    )


def service_adoption_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer count and churn rate by number of add-on services."""
    return segments.compute_churn_by_addon_count(read_subscribers(spark, data_dir))


def tenure_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn rate and average charges by tenure cohort."""
    return segments.compute_churn_by_tenure_cohort(read_subscribers(spark, data_dir))


def segment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate churn and revenue for every combination of dashboard slicers, with subtotals."""
    return segments.build_segment_cube(read_subscribers(spark, data_dir))


def addon_churn_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare churn with and without each add-on, within each contract type."""
    return segments.compute_addon_effects(read_subscribers(spark, data_dir))


def price_band_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn by monthly charge decile within each internet service type."""
    return segments.compute_churn_by_price_band(read_subscribers(spark, data_dir))


def approx_charge_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly charge percentiles for churned and retained customers in each segment."""
    return segments.compute_charge_quantiles(read_subscribers(spark, data_dir))


def driver_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the association between each discrete attribute and churn."""
    return associations.compute_churn_associations(read_subscribers(spark, data_dir))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations of the numeric features with churn and with each other."""
    return associations.compute_correlations(read_subscribers(spark, data_dir))


def high_churn_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent combinations of up to three attribute values with twice the base churn rate."""
    return associations.find_churn_profiles(read_subscribers(spark, data_dir))


def survival_by_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly survival curve for each contract type."""
    return lifecycle.compute_survival_curves(read_subscribers(spark, data_dir))


def signup_cohort_retention(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Build the retention triangle by calendar month of signup."""
    return lifecycle.build_retention_triangle(
        read_table(spark, data_dir, "signups"), as_of
    )


def recurring_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the monthly revenue change into churn, new, reactivation, expansion and contraction."""
    return lifecycle.build_revenue_bridge(
        read_subscribers(spark, data_dir), read_next_extract(spark, data_dir)
    )


def retention_campaign_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each retention campaign's churn reduction against its control group."""
    contacts_df = read_table(spark, data_dir, "retention_contacts")
    return campaigns.compute_campaign_lift(
        contacts_df, read_next_extract(spark, data_dir)
    )


def campaign_lift_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each campaign's lift by pre-campaign risk tier."""
    contacts_df = read_table(spark, data_dir, "retention_contacts")
    baseline_scores_df = read_table(spark, data_dir, "risk_scores")
    scored_df = attach_scores(read_next_extract(spark, data_dir), baseline_scores_df)
    outcomes_df = scored_df.withColumn("risk_tier", risk_tier(col("risk_score")))
    return campaigns.compute_campaign_lift(
        contacts_df, outcomes_df, within=["risk_tier"]
    )


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each customer's plan, charges and churn label."""
    updates_df = read_table(spark, data_dir, "subscriber_updates")
    return history.build_scd2_history(read_subscribers(spark, data_dir), updates_df)


def notices_after_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cancellation notice rates after price increases, add-on removals and other changes."""
    updates_df = read_table(spark, data_dir, "subscriber_updates")
    return history.compute_notice_rate_after_changes(
        read_subscribers(spark, data_dir), updates_df
    )


def own_data_churn_drivers(
    spark: SparkSession, data_dir: str, roles: ColumnRoles = WHOLESALE
) -> DataFrame:
    """Compute churn by segment for wholesale data, using the columns and label in ``roles``."""
    customers_df = read_table(spark, data_dir, "customer")
    orders_df = read_table(spark, data_dir, "orders").withColumnRenamed(
        "o_custkey", roles.customer_id
    )
    order_by = ["o_orderdate", "o_orderkey"]
    labeled_df = lifecycle.label_lapsed_customers(
        customers_df, orders_df, order_by, WHOLESALE_LAPSE_DATE, roles
    )
    report_df = segments.compute_churn_by_segment(labeled_df, roles)
    return report_df.withColumnRenamed("avg_monthly_charges", "avg_charge")
