"""Queries for lifetime value and revenue at risk, based on the external scorecard's scores."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stayline.analytics import lifecycle, value
from stayline.functions.risk import DEFAULT_ECONOMICS, Economics
from stayline.plans.inputs import read_scored_subscribers, read_subscribers
from stayline.sources.tables import read_table


def cltv_by_customer(
    spark: SparkSession, data_dir: str, economics: Economics = DEFAULT_ECONOMICS
) -> DataFrame:
    """Compute each customer's lifetime value and risk tier."""
    cltv_df = value.compute_lifetime_value(
        read_scored_subscribers(spark, data_dir), economics
    )
    return cltv_df.drop("raw_probability")


def risk_tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize customer count, average lifetime value and monthly revenue by risk tier."""
    return value.summarize_tiers(cltv_by_customer(spark, data_dir))


def top_at_risk_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty most valuable high-risk customers."""
    return value.get_most_valuable_at_risk(
        value.compute_lifetime_value(read_scored_subscribers(spark, data_dir))
    )


def value_risk_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin customers by lifetime value and churn probability into a grid for plotting."""
    return value.build_value_risk_grid(cltv_by_customer(spark, data_dir))


def cltv_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact lifetime value percentiles for each risk tier and overall."""
    return value.compute_value_percentiles(cltv_by_customer(spark, data_dir))


def revenue_at_risk_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue at risk by segment."""
    return value.compute_segment_exposure(read_scored_subscribers(spark, data_dir))


def retention_call_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all active high-risk customers by lifetime value, with cumulative revenue."""
    return value.build_call_list(read_scored_subscribers(spark, data_dir))


def cltv_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the sensitivity of total lifetime value to gross margin and the probability floor."""
    return value.compute_value_sensitivity(read_scored_subscribers(spark, data_dir))


def discounted_net_cltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute discounted lifetime value net of acquisition cost, and months to payback."""
    signups_df = read_table(spark, data_dir, "signups")
    return value.compute_net_value(read_scored_subscribers(spark, data_dir), signups_df)


def acquisition_channel_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare lifetime value with acquisition cost for each sales channel."""
    return value.compute_channel_returns(discounted_net_cltv(spark, data_dir))


def survival_cltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each active customer's three-year value from their contract's survival curve."""
    return lifecycle.compute_survival_value(read_subscribers(spark, data_dir))


def risk_tier_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count month-over-month customer transitions between risk tiers."""
    return lifecycle.count_tier_transitions(read_table(spark, data_dir, "score_events"))


def revenue_at_risk_trend(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 7, 1),
    last_day: date = date(2024, 9, 30),
) -> DataFrame:
    """Summarize active customers and monthly revenue by day and risk tier."""
    table_names = ("subscribers", "subscriber_updates", "risk_scores", "score_events")
    tables = (read_table(spark, data_dir, name) for name in table_names)
    return lifecycle.summarize_daily_tiers(*tables, first_day, last_day)


def approx_flagged_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate, for each day, the distinct customers scored and flagged in the trailing 30 days."""
    return lifecycle.estimate_rolling_flagged_customers(
        read_table(spark, data_dir, "score_events")
    )
