"""Customer lifetime value (CLTV) and revenue-at-risk analytics.

``scored_df`` is the customer table with a ``risk_score`` column, from the churn model or from
an external scorecard. ``cltv_df`` is the result of ``compute_lifetime_value``.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    explode,
    inline,
    least,
    lit,
    rint,
    struct,
    try_divide,
    when,
)

from stayline.analytics.segments import unpivot_segments
from stayline.functions import risk
from stayline.functions.customers import billed_to_date, has_churned
from stayline.functions.numbers import sum_or_zero, round_to_cents
from stayline.functions.risk import DEFAULT_ECONOMICS, Economics
from stayline.operators.ordered import with_running_totals, top_n
from stayline.roles import TELECOM_ROLES, ColumnRoles


def attach_scores(
    customers: DataFrame, scores: DataFrame, roles: ColumnRoles = TELECOM_ROLES
) -> DataFrame:
    """Left join ``risk_score`` onto the customers. Expects at most one score per customer."""
    return customers.join(
        scores.select(roles.customer_id, "risk_score"), roles.customer_id, "left"
    )


def compute_lifetime_value(
    scored_df: DataFrame,
    economics: Economics = DEFAULT_ECONOMICS,
    roles: ColumnRoles = TELECOM_ROLES,
) -> DataFrame:
    """Compute each customer's lifetime value and risk tier, with amounts rounded to cents.

    Both use the unrounded score, kept as ``raw_probability``: 0.3004 is displayed as 0.3 but is
    still Medium Risk.
    """
    score = col("risk_score")
    monthly_charges = col(roles.monthly)
    total_billed = round_to_cents(billed_to_date(roles))
    return scored_df.select(
        roles.customer_id,
        roles.tenure,
        round_to_cents(monthly_charges).alias(roles.monthly),
        total_billed.alias(roles.total),
        roles.label,
        score.alias("raw_probability"),
        round_to_cents(score).alias("churn_probability"),
        round_to_cents(economics.lifetime_value(monthly_charges, score)).alias(
            "predicted_cltv"
        ),
        total_billed.alias("historical_value_to_date"),
        risk.risk_tier(score).alias("risk_tier"),
    )


def summarize_tiers(
    cltv_df: DataFrame, roles: ColumnRoles = TELECOM_ROLES
) -> DataFrame:
    """Aggregate customer count, average lifetime value and monthly revenue by risk tier."""
    tier_number = array_position(lit(list(risk.TIERS)), col("risk_tier")).cast("int")
    return (
        cltv_df.where(col("risk_tier").isNotNull())
        .groupBy("risk_tier")
        .agg(
            tier_number.alias("tier_no"),
            count("*").alias("customer_count"),
            round_to_cents(avg("predicted_cltv")).alias("avg_predicted_cltv"),
            round_to_cents(sum_or_zero(roles.monthly)).alias("total_revenue_at_risk"),
        )
    )


def overview(cltv_df: DataFrame, roles: ColumnRoles = TELECOM_ROLES) -> DataFrame:
    """Return the dashboard KPIs as a single row, even if the input is empty."""
    tier = col("risk_tier")
    is_high_risk = tier == risk.HIGH_RISK
    return cltv_df.agg(
        count("*").alias("total_customers"),
        avg(has_churned(roles).cast("int")).alias("overall_churn_rate"),
        F.sum(when(is_high_risk, col(roles.monthly))).alias("revenue_at_risk"),
        avg(when(is_high_risk, col("predicted_cltv"))).alias("avg_cltv_high_risk"),
        count_if(tier == risk.LOW_RISK).alias("low_risk_count"),
        count_if(tier == risk.MEDIUM_RISK).alias("medium_risk_count"),
        count_if(is_high_risk).alias("high_risk_count"),
        count_if(tier.isNull()).alias("untiered_count"),
    )


def get_most_valuable_at_risk(
    cltv_df: DataFrame, limit: int = 20, roles: ColumnRoles = TELECOM_ROLES
) -> DataFrame:
    """Return the top ``limit`` high-risk customers by lifetime value."""
    high_risk_df = cltv_df.where(risk.is_high_risk(col("raw_probability"))).select(
        roles.customer_id,
        roles.tenure,
        roles.monthly,
        "churn_probability",
        "predicted_cltv",
    )
    return top_n(
        high_risk_df, [desc_nulls_last("predicted_cltv"), roles.customer_id], limit
    )


def build_value_risk_grid(
    cltv_df: DataFrame, percent_step: int = 5, value_step: int = 25
) -> DataFrame:
    """Bin customers by churn probability and CLTV, with each bin's centroid for a scatter plot."""
    probability_pct = rint(col("churn_probability") * 100)
    probability_bin = (F.floor(probability_pct / percent_step) * percent_step).cast(
        "int"
    )
    cltv_bin = F.floor(col("predicted_cltv") / value_step) * value_step
    return (
        cltv_df.where(col("risk_tier").isNotNull() & col("predicted_cltv").isNotNull())
        .groupBy(
            "risk_tier",
            probability_bin.alias("probability_from_pct"),
            cltv_bin.alias("cltv_from"),
        )
        .agg(
            count("*").alias("customer_count"),
            avg("churn_probability").alias("avg_probability"),
            avg("predicted_cltv").alias("avg_cltv"),
        )
    )


def compute_value_percentiles(
    cltv_df: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Compute exact CLTV percentiles, without interpolation, for each tier and for ``All``."""
    cltv = col("predicted_cltv")
    tier_groups = array(coalesce("risk_tier", lit("No Tier")), lit("All"))
    counts_df = (
        cltv_df.where(cltv.isNotNull())
        .select(explode(tier_groups).alias("risk_tier"), cltv)
        .groupBy("risk_tier", cltv)
        .agg(count("*").alias("customers"))
    )
    cumulative_df = with_running_totals(
        counts_df, ["risk_tier"], [cltv], {"up_to": col("customers")}
    )
    reaches_percentile = {
        p: col("up_to") * 100 >= col("up_to_total") * p for p in percentiles
    }
    return cumulative_df.groupBy("risk_tier").agg(
        F.sum("customers").alias("customer_count"),
        F.sum(cltv * col("customers")).alias("total_cltv"),
        F.min(cltv).alias("min_cltv"),
        *(F.min(when(reaches_percentile[p], cltv)).alias(f"p{p}") for p in percentiles),
        F.max(cltv).alias("max_cltv"),
    )


def compute_segment_exposure(
    scored_df: DataFrame, roles: ColumnRoles = TELECOM_ROLES
) -> DataFrame:
    """Aggregate monthly revenue, high-risk revenue and expected loss by segment."""
    score = col("risk_score")
    monthly_charges = col(roles.monthly)
    return (
        unpivot_segments(scored_df, [score, monthly_charges], roles)
        .groupBy("segment_type", "segment_value")
        .agg(
            count("*").alias("customer_count"),
            sum_or_zero(monthly_charges).alias("monthly_revenue"),
            count_if(risk.is_high_risk(score)).alias("high_risk_count"),
            sum_or_zero(when(risk.is_high_risk(score), monthly_charges)).alias(
                "high_risk_revenue"
            ),
            sum_or_zero(
                when(risk.is_probability(score), monthly_charges * score)
            ).alias("expected_loss"),
        )
    )


def build_call_list(
    scored_df: DataFrame,
    economics: Economics = DEFAULT_ECONOMICS,
    roles: ColumnRoles = TELECOM_ROLES,
) -> DataFrame:
    """Rank all active, paying, high-risk customers by descending lifetime value.

    Each row includes cumulative monthly revenue, so the list can be truncated to fit any budget.
    """
    score = col("risk_score")
    monthly_charges = col(roles.monthly)
    cltv = round_to_cents(economics.lifetime_value(monthly_charges, score))
    eligible_df = scored_df.where(
        ~has_churned(roles) & (monthly_charges > 0) & risk.is_high_risk(score)
    )
    ranked_df = with_running_totals(
        eligible_df.select(
            roles.customer_id, cltv.alias("predicted_cltv"), monthly_charges
        ),
        [],
        [desc("predicted_cltv"), roles.customer_id],
        {"place": lit(1), "running_revenue": monthly_charges},
    )
    # The grand total and running total are summed in different orders and may differ in the last bit.
    running_share = least(
        col("running_revenue") / col("running_revenue_total"), lit(1.0)
    )
    is_last = col("place") == col("place_total")
    return ranked_df.select(
        roles.customer_id,
        "place",
        "predicted_cltv",
        monthly_charges,
        "running_revenue",
        when(is_last, 1.0).otherwise(running_share).alias("running_share"),
    )


def compute_value_sensitivity(
    scored_df: DataFrame,
    margins_pct: Sequence[int] = (50, 60, 70),
    floors_pct: Sequence[int] = (1, 2, 5),
    roles: ColumnRoles = TELECOM_ROLES,
) -> DataFrame:
    """Aggregate CLTV for each combination of gross margin and probability floor, in one scan."""
    score = col("risk_score")
    monthly_charges = col(roles.monthly)
    scenarios = []
    for margin, floor in product(margins_pct, floors_pct):
        cltv = Economics(margin / 100, floor / 100).lifetime_value(
            monthly_charges, score
        )
        scenarios.append(
            struct(
                lit(margin).alias("margin_pct"),
                lit(floor).alias("floor_pct"),
                count("*").alias("customer_count"),
                count_if(score < floor / 100).alias("floored_count"),
                sum_or_zero(cltv).alias("total_cltv"),
                try_divide(F.sum(cltv), count("*")).alias("avg_cltv"),
            )
        )
    valid_df = scored_df.where(monthly_charges.isNotNull() & risk.is_probability(score))
    return valid_df.agg(array(*scenarios).alias("scenarios")).select(
        inline("scenarios")
    )


def compute_net_value(
    scored_df: DataFrame,
    signups: DataFrame,
    economics: Economics = DEFAULT_ECONOMICS,
    roles: ColumnRoles = TELECOM_ROLES,
) -> DataFrame:
    """Compute discounted CLTV net of acquisition cost, and the payback period in months."""
    score = col("risk_score")
    monthly_charges = col(roles.monthly)
    cost = col("acquisition_cost")
    discounted_cltv = economics.discounted_value(monthly_charges, score)
    monthly_profit = monthly_charges * economics.gross_margin
    valid_df = scored_df.where(monthly_charges.isNotNull() & risk.is_probability(score))
    return valid_df.join(signups, roles.customer_id, "left").select(
        roles.customer_id,
        "sales_channel",
        cost,
        discounted_cltv.alias("discounted_cltv"),
        (discounted_cltv - cost).alias("net_cltv"),
        when(monthly_profit > 0, cost / monthly_profit).alias("payback_months"),
    )


def compute_channel_returns(net_value_df: DataFrame) -> DataFrame:
    """Compare discounted CLTV with acquisition cost for each sales channel.

    Takes the result of ``compute_net_value``. Customers with a null cost are excluded.
    """
    cost = col("acquisition_cost")
    discounted_cltv = col("discounted_cltv")
    return (
        net_value_df.where(cost.isNotNull())
        .groupBy("sales_channel")
        .agg(
            count("*").alias("customer_count"),
            avg(cost).alias("avg_acquisition_cost"),
            avg(discounted_cltv).alias("avg_discounted_cltv"),
            try_divide(F.sum(discounted_cltv), F.sum(cost)).alias("value_to_cost"),
            avg((discounted_cltv < cost).cast("int")).alias("loss_making_share"),
        )
    )
