"""Customer retention, revenue and risk trends over time."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    desc,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    last,
    lead,
    lit,
    product,
    sequence,
    struct,
    trunc,
    try_divide,
    when,
    xxhash64,
)

from stayline.functions import risk
from stayline.functions.customers import has_churned, is_deletion
from stayline.functions.dates import month_number, utc_day
from stayline.functions.numbers import sum_or_zero
from stayline.functions.risk import DEFAULT_ECONOMICS, Economics
from stayline.operators.joins import LookupTable
from stayline.operators.reshape import latest_per_key
from stayline.roles import TELECOM_ROLES, ColumnRoles
from stayline.sources.schemas import SCORE_ORDER, UPDATE_ORDER
from stayline.sources.workspace import materialize

# 2^14 registers give a standard error of 0.8% at 16 KB per sketch.
_HLL_LG_CONFIG_K = 14


def compute_survival_curves(
    customers: DataFrame, roles: ColumnRoles = TELECOM_ROLES
) -> DataFrame:
    """Compute the Kaplan-Meier survival curve for each contract type, by month of tenure.

    Active customers are at risk up to their current tenure and right-censored there. The window
    functions run over monthly aggregates rather than individual customers.
    """
    monthly_counts = (
        customers.where(col(roles.tenure) >= 0)
        .groupBy(roles.contract, roles.tenure)
        .agg(
            count_if(has_churned(roles)).alias("churned_count"),
            count_if(~has_churned(roles)).alias("censored_count"),
        )
    )
    contract_window = Window.partitionBy(roles.contract)
    exit_count = col("churned_count") + col("censored_count")
    at_risk_count = F.sum(exit_count).over(contract_window.orderBy(desc(roles.tenure)))
    hazard = col("churned_count") / col("at_risk_count")
    return monthly_counts.withColumn("at_risk_count", at_risk_count).select(
        roles.contract,
        roles.tenure,
        "at_risk_count",
        "churned_count",
        "censored_count",
        hazard.alias("hazard"),
        product(1 - hazard)
        .over(contract_window.orderBy(roles.tenure))
        .alias("survival"),
    )


def compute_survival_value(
    customers: DataFrame,
    horizon: int = 36,
    economics: Economics = DEFAULT_ECONOMICS,
    roles: ColumnRoles = TELECOM_ROLES,
) -> DataFrame:
    """Estimate each active customer's remaining months and profit over the next ``horizon`` months.

    Expected months are the area under the contract's survival curve, conditional on surviving to
    the customer's current tenure. Unlike 1 / churn probability, this allows the hazard to decline
    with tenure. The curve is assumed to be flat beyond the longest observed tenure.
    """
    tenure = col(roles.tenure).cast("bigint")
    survival = col("survival")
    tenure_window = Window.partitionBy(roles.contract).orderBy(tenure)
    horizon_window = tenure_window.rangeBetween(1, horizon)
    survival_drop = col("fall")
    # Each drop in survival reduces the area in every month from that drop through the horizon.
    lost_area = (tenure + horizon) * F.sum(survival_drop).over(horizon_window) - F.sum(
        tenure * survival_drop
    ).over(horizon_window)
    expected_months = horizon - try_divide(coalesce(lost_area, lit(0.0)), survival)
    join_key = struct(roles.contract, roles.tenure).alias("stage")
    expected_lifetimes = (
        compute_survival_curves(customers, roles)
        .withColumn("fall", lag(survival, 1, 1.0).over(tenure_window) - survival)
        .select(join_key, expected_months.alias("expected_months"))
    )
    active_customers = customers.where(~has_churned(roles) & (tenure >= 0))
    keyed_customers = active_customers.select(
        roles.customer_id, join_key, roles.monthly
    )
    joined = LookupTable(expected_lifetimes, ["stage"]).join_to(keyed_customers)
    profit = col(roles.monthly) * economics.gross_margin * col("expected_months")
    return joined.select(
        roles.customer_id, "stage.*", "expected_months", profit.alias("survival_cltv")
    )


def summarize_daily_tiers(
    customers: DataFrame,
    updates: DataFrame,
    initial_scores: DataFrame,
    events: DataFrame,
    first_day: date,
    last_day: date,
) -> DataFrame:
    """Summarize active customers and their monthly revenue by risk tier for each UTC day.

    Both feeds are first deduplicated to one row per customer and day, which bounds the window
    partition size. Intervals with a constant record and tier are then aggregated before being
    exploded into days.
    """

    def get_latest_per_day(
        snapshot: DataFrame, feed: DataFrame, order_by: Sequence[str], state: Column
    ) -> DataFrame:
        day = greatest(utc_day(order_by[0]), lit(first_day)).alias("day")
        combined = feed.unionByName(snapshot, True).select(
            "customer_id", day, *order_by, state
        )
        return latest_per_key(
            combined.where(col("day") <= last_day), ["customer_id", "day"], order_by
        )

    score = col("risk_score")
    is_active = ~is_deletion() & ~has_churned()
    record = struct(is_active.alias("is_active"), "monthly_charges").alias("record")
    valid_score_dfs = (
        scores.where(risk.has_tier(score)) for scores in (initial_scores, events)
    )
    changes = get_latest_per_day(customers, updates, UPDATE_ORDER, record).join(
        get_latest_per_day(*valid_score_dfs, SCORE_ORDER, score),
        ["customer_id", "day"],
        "full",
    )
    customer_window = Window.partitionBy("customer_id").orderBy("day")
    tier = risk.risk_tier(last(score, ignorenulls=True).over(customer_window))
    intervals = changes.select(
        "day",
        coalesce(date_sub(lead("day").over(customer_window), 1), lit(last_day)).alias(
            "until"
        ),
        last("record", ignorenulls=True).over(customer_window).alias("record"),
        coalesce(tier, lit("Unscored")).alias("risk_tier"),
    )
    return (
        intervals.where("record.is_active")
        .groupBy("day", "until", "risk_tier")
        .agg(
            count("*").alias("size"),
            sum_or_zero("record.monthly_charges").alias("bills"),
        )
        .withColumn("report_day", explode(sequence("day", "until")))
        .groupBy("report_day", "risk_tier")
        .agg(
            F.sum("size").alias("customer_count"),
            F.sum("bills").alias("monthly_revenue"),
        )
    )


def build_retention_triangle(signups: DataFrame, as_of: date) -> DataFrame:
    """Compute each monthly signup cohort's retention rate at the end of each month since signup."""
    signed_up_on = col("signed_up_on")
    cancelled_on = col("cancelled_on")
    cancellation_counts = materialize(
        signups.where(
            (signed_up_on <= as_of)
            & (cancelled_on.isNull() | (cancelled_on >= signed_up_on))
        )
        .groupBy(
            trunc(signed_up_on, "month").alias("cohort_month"),
            (month_number(cancelled_on) - month_number(signed_up_on)).alias("month_no"),
        )
        .agg(count("*").alias("customers"))
    )
    cohort_age = month_number(lit(as_of)) - month_number("cohort_month")
    cohort_grid = (
        cancellation_counts.groupBy("cohort_month")
        .agg(F.sum("customers").alias("cohort_size"))
        .withColumn("month_no", explode(sequence(lit(0), cohort_age)))
        .join(cancellation_counts, ["cohort_month", "month_no"], "left")
    )
    cumulative_cancellations = F.sum("customers").over(
        Window.partitionBy("cohort_month").orderBy("month_no")
    )
    retained_count = col("cohort_size") - coalesce(cumulative_cancellations, lit(0))
    return cohort_grid.select(
        "cohort_month",
        "month_no",
        "cohort_size",
        retained_count.alias("retained_count"),
    ).withColumn("retention_rate", col("retained_count") / col("cohort_size"))


def build_revenue_bridge(
    before: DataFrame, after: DataFrame, roles: ColumnRoles = TELECOM_ROLES
) -> DataFrame:
    """Break down the change in monthly recurring revenue between two extracts by movement type.

    Both extracts must have one row per customer. A customer is active in an extract if they are
    present and have not churned.
    """
    key = roles.customer_id
    is_active = ~has_churned(roles)
    revenue = when(is_active, coalesce(roles.monthly, lit(0.0)))
    joined = before.select(key, lit(True).alias("known"), revenue.alias("was")).join(
        after.where(is_active).select(key, revenue.alias("now")), key, "full"
    )
    revenue_before = col("was")
    revenue_after = col("now")
    movement = (
        when(revenue_after.isNull(), "lost")
        .when(col("known").isNull(), "new")
        .when(revenue_before.isNull(), "won_back")
        .when(revenue_after > revenue_before, "expanded")
        .when(revenue_after < revenue_before, "contracted")
        .otherwise("unchanged")
    )
    return (
        joined.where(revenue_before.isNotNull() | revenue_after.isNotNull())
        .groupBy(movement.alias("movement"))
        .agg(
            count("*").alias("customer_count"),
            sum_or_zero(revenue_before).alias("revenue_before"),
            sum_or_zero(revenue_after).alias("revenue_after"),
        )
    )


def label_lapsed_customers(
    customers: DataFrame,
    orders: DataFrame,
    order_by: Sequence[str],
    cutoff_date: date,
    roles: ColumnRoles,
) -> DataFrame:
    """Label churn by inactivity, for non-subscription businesses with no explicit cancellations.

    Each customer with an order is joined to their latest order and labeled as churned if it was
    placed before ``cutoff_date``. ``order_by`` lists the order date column, then a tie-breaker.
    """
    order_date = col(order_by[0])
    latest_orders = latest_per_key(
        orders.where(order_date.isNotNull()), [roles.customer_id], order_by
    )
    joined = customers.join(latest_orders, roles.customer_id)
    return joined.withColumn(roles.label, order_date < cutoff_date)


def get_latest_score_per_period(events: DataFrame, period: str) -> DataFrame:
    """Return each customer's latest score per UTC ``week`` or ``month``, keyed by ``period_start``."""
    period_start = trunc(utc_day("scored_at"), period).alias("period_start")
    scores = events.select("customer_id", period_start, *SCORE_ORDER, "risk_score")
    return latest_per_key(scores, ["customer_id", "period_start"], SCORE_ORDER).drop(
        *SCORE_ORDER
    )


def count_tier_transitions(events: DataFrame) -> DataFrame:
    """Count customers by risk tier transition between consecutive calendar months."""
    score = col("risk_score")
    monthly_tiers = get_latest_score_per_period(
        events.where(risk.has_tier(score)), "month"
    ).select(
        "customer_id",
        col("period_start").alias("score_month"),
        risk.risk_tier(score).alias("to_tier"),
    )
    # Each window partition has at most one row per month, however often the customer is scored.
    customer_window = Window.partitionBy("customer_id").orderBy("score_month")
    is_consecutive = lag("score_month").over(customer_window) == add_months(
        "score_month", -1
    )
    from_tier = when(is_consecutive, lag("to_tier").over(customer_window)).otherwise(
        "Unscored"
    )
    transitions = (
        monthly_tiers.withColumn("from_tier", from_tier)
        .groupBy("score_month", "from_tier", "to_tier")
        .agg(count("*").alias("customer_count"))
    )
    from_tier_total = F.sum("customer_count").over(
        Window.partitionBy("score_month", "from_tier")
    )
    return transitions.withColumn("move_share", col("customer_count") / from_tier_total)


def estimate_rolling_flagged_customers(
    events: DataFrame, window_days: int = 30
) -> DataFrame:
    """Estimate distinct scored and flagged customers over a trailing window for each scoring day.

    Events are scanned once to build daily HyperLogLog sketches, which are then merged per window.
    """
    score = col("risk_score")
    # HLL sketches ignore empty strings, so hash the ID to ensure every customer is counted.
    customer_hash = xxhash64("customer_id")
    daily_sketches = (
        events.where(risk.is_probability(score))
        .groupBy(utc_day("scored_at").alias("day"))
        .agg(
            hll_sketch_agg(customer_hash, _HLL_LG_CONFIG_K).alias("scored"),
            hll_sketch_agg(
                when(risk.is_high_risk(score), customer_hash), _HLL_LG_CONFIG_K
            ).alias("flagged"),
        )
    )
    return (
        daily_sketches.withColumn(
            "age", explode(sequence(lit(0), lit(window_days - 1)))
        )
        .groupBy(date_add("day", col("age")).alias("score_day"))
        .agg(
            hll_sketch_estimate(hll_union_agg("scored")).alias("scored_customers"),
            hll_sketch_estimate(hll_union_agg("flagged")).alias("flagged_customers"),
            (F.min("age") == 0).alias("has_scores"),
        )
        .where("has_scores")
        .drop("has_scores")
    )
