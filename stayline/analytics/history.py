"""Customer history and cancellation notice metrics derived from the change feed."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    lit,
    max_by,
    struct,
    try_divide,
    unix_micros,
    when,
)

from stayline.functions import risk
from stayline.functions.arrays import names_where
from stayline.functions.customers import (
    addon_count,
    has_churned,
    is_deletion,
    is_notice,
)
from stayline.functions.dates import MICROS_PER_DAY
from stayline.functions.numbers import trunc_div
from stayline.operators.joins import salted_join
from stayline.operators.ordered import with_lead, with_lag
from stayline.operators.reshape import latest_per_key
from stayline.sources.schemas import SCORE_ORDER, UPDATE_ORDER
from stayline.sources.workspace import materialize

TRACKED_ATTRIBUTES = (
    "contract",
    "payment_method",
    "internet_service",
    "monthly_charges",
    "churn",
)


def build_scd2_history(
    customers: DataFrame,
    updates: DataFrame,
    attributes: Sequence[str] = TRACKED_ATTRIBUTES,
) -> DataFrame:
    """Build an SCD Type 2 table with one row per version of a customer's attributes.

    Use it for point-in-time lookups, such as building a training set without data leakage. A
    version is valid from ``valid_from`` (inclusive, null for the initial extract) to ``valid_to``
    (exclusive, null while current). A deletion closes the current version without opening another.
    """
    changes = _detect_record_changes(customers, updates, struct(*attributes)).drop(
        "before"
    )
    versions = with_lead(
        changes, ["customer_id"], ["changed_at"], "changed_at", "valid_to"
    )
    return versions.where(col("record").isNotNull()).select(
        "customer_id", col("changed_at").alias("valid_from"), "valid_to", "record.*"
    )


def compute_notice_rate_after_changes(
    customers: DataFrame,
    updates: DataFrame,
    days: int = 30,
    observed_until: datetime | None = None,
) -> DataFrame:
    """Compute the share of customers who gave notice within ``days`` of each account change type.

    A customer is counted once per type, from their first such change, and only if they had not
    already churned or given notice. Changes whose observation window is still open at
    ``observed_until`` (default: the feed's latest timestamp) would bias the rate, so they are
    counted only in ``open_count``.
    """
    record = struct(
        "contract",
        "payment_method",
        "internet_service",
        col("monthly_charges").alias("price"),
        addon_count().alias("addons"),
        has_churned().alias("has_left"),
    )
    previous = col("before")
    current = col("record")
    change_conditions = {
        "price_rise": current["price"] > previous["price"],
        "price_cut": current["price"] < previous["price"],
        "addon_added": current["addons"] > previous["addons"],
        "addon_dropped": current["addons"] < previous["addons"],
        "contract_change": current["contract"] != previous["contract"],
        "payment_change": current["payment_method"] != previous["payment_method"],
        "internet_change": current["internet_service"] != previous["internet_service"],
    }
    first_changes = (
        _detect_record_changes(customers, updates, record)
        .where(~previous["has_left"])
        .withColumn("change_kind", explode(names_where(change_conditions)))
        .groupBy("customer_id", "change_kind")
        .agg(F.min("changed_at").alias("changed_at"))
    )
    micros_to_notice = unix_micros("notice_at") - unix_micros("changed_at")
    observation_end = (
        lit(observed_until)
        if observed_until
        else updates.agg(F.max("changed_at")).scalar()
    )
    observed_micros = unix_micros(observation_end) - unix_micros("changed_at")
    is_open = col("watched_for") < days * MICROS_PER_DAY
    observed_count = count_if(~is_open)
    notice_count = count_if(~is_open & (micros_to_notice <= days * MICROS_PER_DAY))
    return (
        first_changes.join(_get_first_notices(updates), "customer_id", "left")
        .where(micros_to_notice.isNull() | (micros_to_notice > 0))
        .withColumn("watched_for", observed_micros)
        .groupBy("change_kind")
        .agg(
            observed_count.alias("customer_count"),
            notice_count.alias("noticed_count"),
            try_divide(notice_count, observed_count).alias("notice_rate"),
            count_if(is_open).alias("open_count"),
        )
    )


def compute_warning_lead_times(updates: DataFrame, events: DataFrame) -> DataFrame:
    """Return the last prior score and warning lead time in days for each customer who gave notice."""
    score = col("risk_score")
    notices = materialize(_get_first_notices(updates))
    scores = events.where(risk.has_tier(score)).select(
        "customer_id", *SCORE_ORDER, score
    )
    pre_notice_scores = (
        salted_join(scores, notices, ["customer_id"], "inner")
        .where(col("scored_at") < col("notice_at"))
        .groupBy("customer_id")
        .agg(
            F.max("scored_at").alias("last_scored_at"),
            max_by(score, struct(*SCORE_ORDER)).alias("last_score"),
            F.min(when(risk.is_high_risk(score), col("scored_at"))).alias("warned_at"),
        )
    )
    lead_time_micros = unix_micros("notice_at") - unix_micros("warned_at")
    return notices.join(pre_notice_scores, "customer_id", "left").select(
        "customer_id",
        "notice_at",
        "last_scored_at",
        "last_score",
        risk.risk_tier(col("last_score")).alias("last_tier"),
        trunc_div(lead_time_micros, MICROS_PER_DAY).cast("int").alias("warning_days"),
    )


def _get_first_notices(updates: DataFrame) -> DataFrame:
    notices = updates.where(is_notice())
    return notices.groupBy("customer_id").agg(F.min("changed_at").alias("notice_at"))


def _detect_record_changes(
    customers: DataFrame, updates: DataFrame, record: Column
) -> DataFrame:
    """Return the rows where a customer's ``record`` differs from its previous value, ``before``.

    A deletion sets the record to null. Updates with the same timestamp are deduplicated per
    customer, keeping the highest ``update_id``.
    """
    updated_record = when(~is_deletion(), record).alias("record")
    feed = updates.select("customer_id", *UPDATE_ORDER, updated_record)
    deduplicated = latest_per_key(
        feed, ["customer_id", "changed_at"], ["update_id"]
    ).drop("update_id")
    initial_records = customers.select("customer_id", record.alias("record"))
    timeline = deduplicated.unionByName(initial_records, allowMissingColumns=True)
    with_previous = with_lag(
        timeline, ["customer_id"], ["changed_at"], "record", "before"
    )
    return with_previous.where(~col("record").eqNullSafe(col("before")))
