"""Retention campaign lift, measured against a randomized control group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count_if, sqrt, try_divide, when

from stayline.functions.customers import has_churned
from stayline.functions.numbers import sum_or_zero
from stayline.operators.reshape import earliest_per_key
from stayline.roles import TELECOM_ROLES, ColumnRoles


def compute_campaign_lift(
    contacts: DataFrame,
    outcomes: DataFrame,
    within: Sequence[str] = (),
    roles: ColumnRoles = TELECOM_ROLES,
) -> DataFrame:
    """Compute each campaign's churn reduction relative to its control group, and its total cost.

    Only a customer's first assignment to a campaign is used, because later assignments are not
    randomized.

    Args:
        contacts: Assignments of customers to campaign arms.
        outcomes: A later extract with one row per customer.
        within: Columns of ``outcomes`` to stratify each campaign by. Their values must be known
            before assignment, or the arms are no longer comparable.
        roles: Column role mapping.
    """
    key = roles.customer_id
    assignments = contacts.where(col("arm").isin("offer", "control")).select(
        "campaign", key, "assigned_at", "contact_id", "arm", "offer_cost"
    )
    participants = earliest_per_key(
        assignments, ["campaign", key], ["assigned_at", "contact_id"]
    ).join(
        outcomes.select(key, *within, has_churned(roles).cast("int").alias("churned")),
        key,
    )
    is_offer = col("arm") == "offer"
    offer_count = count_if(is_offer)
    control_count = count_if(~is_offer)
    offer_rate = avg(when(is_offer, col("churned")))
    control_rate = avg(when(~is_offer, col("churned")))
    offer_variance = try_divide(offer_rate * (1 - offer_rate), offer_count)
    control_variance = try_divide(control_rate * (1 - control_rate), control_count)
    return participants.groupBy("campaign", *within).agg(
        offer_count.alias("offer_count"),
        control_count.alias("control_count"),
        offer_rate.alias("offer_churn_rate"),
        control_rate.alias("control_churn_rate"),
        (control_rate - offer_rate).alias("churn_reduction"),
        sqrt(offer_variance + control_variance).alias("standard_error"),
        sum_or_zero(when(is_offer, col("offer_cost"))).alias("total_cost"),
    )
