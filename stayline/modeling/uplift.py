"""Estimate how much an offer reduces each customer's churn risk, using randomised offers."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, avg, col, exp, lit, zip_with

from stayline.functions.customers import has_churned
from stayline.modeling.encoding import Encoding
from stayline.operators.balance import map_concurrently
from stayline.operators.reshape import earliest_per_key
from stayline.roles import TELECOM_ROLES, ColumnRoles
from stayline.sources.workspace import materialize

CUSTOMERS_PER_TASK = 100_000

_ARMS = ("control", "offer")


def estimate_offer_uplift(
    customers: DataFrame,
    contacts: DataFrame,
    outcomes: DataFrame,
    prior_rows: float = 50.0,
    roles: ColumnRoles = TELECOM_ROLES,
) -> DataFrame:
    """Estimate each active customer's churn probability without and with an offer, and the uplift.

    Fits a separate logistic regression per arm (a T-learner). Only a customer's first assignment
    is used, because later ones are not random. An arm with a single outcome class predicts its own
    churn rate. An empty arm falls back to the other arm's rate, or to 0 if both are empty.

    Args:
        customers: The customer table before the offers.
        contacts: The experiment arm assignments.
        outcomes: A later extract with one row per customer.
        prior_rows: Ridge penalty relative to the summed loss, so its effect shrinks as arms grow.
        roles: The column roles.
    """
    key = roles.customer_id
    order = ["assigned_at", "contact_id"]
    assignments = contacts.where(col("arm").isin(*_ARMS)).select(key, "arm", *order)
    labels = outcomes.select(key, has_churned(roles).cast("int").alias("later_churn"))
    point = Encoding.fit(customers, roles).point().alias("point")
    active = customers.where(~has_churned(roles)).select(key, point)
    arms = earliest_per_key(assignments, [key], order).drop(*order)
    # Spark sizes partitions by compressed bytes, but the mostly 0/1 features expand many times over.
    num_partitions = 1 + customers.count() // CUSTOMERS_PER_TASK
    active, arms, labels = (
        df.repartition(num_partitions, key) for df in (active, arms, labels)
    )
    joined = materialize(active.join(arms, key, "left").join(labels, key, "left"))

    train_df = joined.dropna(subset=["arm", "later_churn"])
    arm_rows = train_df.groupBy("arm").agg(F.count("*"), avg("later_churn")).collect()
    stats_by_arm = {arm: (count, rate) for arm, count, rate in arm_rows}

    def fit_and_predict(arm: str) -> Column:
        count, rate = stats_by_arm.get(arm, (0, arm_rows[0][2] if arm_rows else 0.0))
        if not count or rate in (0, 1):
            return lit(rate)
        arm_df = train_df.where(col("arm") == arm).withColumn(
            "features", array_to_vector("point")
        )
        model = LogisticRegression(
            labelCol="later_churn", regParam=prior_rows / count
        ).fit(arm_df)
        terms = zip_with(
            "point", lit(model.coefficients.toArray()), lambda x, coef: x * coef
        )
        return 1 / (
            1 + exp(-aggregate(terms, lit(model.intercept), lambda acc, x: acc + x))
        )

    control, offer = map_concurrently(
        customers.sparkSession, fit_and_predict, _ARMS, len(_ARMS)
    )
    scored = joined.withColumns(
        {"probability_control": control, "probability_offer": offer}
    )
    uplift = col("probability_control") - col("probability_offer")
    return scored.drop("point").withColumn("uplift", uplift)
