"""Streaming jobs that consume live risk score events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lit,
    sequence,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from stayline.functions import risk
from stayline.functions.customers import is_notice
from stayline.functions.dates import MICROS_PER_DAY, utc_day
from stayline.functions.numbers import floor_div
from stayline.functions.risk import DEFAULT_ECONOMICS, Economics
from stayline.operators.joins import LookupTable, salted_join, semi_join
from stayline.operators.ordered import with_lag
from stayline.operators.reshape import earliest_per_key
from stayline.sources.changelog import ChangeLog
from stayline.sources.schemas import SCORE_ORDER
from stayline.sources.workspace import materialize
from stayline.streaming.base import (
    SCALE_COLUMN,
    MicroBatchJob,
    IncrementalTotalsJob,
    exact_sum,
    combine_scaled_sums,
    scale_factor,
)

_SCORE_SCHEMA = (
    "score_id bigint, customer_id string, scored_at timestamp, risk_score double"
)
_HORIZON_MICROS = 30 * MICROS_PER_DAY


class HighRiskAlerts(MicroBatchJob):
    """Records an alert each time a customer enters the High Risk tier, in event-time order.

    A late-arriving score can add an alert, change its previous score or retract it. Each score is
    therefore stored with its predecessor, and a batch recomputes ``previous_score`` from each
    customer's earliest incoming score onward. Older scores and other customers' are not read.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        schema = (
            f"{_SCORE_SCHEMA}, previous_score double, is_alert boolean, as_of bigint"
        )
        key = ["customer_id"]
        cluster_by = F.hash("customer_id")
        self.scores = ChangeLog(
            spark, f"{path}/scores", schema, SCORE_ORDER, ["as_of"], cluster_by
        )
        self.alerts = ChangeLog(
            spark, f"{path}/alerts", schema, ["score_id"], ["as_of"]
        )
        self.newest = ChangeLog(
            spark, f"{path}/newest", _SCORE_SCHEMA, key, SCORE_ORDER, cluster_by
        )

    def apply(self, batch: DataFrame) -> None:
        score = col("risk_score")
        previous = col("previous_score")
        valid_scores = batch.where(risk.is_probability(score))
        incoming = materialize(valid_scores.select("customer_id", *SCORE_ORDER, score))
        [min_micros] = incoming.agg(unix_micros(F.min("scored_at"))).first()
        if min_micros is None:
            return
        lagged = self._link(incoming, timestamp_micros(lit(min_micros)))
        alert_cols = {
            "is_alert": risk.is_high_risk(score)
            & ~risk.is_high_risk(previous).eqNullSafe(True),
            "as_of": lit(self.scores.position).cast("bigint"),
        }
        # Write the score history first, so a replayed batch reads its stored previous_score values
        # instead of treating its own latest score as the predecessor.
        flagged = self.scores.upsert_unique(lagged.withColumns(alert_cols))
        self.alerts.upsert_unique(flagged.where(risk.is_high_risk(score)))
        self.newest.upsert(incoming)
        for log in (self.scores, self.alerts, self.newest):
            log.compact_if_due()

    def read(self) -> DataFrame:
        return self.alerts.read().where("is_alert").drop("is_alert", "as_of")

    def _link(self, incoming: DataFrame, min_scored_at: Column) -> DataFrame:
        """Compute ``previous_score`` for incoming scores and stored scores at or after them."""
        key = ["customer_id"]
        scored_at = col("scored_at")
        cutoffs = LookupTable(
            incoming.groupBy(*key).agg(F.min(scored_at).alias("since")), key
        )
        cluster_keys = self.scores.shelves_of(incoming)
        recent = self.scores.entries(cluster_keys).where(scored_at >= min_scored_at)
        affected_entries = cutoffs.join_to(recent).where(scored_at >= col("since"))
        affected = materialize(self.scores.resolve(affected_entries))
        # Seed the lag with the first affected row's previous_score, or with the latest stored score
        # for customers with no affected rows.
        preceding = earliest_per_key(affected, key, SCORE_ORDER).select(
            *key, "previous_score"
        )
        latest = self.newest.resolve(
            cutoffs.join_to(self.newest.entries(cluster_keys), "left_semi")
        )
        seeds = (
            latest.join(preceding, key, "left_anti")
            .select(*key, "risk_score")
            .union(preceding)
        )
        events = incoming.unionByName(affected.select(*incoming.columns)).distinct()
        # Seed rows have a null scored_at, so they sort first.
        timeline = events.unionByName(seeds, allowMissingColumns=True)
        lagged = with_lag(timeline, key, SCORE_ORDER, "risk_score", "previous_score")
        return lagged.where(scored_at.isNotNull())


class LiveTiers(IncrementalTotalsJob):
    """Maintains customer count, monthly revenue and mean lifetime value per risk tier.

    Uses each customer's latest valid score, falling back to the baseline score. Customers with
    neither are excluded. ``customers`` and ``baseline_scores`` are static, with one row per
    customer. They are read only on the first start; each log entry carries monthly charges forward.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        customers: DataFrame,
        baseline_scores: DataFrame,
        economics: Economics = DEFAULT_ECONOMICS,
    ) -> None:
        schema = f"{_SCORE_SCHEMA}, monthly_charges double"
        key = ["customer_id"]
        log = ChangeLog(
            spark, f"{path}/current_scores", schema, key, SCORE_ORDER, F.hash(*key)
        )
        super().__init__(spark, path, log, ["risk_tier"])
        self.bills = customers.select("customer_id", "monthly_charges")
        self.standing_scores = baseline_scores
        self.economics = economics

    def prepare(self) -> None:
        null = lit(None)
        null_order_cols = {
            "score_id": null.cast("bigint"),
            "scored_at": null.cast("timestamp"),
        }
        valid = self.standing_scores.where(risk.has_tier(col("risk_score")))
        scored = self.bills.join(
            valid.select("customer_id", "risk_score"), "customer_id", "left"
        )
        self.log.start_from(scored.withColumns(null_order_cols))

    def entries_of(self, batch: DataFrame) -> DataFrame:
        events = batch.select("customer_id", *SCORE_ORDER, "risk_score")
        scores = materialize(
            self.log.resolve(events.where(risk.has_tier(col("risk_score"))))
        )
        existing = self.related(self.log.entries(self.log.shelves_of(scores)), scores)
        return scores.join(
            existing.select(*self.bills.columns).distinct(), "customer_id"
        )

    def related(self, existing: DataFrame, incoming: DataFrame) -> DataFrame:
        return semi_join(existing, incoming, ["customer_id"])

    def totals_of(self, entries: DataFrame) -> DataFrame:
        score = col("risk_score")
        monthly_charges = col("monthly_charges")
        groups = {
            "risk_tier": risk.risk_tier(score),
            SCALE_COLUMN: scale_factor("monthly_charges"),
        }
        scored = self.log.resolve(entries.where(score.isNotNull())).withColumns(groups)
        return scored.groupBy(*groups).agg(
            count("*").alias("customers"),
            count(monthly_charges).alias("billed"),
            exact_sum(monthly_charges).alias("revenue"),
            exact_sum(self.economics.lifetime_value(monthly_charges, score)).alias(
                "value"
            ),
        )

    def figures(self) -> list[Column]:
        return [
            F.sum("customers").alias("customer_count"),
            combine_scaled_sums("revenue").alias("monthly_revenue"),
            try_divide(combine_scaled_sums("value"), F.sum("billed")).alias(
                "avg_predicted_cltv"
            ),
        ]


class ScoreOutcomes(IncrementalTotalsJob):
    """Counts scores followed by a cancellation notice within 30 days, by UTC day and risk tier.

    Events are bucketed into 30-day periods, and each notice is stored in both its own period and
    the previous one. A score counts as followed if it precedes the last notice in its period, or
    the first notice in the next period is within 30 days. Each score therefore joins to one
    aggregated row instead of every notice.

    Use ``combine`` to build the input stream.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = "period bigint, customer_id string, micros bigint, score_id bigint, risk_tier string"
        key = ["period", "customer_id", "micros", "score_id"]
        log = ChangeLog(spark, f"{path}/events", schema, key, shelf=col("period"))
        super().__init__(spark, path, log, ["score_day", "risk_tier"])

    @staticmethod
    def combine(scores: DataFrame, updates: DataFrame) -> DataFrame:
        """Union scores and notices so they share a checkpoint. Notices have a null ``score_id``."""
        score = col("risk_score")
        tiered_scores = scores.where(risk.has_tier(score)).select(
            "customer_id",
            unix_micros("scored_at").alias("micros"),
            "score_id",
            risk.risk_tier(score).alias("risk_tier"),
        )
        notices = updates.where(is_notice()).select(
            "customer_id", unix_micros("changed_at").alias("micros")
        )
        return tiered_scores.unionByName(notices, allowMissingColumns=True)

    def entries_of(self, batch: DataFrame) -> DataFrame:
        first_period = _event_period() - col("score_id").isNull().cast("int")
        return batch.withColumn(
            "period", explode(sequence(first_period, _event_period()))
        )

    def related(self, existing: DataFrame, incoming: DataFrame) -> DataFrame:
        score_id = col("score_id")
        affected_keys = incoming.groupBy("period", "customer_id").agg(
            F.max(score_id.isNull()).alias("has_new_notice"),
            F.min(score_id).alias("first_id"),
            F.max(score_id).alias("last_id"),
        )
        is_possible_duplicate = score_id.between(col("first_id"), col("last_id"))
        return (
            LookupTable(affected_keys, ["period", "customer_id"])
            .join_to(existing)
            .where(score_id.isNull() | col("has_new_notice") | is_possible_duplicate)
            .select(*existing.columns)
        )

    def totals_of(self, entries: DataFrame) -> DataFrame:
        micros = col("micros")
        is_score = col("score_id").isNotNull()
        is_same_period = _event_period() == col("period")
        notices = (
            entries.where(~is_score)
            .groupBy("period", "customer_id")
            .agg(
                F.max(when(is_same_period, micros)).alias("last_notice"),
                F.min(when(~is_same_period, micros)).alias("next_notice"),
            )
        )
        scores = salted_join(
            entries.where(is_score), notices, ["period", "customer_id"], "left"
        )
        is_followed = (col("last_notice") > micros) | (
            col("next_notice") <= micros + _HORIZON_MICROS
        )
        score_day = utc_day(timestamp_micros(micros)).alias("score_day")
        return (
            scores.select(
                "score_id", score_day, "risk_tier", is_followed.alias("is_followed")
            )
            .distinct()
            .groupBy(*self.group, lit(1.0).alias(SCALE_COLUMN))
            .agg(count("*").alias("scores"), count_if("is_followed").alias("followed"))
        )

    def figures(self) -> list[Column]:
        return [
            F.sum("scores").alias("score_count"),
            F.sum("followed").alias("followed_count"),
            (F.sum("followed") / F.sum("scores")).alias("followed_rate"),
        ]


def _event_period() -> Column:
    return floor_div(col("micros"), _HORIZON_MICROS)
