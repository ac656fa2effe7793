"""Streaming jobs that consume the customer change feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    shiftright,
    try_divide,
    unix_date,
    when,
)

from stayline.analytics.segments import unpivot_segments
from stayline.functions.customers import has_churned, is_deletion, numeric_features
from stayline.functions.dates import utc_day
from stayline.functions.numbers import percent
from stayline.functions.risk import DEFAULT_ECONOMICS, Economics, risk_tier
from stayline.jobs.merging import CustomerTable
from stayline.modeling.model import ChurnModel
from stayline.operators.balance import repartition_if_needed
from stayline.operators.joins import semi_join
from stayline.roles import TELECOM_ROLES
from stayline.sources.changelog import ChangeLog
from stayline.sources.schemas import UPDATE_ORDER
from stayline.sources.workspace import materialize
from stayline.streaming.base import (
    SCALE_COLUMN,
    MicroBatchJob,
    IncrementalTotalsJob,
    exact_sum,
    combine_scaled_sums,
    scale_factor,
)


class LiveFeatures(MicroBatchJob):
    """Maintains engineered features from the latest update of each non-deleted customer."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        schema = (
            "customer_id string, update_id bigint, changed_at timestamp, tenure int, "
            "monthly_charges double, total_charges double, num_addon_services int, "
            "is_new_customer int, charges_per_tenure_month double, has_internet int, churn int, "
            "is_deleted boolean"
        )
        self.log = ChangeLog(
            spark, f"{path}/features", schema, ["customer_id"], UPDATE_ORDER
        )

    def apply(self, batch: DataFrame) -> None:
        flag_cols = {"churn": has_churned().cast("int"), "is_deleted": is_deletion()}
        self.log.upsert(batch.withColumns(numeric_features() | flag_cols))
        self.log.compact_if_due()

    def read(self) -> DataFrame:
        return self.log.read().where(~col("is_deleted")).drop("is_deleted")


class LiveScores(MicroBatchJob):
    """Predicts churn risk and lifetime value with the saved model, storing one row per update."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        model_path: str,
        economics: Economics = DEFAULT_ECONOMICS,
    ) -> None:
        super().__init__(spark, path)
        self.model = ChurnModel.load(spark, model_path)
        self.economics = economics
        schema = (
            "update_id bigint, customer_id string, changed_at timestamp, churn_probability double, "
            "predicted_cltv double, risk_tier string"
        )
        id_bucket = shiftright("update_id", 12)
        self.log = ChangeLog(
            spark, f"{path}/scores", schema, ["update_id"], shelf=id_bucket
        )

    def apply(self, batch: DataFrame) -> None:
        # Score before deduplicating so the attribute columns can be dropped ahead of the shuffle.
        scored = self.model.score(repartition_if_needed(batch).where(~is_deletion()))
        pruned = scored.select(
            "update_id", "customer_id", "changed_at", "monthly_charges", "score"
        )
        deduplicated = materialize(pruned.dropDuplicates(["update_id"]))
        # Keep an update's original score, even if it is redelivered after the model is replaced.
        existing = self.log.entries(self.log.shelves_of(deduplicated))
        new_updates = deduplicated.join(existing, "update_id", "left_anti")
        score = col("score")
        prediction_cols = {
            "churn_probability": score,
            "predicted_cltv": self.economics.lifetime_value(
                col("monthly_charges"), score
            ),
            "risk_tier": risk_tier(score),
        }
        self.log.upsert_unique(new_updates.withColumns(prediction_cols))
        self.log.compact_if_due()

    def read(self) -> DataFrame:
        return self.log.entries()


class LiveSegments(IncrementalTotalsJob):
    """Maintains the churn-by-segment report as customers are updated, churn or are deleted."""

    def __init__(self, spark: SparkSession, path: str, customers: DataFrame) -> None:
        columns = [
            *(column for _, column in TELECOM_ROLES.segments),
            "monthly_charges",
            "churn",
        ]
        self.table = CustomerTable(
            spark, f"{path}/customers", columns, F.hash("customer_id")
        )
        super().__init__(spark, path, self.table.log, ["segment_type", "segment_value"])
        self.customers = customers

    def prepare(self) -> None:
        self.table.start_from(self.customers)

    def entries_of(self, batch: DataFrame) -> DataFrame:
        return self.table.entries_of(batch)

    def related(self, existing: DataFrame, incoming: DataFrame) -> DataFrame:
        return semi_join(existing, incoming, ["customer_id"])

    def totals_of(self, entries: DataFrame) -> DataFrame:
        customers = self.table.customers_in(self.log.resolve(entries))
        unpivoted = unpivot_segments(customers, ["churn", "monthly_charges"])
        by_scale = unpivoted.withColumn(
            SCALE_COLUMN, scale_factor("monthly_charges")
        ).groupBy(*self.group, SCALE_COLUMN)
        return by_scale.agg(
            count("*").alias("customers"),
            count_if(has_churned()).alias("churned"),
            count("monthly_charges").alias("billed"),
            exact_sum(col("monthly_charges")).alias("revenue"),
        )

    def figures(self) -> list[Column]:
        avg_charges = try_divide(combine_scaled_sums("revenue"), F.sum("billed"))
        return [
            F.sum("customers").alias("customer_count"),
            percent(F.sum("churned"), F.sum("customers")).alias("churn_rate_pct"),
            F.round(avg_charges, 2).alias("avg_monthly_charges"),
        ]


class DailyNotices(IncrementalTotalsJob):
    """Aggregates updates, cancellation notices and revenue at risk by UTC day and contract.

    Revenue is counted once per customer, day and contract, using the highest monthly charge among
    those notices. A late-arriving update corrects the totals for its event date.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = (
            "change_day date, update_id bigint, contract string, "
            "noticer string, noticed_bill double"
        )
        key = ["change_day", "update_id"]
        log = ChangeLog(
            spark, f"{path}/updates", schema, key, shelf=unix_date("change_day")
        )
        super().__init__(spark, path, log, ["change_day", "contract"])

    def entries_of(self, batch: DataFrame) -> DataFrame:
        return batch.where(~is_deletion()).withColumns(
            {
                "change_day": utc_day("changed_at"),
                "noticer": when(has_churned(), col("customer_id")),
                "noticed_bill": when(has_churned(), col("monthly_charges")),
            }
        )

    def related(self, existing: DataFrame, incoming: DataFrame) -> DataFrame:
        # A notice affects the customer's same-day notices; other updates only their own duplicates.
        join_key = coalesce("noticer", col("update_id").cast("string"))
        candidates, changes = (
            df.withColumn("subject", join_key) for df in (existing, incoming)
        )
        return semi_join(candidates, changes, ["change_day", "subject"]).drop("subject")

    def totals_of(self, entries: DataFrame) -> DataFrame:
        by_notice_customer = (
            self.log.resolve(entries)
            .groupBy(*self.group, "noticer")
            .agg(
                count("*").alias("updates"),
                count("noticer").alias("notices"),
                F.max("noticed_bill").alias("bill"),
            )
        )
        by_scale = by_notice_customer.withColumn(
            SCALE_COLUMN, scale_factor("bill")
        ).groupBy(*self.group, SCALE_COLUMN)
        return by_scale.agg(
            F.sum("updates").alias("updates"),
            F.sum("notices").alias("notices"),
            count("noticer").alias("noticers"),
            exact_sum(col("bill")).alias("revenue"),
        )

    def figures(self) -> list[Column]:
        return [
            F.sum("updates").alias("update_count"),
            F.sum("notices").alias("notice_count"),
            F.sum("noticers").alias("notice_customers"),
            combine_scaled_sums("revenue").alias("notice_revenue"),
        ]
