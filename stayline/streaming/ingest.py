"""Streaming ingestion of export files into the customer table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayline.operators.balance import repartition_if_needed
from stayline.roles import TELECOM_ROLES, ColumnRoles
from stayline.sources import export
from stayline.sources.changelog import ChangeLog
from stayline.sources.schemas import EXPORT_LINES_SCHEMA
from stayline.sources.tables import create_small_df
from stayline.sources.workspace import materialize
from stayline.streaming.base import MicroBatchJob


class LineIngest(MicroBatchJob):
    """Upserts one row per customer from a stream of export lines and quarantines invalid lines.

    Each customer's valid line with the highest ``line_id`` is kept, regardless of arrival order. A
    rejected line never overwrites or deletes a customer.
    """

    line_order: tuple[str, ...] = ("line_id",)

    def __init__(
        self, spark: SparkSession, path: str, roles: ColumnRoles = TELECOM_ROLES
    ) -> None:
        super().__init__(spark, path)
        self.roles = roles
        empty_df = export.classify_lines(
            create_small_df(spark, [], EXPORT_LINES_SCHEMA), roles
        )
        accepted = export.accepted_lines(empty_df, roles)
        rejected = export.rejected_lines(empty_df)
        self.customers = ChangeLog(
            spark,
            f"{path}/customers",
            accepted.schema,
            [roles.customer_id],
            self.line_order,
        )
        self.quarantine = ChangeLog(
            spark, f"{path}/quarantine", rejected.schema, self.line_order, ["line_id"]
        )

    def apply(self, batch: DataFrame) -> None:
        classified = materialize(
            export.classify_lines(repartition_if_needed(batch), self.roles)
        )
        self.quarantine.upsert(export.rejected_lines(classified))
        self.customers.upsert(export.accepted_lines(classified, self.roles))
        self.quarantine.compact_if_due()
        self.customers.compact_if_due()

    def read(self) -> DataFrame:
        return self.customers.read().drop("line_id")


class FileIngest(LineIngest):
    """Variant of ``LineIngest`` for CSV files read by ``sources.export.stream_export``.

    Files have no IDs that are stable across batches, so the latest record is selected by file name,
    then line number.
    """

    line_order = ("file_name", "line_no")

    def apply(self, batch: DataFrame) -> None:
        super().apply(export.number_lines(batch))
