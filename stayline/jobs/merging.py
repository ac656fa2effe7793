"""Incrementally merge change feed (CDC) batches into the stored customer table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from stayline.functions.customers import is_deletion
from stayline.sources.changelog import ChangeLog
from stayline.sources.schemas import ATTRIBUTE_TYPES, ATTRIBUTES, UPDATE_ORDER


class CustomerTable:
    """A stored table of the latest record for each customer.

    The latest update, by ``changed_at`` and then ``update_id``, replaces or deletes the customer's
    whole record. Merges are idempotent, and the result does not depend on batch boundaries or
    batch order.

    Args:
        spark: The Spark session.
        path: The table's storage location.
        attributes: The attribute columns to store. Defaults to all of them.
        shelf: Passed to ``ChangeLog`` to support point lookups of individual customers.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        attributes: Sequence[str] = ATTRIBUTES,
        shelf: Column | None = None,
    ) -> None:
        self._columns = ["customer_id", *attributes]
        attributes_ddl = ", ".join(
            f"{name} {ATTRIBUTE_TYPES[name]}" for name in attributes
        )
        metadata_ddl = "changed_at timestamp, update_id bigint, is_deleted boolean"
        schema = f"customer_id string, {attributes_ddl}, {metadata_ddl}"
        self.log = ChangeLog(spark, path, schema, ["customer_id"], UPDATE_ORDER, shelf)

    def start_from(self, customers: DataFrame) -> None:
        """Load an initial extract, which any update supersedes. No-op if already initialized."""
        self.log.start_from(
            customers.select(
                *self._columns,
                lit(None).cast("timestamp").alias("changed_at"),
                lit(None).cast("bigint").alias("update_id"),
                lit(False).alias("is_deleted"),
            )
        )

    def entries_of(self, updates: DataFrame) -> DataFrame:
        """Convert change feed records to the change log schema."""
        return updates.select(
            *self._columns, *UPDATE_ORDER, is_deletion().alias("is_deleted")
        )

    def merge(self, updates: DataFrame) -> None:
        """Merge one batch of inserts, updates and deletes."""
        self.log.upsert(self.entries_of(updates))
        self.log.compact_if_due()

    def customers_in(self, latest_df: DataFrame) -> DataFrame:
        """Drop tombstones from the latest log entries and return customers with ``last_update_id``."""
        non_deleted_df = latest_df.where(~col("is_deleted"))
        return non_deleted_df.select(
            *self._columns, col("update_id").alias("last_update_id")
        )

    def read(self) -> DataFrame:
        """Read the current state of the table."""
        return self.customers_in(self.log.read())


def merge_feed(
    customers: DataFrame, updates: DataFrame, path: str, num_batches: int = 3
) -> DataFrame:
    """Initialize the table from an extract, merge a backlog of updates, and return the table.

    The backlog is split into up to ``num_batches`` ranges of ``update_id``, which reflects arrival
    order. Each batch is visible to readers as soon as it is merged.
    """
    table = CustomerTable(customers.sparkSession, path)
    table.start_from(customers)
    min_id, max_id = updates.agg(F.min("update_id"), F.max("update_id")).first()
    if min_id is not None:
        ids_per_batch = (max_id - min_id) // num_batches + 1
        for start_id in range(min_id, max_id + 1, ids_per_batch):
            end_id = min(start_id + ids_per_batch - 1, max_id)
            table.merge(updates.where(col("update_id").between(start_id, end_id)))
    return table.read()
