"""Helpers that normalize a document table to the form the operators expect."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by, struct


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` so other columns are pruned and cannot clash with outputs."""
    return docs.select(col("doc_id").cast("long"), col("text").cast("string"))


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", content_cols: Sequence[str] = ("text",)
) -> DataFrame:
    """Keep the row with the greatest ``content_cols`` for each id, plus all rows with a null id.

    The id column is checked for duplicates first, so a table with unique ids is not shuffled.
    """
    rows_with_id = df.where(col(key).isNotNull())
    if rows_with_id.groupBy(key).count().where("count > 1").isEmpty():
        return df
    max_row = max_by(struct("*"), struct(*content_cols)).alias("row")
    deduplicated = rows_with_id.groupBy(key).agg(max_row).select("row.*")
    return deduplicated.union(df.where(col(key).isNull()))
