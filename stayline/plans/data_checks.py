"""Data quality queries for exports, extracts and their feature encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayline.analytics import quality
from stayline.modeling.encoding import Encoding, build_level_report
from stayline.operators.balance import repartition_if_needed
from stayline.plans.inputs import read_next_extract, read_subscribers
from stayline.sources.tables import read_table


def export_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each export file's lines by outcome, and the total charges set to zero on load."""
    return quality.audit_export(read_table(spark, data_dir, "export_lines"))


def export_repeated_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate customers in the export and flag conflicting records or labels."""
    return quality.find_duplicate_customers(
        repartition_if_needed(read_table(spark, data_dir, "export_lines"))
    )


def subscriber_rule_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers that violate each validation rule the reports and features rely on."""
    return quality.check_rules(
        read_subscribers(spark, data_dir), quality.get_subscriber_rules()
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each customer column: nulls, distinct values, and the mode or range."""
    return quality.profile_columns(read_subscribers(spark, data_dir))


def extract_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers added, removed or changed between the customer table and the next extract."""
    return quality.diff_extracts(
        read_subscribers(spark, data_dir), read_next_extract(spark, data_dir)
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each attribute's drift between the training data and the next extract."""
    return quality.compute_attribute_drift(
        read_subscribers(spark, data_dir), read_next_extract(spark, data_dir)
    )


def category_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each level in the one-hot vocabulary, its frequency and whether it is the baseline."""
    return build_level_report(read_subscribers(spark, data_dir))


def encode_next_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the next extract with the training vocabulary and list columns with unseen values."""
    encoding = Encoding.fit(read_subscribers(spark, data_dir))
    return read_next_extract(spark, data_dir).select(
        "customer_id",
        encoding.indicator_values().alias("indicator_values"),
        encoding.unseen_columns().alias("unseen_columns"),
    )
