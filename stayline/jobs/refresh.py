"""Refresh all four dashboard exports from a customer table and precomputed scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit

from stayline.analytics.segments import ADDON_COUNT, TENURE_COHORT
from stayline.analytics.value import attach_scores, compute_lifetime_value
from stayline.functions.risk import DEFAULT_ECONOMICS, Economics
from stayline.jobs.reporting import REPORT_SCHEMAS, write_reports
from stayline.jobs.valuation import VALUE_EXPORT, read_value_export, write_value_export
from stayline.operators.balance import run_concurrently
from stayline.roles import TELECOM_ROLES, ColumnRoles
from stayline.sources.dashboard import read_csv
from stayline.sources.workspace import short_lived


def refresh_dashboard(
    customers: DataFrame,
    scores: DataFrame,
    dashboard_dir: str,
    economics: Economics = DEFAULT_ECONOMICS,
    roles: ColumnRoles = TELECOM_ROLES,
) -> None:
    """Overwrite the three reports and the CLTV export. Both inputs must be unique by customer."""
    cltv_df = compute_lifetime_value(
        attach_scores(customers, scores, roles), economics, roles
    )
    with short_lived(customers.sparkSession):
        run_concurrently(
            customers.sparkSession,
            lambda: write_reports(customers, dashboard_dir, roles),
            lambda: write_value_export(cltv_df, dashboard_dir),
        )


def read_published_rows(
    spark: SparkSession, dashboard_dir: str, roles: ColumnRoles = TELECOM_ROLES
) -> DataFrame:
    """Union the rows of all dashboard exports, labelled with ``file_name`` and ``row_key``."""
    combined_df = read_value_export(spark, dashboard_dir, roles).withColumn(
        "export", lit(VALUE_EXPORT)
    )
    for name, schema in REPORT_SCHEMAS.items():
        report_df = read_csv(spark, dashboard_dir, name, schema).withColumn(
            "export", lit(name)
        )
        combined_df = combined_df.unionByName(report_df, allowMissingColumns=True)
    key_cols = (
        "segment_value",
        col(ADDON_COUNT).cast("string"),
        TENURE_COHORT,
        roles.customer_id,
    )
    return combined_df.select(
        concat("export", lit(".csv")).alias("file_name"),
        "segment_type",
        coalesce(*key_cols).alias("row_key"),
        *("customer_count", "churn_rate_pct", "avg_monthly_charges"),
        *(
            roles.monthly,
            roles.label,
            "churn_probability",
            "predicted_cltv",
            "risk_tier",
        ),
    )
