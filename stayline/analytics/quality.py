"""Data quality checks for exports and extracts, run before downstream processing."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    inline,
    length,
    lit,
    log,
    sha2,
    stack,
    struct,
    to_json,
    try_divide,
    unhex,
    when,
)
from pyspark.sql.types import NumericType

from stayline.functions.arrays import names_where
from stayline.functions.customers import addon_count, cohort_number, has_churned, is_yes
from stayline.functions.numbers import parse_decimal, sum_or_zero
from stayline.operators.reshape import (
    columns_by_name,
    unpivot_columns,
    fill_missing_keys,
)
from stayline.roles import TELECOM_ROLES, ColumnRoles
from stayline.sources import export
from stayline.sources.workspace import materialize

_CHARGE_BIN_WIDTH = 10
# Added to every bin count so the logarithm stays finite when a bin is empty in one extract.
_SMOOTHING = 0.5


def audit_export(lines: DataFrame, roles: ColumnRoles = TELECOM_ROLES) -> DataFrame:
    """Count each export file's lines by load status, and the loaded totals defaulted to zero."""
    status = col("status")
    outcomes = (export.SKIPPED, *export.REJECTIONS, export.LOADED)
    return (
        export.classify_lines(lines, roles)
        .groupBy("file_name")
        .agg(
            count("*").alias("line_count"),
            *(
                count_if(status == outcome).alias(f"{outcome}_lines")
                for outcome in outcomes
            ),
            count_if((status == export.LOADED) & col("total_zeroed")).alias(
                "zeroed_totals"
            ),
        )
    )


def find_duplicate_customers(
    lines: DataFrame, roles: ColumnRoles = TELECOM_ROLES
) -> DataFrame:
    """Find customers with multiple accepted lines and report conflicting records or labels."""
    records = export.accepted_lines(export.classify_lines(lines, roles), roles)
    # Shuffle only each record's SHA-256 digest. Adding zero normalizes -0.0 to 0.0 before hashing.
    normalized_amounts = {
        name: col(name) + 0.0 for name in (roles.monthly, roles.total)
    }
    record_hash = unhex(sha2(to_json(struct(*roles.exported)), 256))
    return (
        records.withColumns(normalized_amounts)
        .groupBy(roles.customer_id)
        .agg(
            count("*").alias("line_count"),
            count_distinct("file_name").alias("file_count"),
            count_distinct(record_hash).alias("version_count"),
            (F.max(has_churned(roles)) != F.min(has_churned(roles))).alias(
                "label_conflict"
            ),
            F.min("line_id").alias("first_line_id"),
        )
        .where(col("line_count") > 1)
    )


def _has_invalid_yes_no(columns: Iterable[str]) -> Column:
    return reduce(
        or_, (col(name).isNull() | ~col(name).isin("Yes", "No") for name in columns)
    )


def get_subscriber_rules() -> dict[str, Column]:
    """Return the validation rules that reports and features rely on for the subscriber table.

    Each rule is a condition that is true for rows that fail it.
    """
    tenure = col("tenure")
    monthly_charges = col("monthly_charges")
    return {
        "churn_not_binary": _has_invalid_yes_no(["churn"]),
        "flag_not_binary": _has_invalid_yes_no(TELECOM_ROLES.flags),
        "tenure_invalid": tenure.isNull() | (tenure < 0),
        "monthly_charges_invalid": monthly_charges.isNull() | (monthly_charges < 0),
        "total_charges_lost": (tenure > 0)
        & parse_decimal(col("total_charges")).isNull(),
        "addon_without_internet": (col("internet_service") == "No")
        & (addon_count() > 0),
        "lines_without_phone": (col("phone_service") == "No")
        & is_yes("multiple_lines"),
    }


def check_rules(
    customers: DataFrame, rules: dict[str, Column], roles: ColumnRoles = TELECOM_ROLES
) -> DataFrame:
    """Compute each rule's failure count, failure rate and lowest failing customer ID in one scan."""
    rule_results = [
        struct(
            lit(name).alias("rule_name"),
            count_if(is_violation).alias("failed_count"),
            try_divide(count_if(is_violation), count("*")).alias("failed_share"),
            F.min(when(is_violation, col(roles.customer_id))).alias(
                "first_customer_id"
            ),
        )
        for name, is_violation in rules.items()
    ]
    return customers.agg(array(*rule_results).alias("outcomes")).select(
        inline("outcomes")
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute the null count and exact distinct count of every column in one scan.

    Also reports the mode and maximum length of text columns, and the minimum, maximum and mean of
    numeric columns.
    """
    stack_args = []
    for field in df.schema:
        value, null_literal = df[field.name], lit(None)
        is_numeric = isinstance(field.dataType, NumericType)
        text, number = (null_literal, value) if is_numeric else (value, null_literal)
        stack_args += [lit(field.name), text.cast("string"), number.cast("double")]
    stacked_columns = ("column_name", "text", "number")
    stacked = df.select(
        stack(lit(len(df.columns)), *stack_args).alias(*stacked_columns)
    )
    value_counts = stacked.groupBy(*stacked_columns).agg(count("*").alias("rows"))
    text = col("text")
    number = col("number")
    row_count = col("rows")
    is_null = text.isNull() & number.isNull()
    most_frequent = F.min(
        when(text.isNotNull(), struct((-row_count).alias("negated_rows"), text))
    )
    profile = value_counts.groupBy("column_name").agg(
        sum_or_zero(when(is_null, row_count)).alias("null_count"),
        count_if(~is_null).alias("distinct_count"),
        most_frequent["text"].alias("top_value"),
        (-most_frequent["negated_rows"]).alias("top_count"),
        F.max(length(text)).alias("max_length"),
        F.min(number).alias("min_value"),
        F.max(number).alias("max_value"),
        (F.sum(number * row_count) / F.sum(when(number.isNotNull(), row_count))).alias(
            "mean_value"
        ),
    )
    full_profile = fill_missing_keys(profile, "column_name", df.columns)
    return full_profile.fillna(0, ["null_count", "distinct_count"])


def diff_extracts(
    before: DataFrame, after: DataFrame, roles: ColumnRoles = TELECOM_ROLES
) -> DataFrame:
    """Return the customers added, removed or changed between extracts, with the changed columns.

    Both extracts must have one row per customer. Tenure and total charges are excluded from the
    comparison because they increase every month.
    """
    key = roles.customer_id
    compared_columns = [
        name for name in before.columns if name not in (key, roles.tenure, roles.total)
    ]
    old, new = col("old"), col("new")
    joined = before.select(key, struct(*compared_columns).alias("old")).join(
        after.select(key, struct(*compared_columns).alias("new")), key, "full"
    )
    in_both = old.isNotNull() & new.isNotNull()
    changed_columns = names_where(
        {name: ~old[name].eqNullSafe(new[name]) for name in compared_columns}
    )
    change_kind = (
        when(in_both, "changed").when(old.isNull(), "added").otherwise("removed")
    )
    return joined.where(~old.eqNullSafe(new)).select(
        key,
        change_kind.alias("change_kind"),
        when(in_both, changed_columns).otherwise(array()).alias("changed_columns"),
    )


def compute_attribute_drift(
    baseline: DataFrame, current: DataFrame, roles: ColumnRoles = TELECOM_ROLES
) -> DataFrame:
    """Compute the population stability index (PSI) of each attribute between two extracts.

    Both extracts must have one row per customer. Tenure is binned by cohort, monthly charges in
    steps of ten, and other attributes by value; null always gets its own bin. As a rule of thumb,
    a PSI above 0.25 indicates that the model needs retraining.
    """
    bins = columns_by_name((*roles.discrete, roles.label)) | {
        roles.tenure: when(col(roles.tenure).isNotNull(), cohort_number(roles)),
        roles.monthly: floor(col(roles.monthly) / _CHARGE_BIN_WIDTH),
    }
    combined = baseline.withColumn("is_base", lit(True)).unionByName(
        current.withColumn("is_base", lit(False))
    )
    bin_counts = materialize(
        unpivot_columns(combined, ["is_base"], bins, "column_name", "bin")
        .groupBy("column_name", "bin")
        .agg(
            count_if("is_base").alias("base"), count_if(~col("is_base")).alias("later")
        )
    )
    count_columns = ("base", "later")
    totals = bin_counts.groupBy("column_name").agg(
        *(
            F.sum(col(name) + _SMOOTHING).alias(f"{name}_total")
            for name in count_columns
        )
    )
    baseline_share, current_share = (
        (col(name) + _SMOOTHING) / col(f"{name}_total") for name in count_columns
    )
    drift = (
        bin_counts.join(broadcast(totals), "column_name")
        .groupBy("column_name")
        .agg(
            count("*").alias("bin_count"),
            count_if(col("base") == 0).alias("new_bin_count"),
            F.sum(
                (current_share - baseline_share) * log(current_share / baseline_share)
            ).alias("psi"),
        )
    )
    return fill_missing_keys(drift, "column_name", list(bins)).fillna(0)
