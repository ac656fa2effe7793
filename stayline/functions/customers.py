"""Row-level customer expressions: churn label, add-ons, cohort and engineered features."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, elt, lit, when

from stayline.functions.numbers import parse_decimal
from stayline.roles import TELECOM_ROLES, ColumnRoles

NEW_CUSTOMER_MONTHS = 6

# Inclusive upper bounds in months (the fifth tenure cohort is unbounded), and the report labels.
COHORT_UPPER_BOUNDS = (6, 12, 24, 48)
COHORT_LABELS = (
    "1. 0-6 mo (new)",
    "2. 7-12 mo",
    "3. 13-24 mo",
    "4. 25-48 mo",
    "5. 49+ mo (loyal)",
)


def is_yes(column: str) -> Column:
    """Return true if the column is exactly ``Yes``; null and other spellings are false."""
    return col(column).eqNullSafe("Yes")


def has_churned(roles: ColumnRoles = TELECOM_ROLES) -> Column:
    """Return true for exactly the positive label; any other value, including null, is false."""
    return col(roles.label).eqNullSafe(roles.positive)


def is_deletion() -> Column:
    """Return true if a change feed record is a delete."""
    return col("change_type").eqNullSafe("delete")


def is_notice(roles: ColumnRoles = TELECOM_ROLES) -> Column:
    """Return true if a change feed record is a cancellation notice."""
    return has_churned(roles) & ~is_deletion()


def addon_count(roles: ColumnRoles = TELECOM_ROLES) -> Column:
    """Count the customer's add-on services."""
    return sum((is_yes(addon).cast("int") for addon in roles.addons), lit(0))


def billed_to_date(roles: ColumnRoles = TELECOM_ROLES) -> Column:
    """Parse the billed total as a double, using 0 if blank (not yet billed) or malformed."""
    return coalesce(parse_decimal(col(roles.total).cast("string")), lit(0.0))


def cohort_number(roles: ColumnRoles = TELECOM_ROLES) -> Column:
    """Return the tenure cohort, 1 to 5. A null tenure maps to the last cohort."""
    tenure = col(roles.tenure)
    cases = [
        when(tenure <= bound, cohort)
        for cohort, bound in enumerate(COHORT_UPPER_BOUNDS, start=1)
    ]
    return coalesce(*cases, lit(len(COHORT_LABELS)))


def cohort_label(roles: ColumnRoles = TELECOM_ROLES) -> Column:
    """Return the tenure cohort's report label."""
    return elt(cohort_number(roles), *map(lit, COHORT_LABELS))


def numeric_features(roles: ColumnRoles = TELECOM_ROLES) -> dict[str, Column]:
    """Return the model's features by name, in export order, excluding one-hot indicators.

    Four are engineered from patterns in the segment reports: churn falls with the number of
    add-ons, peaks in the first months, rises with the price, and is rare without internet.
    """
    tenure = col(roles.tenure)
    total_billed = billed_to_date(roles)
    base_features = {
        **{name: col(name) for name in (*roles.numbers, roles.tenure, roles.monthly)},
        **{name: is_yes(name).cast("int") for name in roles.flags},
        roles.total: total_billed,
    }
    return {
        **{
            name: base_features[name]
            for name in (*roles.exported, *base_features)
            if name in base_features
        },
        "num_addon_services": addon_count(roles),
        "is_new_customer": when(tenure <= NEW_CUSTOMER_MONTHS, 1).otherwise(0),
        "charges_per_tenure_month": total_billed
        / when(tenure == 0, 1).otherwise(tenure),
        "has_internet": when(col(roles.internet) == "No", 0).otherwise(1),
    }
