"""Check that query plans scale: scan and shuffle counts, column pruning and predicate pushdown."""

import re

import pytest

from stayline.plans.catalog import all_queries
from stayline.session import session_settings
from tests.support import physical_plan


@pytest.fixture
def plan_of(spark, small_dir):
    """Return a function that gets a query's physical plan with auto-broadcast joins disabled."""

    def explain(name):
        with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            return physical_plan(all_queries()[name](spark, small_dir))

    return explain


def steps(plan, operator):
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


def columns_read(plan):
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return [set(re.findall(r"(\w+):", schema)) for schema in schemas]


@pytest.mark.parametrize(
    ("name", "scans", "shuffles"),
    [
        ("churn_drivers", 1, 1),
        ("top_risk_segments", 1, 1),
        ("service_adoption_funnel", 1, 1),
        ("tenure_cohort_retention", 1, 1),
        ("segment_cube", 1, 2),
        ("export_load_audit", 1, 1),
        ("subscriber_rule_checks", 1, 1),
        ("cltv_by_customer", 2, 2),
        ("top_at_risk_customers", 2, 2),
        ("discounted_net_cltv", 3, 3),
        ("extract_diff", 2, 2),
    ],
)
def test_query_is_jvm_only_with_expected_scans_and_shuffles(
    plan_of, name, scans, shuffles
):
    plan = plan_of(name)
    assert (steps(plan, "Scan parquet"), steps(plan, "Exchange")) == (scans, shuffles)
    assert not re.search("Python|InArrow|Cartesian|Broadcast", plan)


def test_segment_report_reads_only_required_columns(plan_of):
    assert columns_read(plan_of("churn_drivers")) == [
        {"contract", "payment_method", "internet_service", "monthly_charges", "churn"}
    ]


def test_deduplication_preserves_column_pruning(plan_of):
    required_cols = {"customer_id", "monthly_charges", "churn"}
    assert columns_read(plan_of("recurring_revenue_bridge")) == [
        required_cols,
        required_cols,
    ]


def test_top_customers_pushes_down_filter_and_avoids_global_sort(plan_of):
    plan = plan_of("top_at_risk_customers")
    assert "GreaterThan(risk_score,0.6)" in plan
    assert steps(plan, "TakeOrderedAndProject") == 1
