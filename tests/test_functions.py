from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col, lit

from stayline.functions.customers import cohort_number, has_churned, numeric_features
from stayline.functions.dates import utc_day
from stayline.functions.numbers import (
    parse_decimal,
    parse_integer,
    percent,
    round_to_cents,
)
from stayline.functions.risk import Economics, risk_tier
from stayline.roles import ColumnRoles


def evaluate_expressions(spark, rows, schema, *expressions):
    df = spark.createDataFrame(rows, schema)
    return [tuple(row) for row in df.select(*df.columns, *expressions).collect()]


def test_numbers_are_parsed_strictly(spark):
    cases = [
        (" +7 ", 7, 7.0),
        ("-2147483648", -(2**31), -(2.0**31)),
        ("2147483648", None, 2.0**31),
        ("7.", None, 7.0),
        (".5", None, 0.5),
        ("1.2e+03", None, 1200.0),
        *(
            (text, None, None)
            for text in ["", " ", ".", "95d", "1,204.5", "$8", "inf", "NaN"]
        ),
        *(
            (text, None, None)
            for text in ["1e999", "\t5", "5\n", "٣", "1 2", "9" * 400, None]
        ),
    ]
    text = col("text")
    inputs = [case[:1] for case in cases]
    assert (
        evaluate_expressions(
            spark, inputs, "text string", parse_integer(text), parse_decimal(text)
        )
        == cases
    )


def test_percentages_round_half_away_from_zero(spark):
    cases = [(1, 800, 0.13), (201, 20000, 1.01), (1, 3, 33.33), (0, 5, 0.0)]
    rate = percent(col("part"), col("whole"))
    assert (
        evaluate_expressions(
            spark, [case[:2] for case in cases], "part long, whole long", rate
        )
        == cases
    )


def test_risk_tier_and_lifetime_value_at_score_boundaries(spark):
    cases = [
        (0.0, 0.0, 3000.0, None),
        (0.001, 0.0, 3000.0, "Low Risk"),
        (0.3, 0.3, 200.0, "Low Risk"),
        (0.3004, 0.3, 199.73, "Medium Risk"),
        (0.545, 0.55, 110.09, "Medium Risk"),
        (0.6, 0.6, 100.0, "Medium Risk"),
        (0.6004, 0.6, 99.93, "High Risk"),
        (1.0, 1.0, 60.0, "High Risk"),
        (60.0, 60.0, 1.0, None),
        (None, None, None, None),
    ]
    score = col("score")
    lifetime_value = Economics().lifetime_value(lit(100.0), score)
    expressions = (
        round_to_cents(score),
        round_to_cents(lifetime_value),
        risk_tier(score),
    )
    assert (
        evaluate_expressions(
            spark, [case[:1] for case in cases], "score double", *expressions
        )
        == cases
    )


def test_rejects_zero_probability_floor():
    with pytest.raises(ValueError, match="probability_floor"):
        Economics(probability_floor=0)


def test_derived_features_handle_edge_cases(spark):
    roles = ColumnRoles(numbers=(), flags=(), addons=("addon",))
    cases = [
        (0, " ", "DSL", "No", "No", 0.0, 0, 1, 0.0, 1, False, 1),
        (0, "50", "DSL", "No", "No", 50.0, 0, 1, 50.0, 1, False, 1),
        (6, "300", "Fiber optic", "Yes", "Yes", 300.0, 1, 1, 50.0, 1, True, 1),
        (7, "70", "No", "No internet service", "No", 70.0, 0, 0, 10.0, 0, False, 2),
        (13, "1d", "DSL", "yes", "yes", 0.0, 0, 0, 0.0, 1, False, 3),
        (25, " 8 ", "no", "No", "Yes ", 8.0, 0, 0, 0.32, 1, False, 4),
        (50, "5e3", None, None, None, 5000.0, 0, 0, 100.0, 1, False, 5),
        (None, "90", "DSL", "Yes", "Yes", 90.0, 1, 0, None, 1, True, 5),
    ]
    schema = "tenure int, total_charges string, internet_service string, addon string, churn string"
    derived = list(numeric_features(roles).values())[2:]
    inputs = [case[:5] for case in cases]
    assert (
        evaluate_expressions(
            spark, inputs, schema, *derived, has_churned(), cohort_number()
        )
        == cases
    )


def test_utc_day_ignores_session_time_zone(spark):
    timestamps = [
        datetime(2024, 7, 1, 23, 59, 59, 999999, UTC),
        datetime(1969, 12, 31, 1, tzinfo=UTC),
    ]
    rows = evaluate_expressions(
        spark, [(ts,) for ts in timestamps], "at timestamp", utc_day("at")
    )
    assert [day for _, day in rows] == [date(2024, 7, 1), date(1969, 12, 31)]
