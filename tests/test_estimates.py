"""Check sketches, bootstrap intervals and fitted statistics against brute-force references."""

from collections import defaultdict
from datetime import timedelta
from operator import itemgetter

import numpy as np
import pytest
from stayline.plans import churn, customer_value, score_quality
from tests.support import (
    read_churn_labels,
    pairwise_auc,
    collect_rows,
    run_duckdb_sql,
    read_table_rows,
)

SEGMENT_COLUMNS = {
    "Contract Type": "contract",
    "Payment Method": "payment_method",
    "Internet Service": "internet_service",
}


def outcomes(data_dir):
    rows = run_duckdb_sql(
        data_dir,
        "SELECT risk_score, if(churn = 'Yes', 1, 0) AS label FROM subscribers "
        "JOIN risk_scores USING (customer_id) WHERE risk_score BETWEEN 0 AND 1",
    )
    return np.array([row["label"] for row in rows]), np.array(
        [row["risk_score"] for row in rows]
    )


def read_valid_score_events(data_dir):
    events = read_table_rows(data_dir, "score_events")
    return [
        row
        for row in events
        if row["risk_score"] is not None and 0 <= row["risk_score"] <= 1
    ]


def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir):
    groups = defaultdict(list)
    for row in read_table_rows(data_dir, "subscribers"):
        for segment_type, column in SEGMENT_COLUMNS.items():
            if row["monthly_charges"] is not None:
                groups[segment_type, row[column], row["churn"] == "Yes"].append(
                    row["monthly_charges"]
                )
    result = collect_rows(churn.approx_charge_quantiles(spark, data_dir))
    assert len(result) == 5 * len(groups)
    for row in result:
        charges = sorted(
            groups[row["segment_type"], row["segment_value"], row["churn"]]
        )
        low, high = (np.array([-0.5, 0.5]) + row["quantile_pct"]) / 100 * len(charges)
        assert row["customer_count"] == len(charges)
        assert row["charge"] in charges[max(int(low) - 1, 0) : int(np.ceil(high))]


def test_rolling_customer_counts_are_within_five_percent(spark, data_dir):
    events = read_valid_score_events(data_dir)
    result = collect_rows(customer_value.approx_flagged_customers(spark, data_dir))
    days = {event["scored_at"].date() for event in events}
    assert sorted(row["score_day"] for row in result) == sorted(days)
    for row in result:
        start, end = row["score_day"] - timedelta(days=29), row["score_day"]
        window = [
            event for event in events if start <= event["scored_at"].date() <= end
        ]
        scored = {event["customer_id"] for event in window}
        flagged = {
            event["customer_id"] for event in window if event["risk_score"] > 0.6
        }
        assert row["scored_customers"] == pytest.approx(len(scored), rel=0.05)
        assert row["flagged_customers"] == pytest.approx(len(flagged), rel=0.05)


def test_weekly_auc_is_within_tolerance(spark, data_dir):
    churn_labels = read_churn_labels(data_dir, "next_extract")
    scores_by_week = defaultdict(dict)
    for event in sorted(
        read_valid_score_events(data_dir), key=itemgetter("scored_at", "score_id")
    ):
        day, customer_id = event["scored_at"].date(), event["customer_id"]
        if customer_id in churn_labels:
            scores_by_week[day - timedelta(days=day.weekday())][customer_id] = event[
                "risk_score"
            ]
    result = collect_rows(score_quality.approx_weekly_auc(spark, data_dir))
    assert len(result) == len(scores_by_week)
    for row in result:
        scores = scores_by_week[row["week_start"]]
        labels = [churn_labels[customer_id] for customer_id in scores]
        assert (row["churner_count"], row["stayer_count"]) == (
            sum(labels),
            labels.count(False),
        )
        assert row["roc_auc"] == pytest.approx(
            pairwise_auc(labels, [*scores.values()]), abs=0.005
        )


def test_bootstrap_interval_matches_delong_standard_error(spark, data_dir):
    labels, scores = outcomes(data_dir)
    wins = (np.sign(scores[labels == 1, None] - scores[None, labels == 0]) + 1) / 2
    std_error = np.sqrt(
        sum(wins.mean(axis).var(ddof=1) / wins.shape[1 - axis] for axis in (0, 1))
    )
    [row] = collect_rows(score_quality.auc_bootstrap_interval(spark, data_dir))
    assert row["customer_count"] == len(labels)
    assert row["roc_auc"] == pytest.approx(wins.mean(), abs=1e-12)
    assert row["auc_low"] == pytest.approx(
        wins.mean() - 1.96 * std_error, abs=std_error
    )
    assert row["auc_high"] == pytest.approx(
        wins.mean() + 1.96 * std_error, abs=std_error
    )
    assert collect_rows(score_quality.auc_bootstrap_interval(spark, data_dir)) == [row]


def test_isotonic_fit_matches_max_min_formula(spark, data_dir):
    labels, scores = outcomes(data_dir)
    unique_scores, score_indices = np.unique(scores, return_inverse=True)
    counts = np.bincount(score_indices)
    churner_counts = np.bincount(score_indices, labels)
    expected = np.zeros(len(unique_scores))
    for start in range(len(unique_scores)):
        means = churner_counts[start:].cumsum() / counts[start:].cumsum()
        expected[start:] = np.maximum(
            expected[start:], np.minimum.accumulate(means[::-1])[::-1]
        )
    fit = (
        score_quality.monotone_score_calibration(spark, data_dir)
        .orderBy("risk_score")
        .toPandas()
    )
    expected_table = np.column_stack([unique_scores, counts, churner_counts, expected])
    np.testing.assert_allclose(fit, expected_table, atol=1e-12)


def test_bootstrap_interval_is_null_for_empty_tables(spark, empty_dir):
    interval_df = score_quality.auc_bootstrap_interval(spark, empty_dir)
    assert interval_df.collect() == [(0, None, None, None)]
