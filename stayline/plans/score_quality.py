"""Queries that evaluate the external scorecard's churn predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stayline.analytics import auc, evaluation, history
from stayline.functions.risk import is_probability
from stayline.operators.reshape import latest_per_key
from stayline.plans.inputs import read_next_extract, read_scored_subscribers
from stayline.sources.schemas import SCORE_ORDER
from stayline.sources.tables import read_table


def _read_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.outcomes_of(read_scored_subscribers(spark, data_dir))


def roc_auc_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the score's exact ROC-AUC, overall and within each segment."""
    return auc.segment_auc(_read_outcomes(spark, data_dir))


def auc_bootstrap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the score's ROC-AUC with a 95% bootstrap confidence interval."""
    return auc.bootstrap_auc(_read_outcomes(spark, data_dir))


def approx_weekly_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the weekly ROC-AUC of live scores against subsequent churn."""
    events_df = read_table(spark, data_dir, "score_events")
    return auc.weekly_auc(events_df, read_next_extract(spark, data_dir))


def live_score_auc_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the ROC-AUC gain from rescoring: the latest live score versus the baseline score."""
    events_df = read_table(spark, data_dir, "score_events").where(
        is_probability(col("risk_score"))
    )
    live_scores_df = events_df.select(
        "customer_id", *SCORE_ORDER, col("risk_score").alias("live")
    )
    rescored_df = (
        read_table(spark, data_dir, "risk_scores")
        .join(
            latest_per_key(live_scores_df, ["customer_id"], SCORE_ORDER), "customer_id"
        )
        .join(read_next_extract(spark, data_dir), "customer_id")
    )
    outcomes_df = evaluation.outcomes_of(rescored_df).withColumnRenamed(
        "score", "standing"
    )
    return auc.paired_auc(outcomes_df, "customer_id", "standing", "live")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of predicted versus actual churn."""
    return evaluation.confusion_table(_read_outcomes(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 for both classes."""
    return evaluation.class_report(_read_outcomes(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the customers and revenue captured at each score threshold."""
    return evaluation.threshold_curve(_read_outcomes(spark, data_dir))


def gains_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative share of churners captured by score decile."""
    return evaluation.decile_gains(_read_outcomes(spark, data_dir))


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check score calibration, since lifetime value treats scores as probabilities."""
    return evaluation.calibration_bins(_read_outcomes(spark, data_dir))


def monotone_score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an isotonic mapping from scores to observed churn rates."""
    return evaluation.isotonic_calibration(_read_outcomes(spark, data_dir))


def score_before_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last score before each customer's cancellation notice and the lead time in days."""
    updates_df = read_table(spark, data_dir, "subscriber_updates")
    return history.compute_warning_lead_times(
        updates_df, read_table(spark, data_dir, "score_events")
    )
