"""Queries that run the streaming jobs until all input in a data directory is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayline.plans.inputs import create_outputs_with_model, read_subscribers
from stayline.sources.tables import read_table, stream_table
from stayline.sources.workspace import new_workspace_path
from stayline.streaming.ingest import LineIngest
from stayline.streaming.scores import HighRiskAlerts, LiveTiers, ScoreOutcomes
from stayline.streaming.updates import (
    DailyNotices,
    LiveFeatures,
    LiveScores,
    LiveSegments,
)


def stream_export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the stream of export lines into a table with one row per customer."""
    job = LineIngest(spark, new_workspace_path(spark, "ingest"))
    return job.drain(stream_table(spark, data_dir, "export_lines"))


def stream_feature_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each customer's engineered features from the change feed."""
    job = LiveFeatures(spark, new_workspace_path(spark, "features"))
    return job.drain(stream_table(spark, data_dir, "subscriber_updates"))


def stream_churn_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the churn-by-segment report from the change feed."""
    job = LiveSegments(
        spark, new_workspace_path(spark, "segments"), read_subscribers(spark, data_dir)
    )
    return job.drain(stream_table(spark, data_dir, "subscriber_updates"))


def stream_daily_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily cancellation notices and their revenue by contract, handling late updates."""
    job = DailyNotices(spark, new_workspace_path(spark, "notices"))
    return job.drain(stream_table(spark, data_dir, "subscriber_updates"))


def stream_score_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each incoming customer update with the saved model and compute its lifetime value."""
    job = LiveScores(
        spark,
        new_workspace_path(spark, "scores"),
        create_outputs_with_model(spark, data_dir).model,
    )
    return job.drain(stream_table(spark, data_dir, "subscriber_updates"))


def stream_high_risk_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert each time a customer enters the High Risk tier."""
    job = HighRiskAlerts(spark, new_workspace_path(spark, "alerts"))
    return job.drain(stream_table(spark, data_dir, "score_events"))


def stream_revenue_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update customer count, revenue and lifetime value per risk tier as scores arrive."""
    baseline_scores_df = read_table(spark, data_dir, "risk_scores")
    job = LiveTiers(
        spark,
        new_workspace_path(spark, "tiers"),
        read_subscribers(spark, data_dir),
        baseline_scores_df,
    )
    return job.drain(stream_table(spark, data_dir, "score_events"))


def stream_score_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count live scores followed by a cancellation notice within 30 days, by day and tier."""
    streams = (
        stream_table(spark, data_dir, name)
        for name in ("score_events", "subscriber_updates")
    )
    return ScoreOutcomes(spark, new_workspace_path(spark, "outcomes")).drain(
        ScoreOutcomes.combine(*streams)
    )
