"""Compare the model against alternatives, evaluating all candidates on the same holdout split."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from itertools import product

from pyspark.ml.classification import GBTClassifier
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, lit, map_from_arrays

from stayline.analytics.auc import roc_auc
from stayline.analytics.evaluation import confusion_cells
from stayline.modeling.forest import Forest, with_score
from stayline.modeling.settings import (
    REBALANCING_METHODS,
    DEFAULT_MODEL_SETTINGS,
    ModelSettings,
)
from stayline.modeling.training import hold_out, score_unseen
from stayline.modeling.training_set import TrainingSet
from stayline.operators.balance import map_concurrently, repartition_if_needed
from stayline.operators.reshape import union_all
from stayline.sources.workspace import materialize, short_lived

# Use shallow trees and a moderate learning rate: each level of each tree is a pass over the data.
_GBT_PARAMS = {"maxIter": 30, "maxDepth": 3, "stepSize": 0.2}


def _compute_metrics(predictions: DataFrame, group_col: str) -> DataFrame:
    confusion_counts = predictions.groupBy(group_col).agg(
        count("*").alias("test_count"), *confusion_cells()
    )
    return confusion_counts.join(
        broadcast(roc_auc(predictions, [group_col])), group_col
    ).select(group_col, "test_count", "roc_auc", "tn", "fp", "fn", "tp")


def compare_rebalancing(
    examples: DataFrame, settings: ModelSettings = DEFAULT_MODEL_SETTINGS
) -> DataFrame:
    """Evaluate the same random forest with oversampling, class weights and no rebalancing."""
    train, test = hold_out(examples, settings)

    def run_trial(strategy: str) -> tuple[int, DataFrame]:
        with short_lived(examples.sparkSession):
            training_set = TrainingSet.build(
                train, replace(settings, rebalancing=strategy)
            )
            forest = Forest.grow(training_set, settings)
        return training_set.size, score_unseen(forest, test).withColumn(
            "strategy", lit(strategy)
        )

    trials = map_concurrently(
        examples.sparkSession, run_trial, REBALANCING_METHODS, settings.fits_at_once
    )
    sizes, predictions = zip(*trials)
    size_by_strategy = map_from_arrays(lit(list(REBALANCING_METHODS)), lit(list(sizes)))
    fitted_rows = size_by_strategy[col("strategy")].cast("bigint").alias("fitted_rows")
    metrics = _compute_metrics(union_all(predictions), "strategy")
    return metrics.select("strategy", fitted_rows, *metrics.columns[1:])


def compare_with_boosting(
    examples: DataFrame, settings: ModelSettings = DEFAULT_MODEL_SETTINGS
) -> DataFrame:
    """Compare the random forest with gradient-boosted trees trained on the same rebalanced rows.

    If ROC-AUC is tied, the random forest is marked as best.
    """
    train, test = hold_out(examples, settings)
    training_set = TrainingSet.build(train, settings)

    def run_forest() -> DataFrame:
        return score_unseen(Forest.grow(training_set, settings), test)

    def run_boosting() -> DataFrame:
        booster = GBTClassifier(
            **_GBT_PARAMS,
            minInstancesPerNode=settings.min_leaf_rows,
            maxBins=settings.max_bins,
            seed=settings.seed,
            weightCol="weight",
        )
        model = training_set.fit(booster).setPredictionCol("").setRawPredictionCol("")
        return materialize(with_score(repartition_if_needed(test), [model], [1]))

    candidates = {"random_forest": run_forest, "gradient_boosting": run_boosting}

    def run_trial(name: str) -> DataFrame:
        return candidates[name]().withColumn("model_name", lit(name))

    predictions = map_concurrently(
        examples.sparkSession, run_trial, candidates, settings.fits_at_once
    )
    metrics = materialize(_compute_metrics(union_all(predictions), "model_name"))
    scores = {row.model_name: row.roc_auc or 0.0 for row in metrics.collect()}
    return metrics.select(
        "model_name",
        lit(train.count()).cast("bigint").alias("train_count"),
        *metrics.columns[1:],
        (col("model_name") == max(candidates, key=scores.get)).alias("is_best"),
    )


def validate_candidates(
    train: DataFrame,
    settings: ModelSettings,
    depths: Sequence[int],
    leaf_sizes: Sequence[int],
) -> dict[ModelSettings, float | None]:
    """Grid-search depth and leaf size, returning each ROC-AUC on one stratified validation split.

    All candidates share one rebalanced copy of the remaining training rows.
    """
    train_split, validation_split = hold_out(
        train, replace(settings, seed=settings.seed + 1)
    )
    training_set = TrainingSet.build(train_split, settings)
    candidates = [
        replace(settings, max_depth=depth, min_leaf_rows=leaf_size)
        for depth, leaf_size in product(depths, leaf_sizes)
    ]

    def run_trial(candidate: ModelSettings) -> float | None:
        return (
            roc_auc(
                score_unseen(Forest.grow(training_set, candidate), validation_split)
            )
            .first()
            .roc_auc
        )

    scores = map_concurrently(
        train.sparkSession, run_trial, candidates, settings.fits_at_once
    )
    return dict(zip(candidates, scores))
