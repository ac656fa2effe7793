"""Training and evaluation settings for the churn model."""

from __future__ import annotations

from dataclasses import dataclass, field

REBALANCING_METHODS = ("none", "class_weight", "smote")


@dataclass(frozen=True)
class ModelSettings:
    """Settings for one training run.

    Attributes:
        trees: Number of trees in the random forest.
        max_depth: Maximum tree depth.
        min_leaf_rows: Minimum number of rows per leaf.
        max_bins: Maximum number of bins used to find splits on a numeric feature.
        groves: Number of sub-forests to train. Each bins and caches the training rows separately.
            They train concurrently as cluster capacity allows, and sequentially otherwise.
        rebalancing: How to handle class imbalance; one of ``REBALANCING_METHODS``.
        neighbors: Number of nearest neighbours SMOTE samples from.
        neighbor_slack: Approximation tolerance, or 0 for exact search; see ``operators.neighbors``.
        folds: Number of cross-validation folds.
        test_share: Fraction of customers held out from the final model.
        seed: Random seed for the data splits, the synthetic rows and the trees.
        fits_at_once: Maximum number of models trained concurrently. Each materializes its own
            training rows, so lower this if storage is limited. It does not affect results.
    """

    trees: int = 300
    max_depth: int = 10
    min_leaf_rows: int = 5
    max_bins: int = 32
    groves: int = 4
    rebalancing: str = "smote"
    neighbors: int = 5
    neighbor_slack: float = 0.0
    folds: int = 5
    test_share: float = 0.2
    seed: int = 42
    fits_at_once: int = field(default=3, repr=False, compare=False)

    def __post_init__(self) -> None:
        if self.rebalancing not in REBALANCING_METHODS:
            raise ValueError(
                f"rebalancing must be one of {', '.join(REBALANCING_METHODS)}"
            )
        if min(self.trees, self.groves, self.neighbors, self.fits_at_once) < 1:
            raise ValueError(
                "trees, groves, neighbors and fits_at_once must be at least 1"
            )


DEFAULT_MODEL_SETTINGS = ModelSettings()
