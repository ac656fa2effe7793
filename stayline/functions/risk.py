"""Expressions derived from churn probability: prediction, risk tier and lifetime value."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import when

DECISION_THRESHOLD = 0.5

# Risk tiers in ascending order, and the inclusive upper probability bounds of the lower two.
LOW_RISK, MEDIUM_RISK, HIGH_RISK = TIERS = ("Low Risk", "Medium Risk", "High Risk")
LOW_RISK_LIMIT, MEDIUM_RISK_LIMIT = 0.3, 0.6


def is_probability(score: Column) -> Column:
    """Return true if the score is in [0, 1], which excludes error codes and percentages."""
    return score.between(0.0, 1.0)


def has_tier(score: Column) -> Column:
    """Return true if the score is in (0, 1], the range covered by the risk tiers."""
    return (score > 0.0) & (score <= 1.0)


def is_high_risk(score: Column) -> Column:
    """Return true if the score is in the High Risk tier."""
    return (score > MEDIUM_RISK_LIMIT) & (score <= 1.0)


def predicts_churn(score: Column) -> Column:
    """Return true if the score exceeds the decision threshold."""
    return score > DECISION_THRESHOLD


def risk_tier(score: Column) -> Column:
    """Return the score's tier name, or null if out of range. Upper bounds are inclusive."""
    return when(
        has_tier(score),
        when(score <= LOW_RISK_LIMIT, LOW_RISK)
        .when(score <= MEDIUM_RISK_LIMIT, MEDIUM_RISK)
        .otherwise(HIGH_RISK),
    )


@dataclass(frozen=True)
class Economics:
    """Business assumptions used to compute lifetime value.

    Attributes:
        gross_margin: The fraction of monthly charges that is profit.
        probability_floor: The minimum churn probability, which keeps expected lifetime finite.
        discount_rate: The monthly discount rate, used only by ``discounted_value``.
    """

    gross_margin: float = 0.60
    probability_floor: float = 0.02
    discount_rate: float = 0.01

    def __post_init__(self) -> None:
        if self.probability_floor <= 0:
            raise ValueError(
                "probability_floor must be above 0: lifetime value divides by it"
            )

    def attrition(self, score: Column) -> Column:
        """Clamp the score to the probability floor. Unlike ``greatest``, this preserves nulls."""
        return when(score < self.probability_floor, self.probability_floor).otherwise(
            score
        )

    def lifetime_value(self, monthly_charges: Column, score: Column) -> Column:
        """Return monthly profit times the expected lifetime in months (1 / churn probability)."""
        return monthly_charges * self.gross_margin / self.attrition(score)

    def discounted_value(self, monthly_charges: Column, score: Column) -> Column:
        """Return the present value of lifetime profit, with the first month undiscounted."""
        monthly_profit = monthly_charges * self.gross_margin
        return (
            monthly_profit
            * (1 + self.discount_rate)
            / (self.attrition(score) + self.discount_rate)
        )


DEFAULT_ECONOMICS = Economics()
