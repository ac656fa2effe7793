"""Estimate each feature's effect on the odds of churn, controlling for the other features."""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from stayline.modeling.encoding import Encoding
from stayline.roles import TELECOM_ROLES, ColumnRoles
from stayline.sources.tables import create_small_df
from stayline.sources.workspace import materialize

INTERCEPT = "(intercept)"
_SCHEMA = "feature_name string, odds_ratio double"


def compute_odds_ratios(
    customers: DataFrame, ridge: float = 0.005, roles: ColumnRoles = TELECOM_ROLES
) -> DataFrame:
    """Compute odds ratios per standard deviation from a logistic regression on all customers.

    The fit minimises the mean log loss plus ``ridge`` times the sum of the squared coefficients of
    the standardised features. The penalty keeps the optimum unique even when indicators are
    perfectly collinear. A constant feature has a ratio of 1. The result is empty unless both
    classes are present.
    """
    spark = customers.sparkSession
    encoding = Encoding.fit(customers, roles)
    train_df = materialize(
        encoding.examples(customers).select(
            "label", array_to_vector("point").alias("features")
        )
    )
    count, churn_count = train_df.agg(F.count("*"), count_if(col("label") == 1)).first()
    if churn_count in (0, count):
        return create_small_df(spark, [], _SCHEMA)

    # MLlib halves its penalty and scales by the sample rather than population standard deviation.
    ddof_factor = (count - 1) / count
    model = LogisticRegression(
        regParam=2 * ridge * ddof_factor, maxIter=500, tol=1e-9
    ).fit(train_df)
    stats = train_df.agg(
        Summarizer.metrics("mean", "variance").summary(col("features"))
    ).first()[0]
    coefs = model.coefficients.toArray()
    scaled_coefs = coefs * np.sqrt(stats.variance.toArray() * ddof_factor)
    log_odds_at_mean = model.intercept + coefs @ stats.mean.toArray()
    ratios = np.exp([*scaled_coefs, log_odds_at_mean]).tolist()
    return create_small_df(
        spark, zip([*encoding.feature_names, INTERCEPT], ratios), _SCHEMA
    )
