"""Segment customers by clustering on tenure, monthly charges and add-ons, not fixed buckets."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_if,
    lit,
    sqrt,
    stddev_pop,
    struct,
)

from stayline.functions.customers import addon_count, has_churned
from stayline.operators.balance import map_concurrently
from stayline.roles import TELECOM_ROLES, ColumnRoles
from stayline.sources.workspace import materialize


def cluster_customers(
    customers: DataFrame,
    n_clusters: int = 5,
    n_init: int = 6,
    seed: int = 42,
    roles: ColumnRoles = TELECOM_ROLES,
) -> DataFrame:
    """Return each customer's k-means cluster, distance to its centroid and cluster churn rate.

    Customers missing tenure or monthly charges are excluded, and churn is not used as a feature.
    Many customers share a feature vector, so k-means runs on the distinct points, weighted by
    customer count. Of the ``n_init`` runs, the one with the lowest training cost is kept.
    """
    feature_cols = [roles.tenure, roles.monthly, "num_addon_services"]
    valid_df = customers.dropna(subset=feature_cols[:2]).withColumn(
        feature_cols[2], addon_count(roles)
    )
    scaled_df = valid_df.withColumn("point", _standardise(valid_df, feature_cols))
    points = materialize(
        scaled_df.groupBy("point")
        .agg(
            count("*").alias("customers"), count_if(has_churned(roles)).alias("churned")
        )
        .sortWithinPartitions("point")
    )
    model = (
        None if points.isEmpty() else _fit_best_kmeans(points, n_clusters, n_init, seed)
    )

    weight = col("customers")
    means = [
        F.sum(col("point")[i] * weight) / F.sum(weight)
        for i in range(len(feature_cols))
    ]
    summary = (
        _assign_clusters(points, model)
        .groupBy("cluster_no")
        .agg(
            array(*means).alias("mean"),
            (F.sum("churned") / F.sum(weight)).alias("cluster_churn_rate"),
        )
    )
    squared_distance = sum(
        (col("point")[i] - col("mean")[i]) ** 2 for i in range(len(feature_cols))
    )
    return (
        _assign_clusters(scaled_df, model)
        .join(broadcast(summary), "cluster_no")
        .select(
            roles.customer_id,
            "num_addon_services",
            "cluster_no",
            sqrt(squared_distance).alias("distance"),
            "cluster_churn_rate",
        )
    )


def _standardise(df: DataFrame, feature_cols: list[str]) -> Column:
    moments = df.agg(
        *(struct(avg(name), stddev_pop(name)) for name in feature_cols)
    ).first()
    return array(
        *(
            (col(name) - mean) / stddev if stddev else lit(0.0)
            for name, (mean, stddev) in zip(feature_cols, moments)
        )
    )


def _fit_best_kmeans(
    points: DataFrame, n_clusters: int, n_init: int, seed: int
) -> KMeansModel:
    vectors = points.withColumn("features", array_to_vector("point"))

    def fit(seed_offset: int) -> KMeansModel:
        return KMeans(
            k=n_clusters,
            weightCol="customers",
            predictionCol="cluster_no",
            initSteps=3,
            maxIter=300,
            tol=1e-3,
            seed=seed + seed_offset,
        ).fit(vectors)

    models = map_concurrently(points.sparkSession, fit, range(n_init), n_init)
    return min(
        models,
        key=lambda model: (-len(model.clusterCenters()), model.summary.trainingCost),
    )


def _assign_clusters(df: DataFrame, model: KMeansModel | None) -> DataFrame:
    if model is None:
        return df.withColumn("cluster_no", lit(0))
    return model.transform(df.withColumn("features", array_to_vector("point")))
