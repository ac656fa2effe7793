from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lag,
    lead,
    lit,
    row_number,
    spark_partition_id,
    when,
)

from stayline.operators import joins
from stayline.operators.joins import LookupTable, salted_join
from stayline.operators.ordered import (
    with_rank,
    with_running_totals,
    with_random_rank,
    with_lead,
    with_lag,
)
from stayline.operators.splits import with_stratified_folds, with_stratified_holdout
from stayline.session import session_settings
from tests.support import assert_same_rows, physical_plan, collect_rows


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame with one hot key on half the rows, some null keys and many tied values."""
    key = when(col("id") % 2 == 0, -1).when(col("id") % 7 > 0, col("id") % 97)
    value = when(col("id") % 11 > 0, col("id") % 5)
    return spark.range(4000).select("id", key.alias("key"), value.alias("value"))


@pytest.mark.parametrize("group", [[], ["key"]])
def test_ordered_operators_match_native_window_functions(skewed, group):
    order_cols = ["value", "id"]
    group_window = Window.partitionBy(*group)
    ordered_window = group_window.orderBy(*order_cols)
    expected_df = skewed.select(
        "id",
        row_number().over(ordered_window).alias("rank"),
        count("*").over(group_window).alias("group_size"),
        F.sum("id").over(ordered_window).alias("sum"),
        F.sum("id").over(group_window).alias("sum_total"),
        lag("value").over(ordered_window).alias("before"),
        lead("value").over(ordered_window).alias("after"),
    )
    totals_df = with_running_totals(
        with_rank(skewed, group, order_cols), group, order_cols, {"sum": col("id")}
    )
    lagged_df = with_lag(totals_df, group, order_cols, "value", "before")
    actual_df = with_lead(lagged_df, group, order_cols, "value", "after").select(
        *expected_df.columns
    )
    assert_same_rows(collect_rows(actual_df), collect_rows(expected_df))


def test_rank_distributes_hot_key_evenly_across_partitions(skewed):
    ranked_df = with_rank(skewed, ["key"], ["id"]).select("rank", spark_partition_id())
    partition_sizes = Counter(partition_id for _, partition_id in ranked_df.collect())
    assert max(partition_sizes.values()) < 1.5 * partition_sizes.total() / 8


def test_random_rank_is_a_permutation_uncorrelated_with_keys(skewed):
    ranked_pdf = with_random_rank(skewed, "id", 42, "trial").toPandas()
    assert sorted(ranked_pdf["rank"]) == list(range(1, 4001))
    assert abs(ranked_pdf["rank"].corr(ranked_pdf["id"])) < 0.05


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_df = spark.range(-1, 50).select(
        col("id").alias("key"), (col("id") * 2).alias("more")
    )
    joined_df = salted_join(skewed, lookup_df, ["key"], how)
    assert_same_rows(
        collect_rows(joined_df), collect_rows(skewed.join(lookup_df, "key", how))
    )


def test_salted_join_distributes_hot_key_across_partitions(spark, skewed):
    lookup_df = spark.range(-1, 97).select(col("id").alias("key")).hint("merge")
    joined_df = salted_join(skewed, lookup_df, ["key"], "inner").select(
        "key", spark_partition_id()
    )
    partition_sizes = Counter(
        partition_id for key, partition_id in joined_df.collect() if key == -1
    )
    assert max(partition_sizes.values()) < 0.5 * partition_sizes.total()


@pytest.mark.parametrize(("limit", "is_broadcast"), [(10_000, True), (1_000, False)])
def test_lookup_is_broadcast_only_within_size_limit(
    spark, skewed, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
    lookup_df = spark.range(-1, 50).select(
        col("id").alias("key"), lit("x" * 20).alias("more")
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = LookupTable(lookup_df, ["key"]).join_to(skewed)
        assert ("Broadcast" in physical_plan(joined_df)) == is_broadcast
        assert_same_rows(
            collect_rows(joined_df), collect_rows(skewed.join(lookup_df, "key"))
        )


def test_salted_join_rejects_full_outer_join(skewed):
    with pytest.raises(ValueError, match="full join"):
        salted_join(skewed, skewed, ["key"], "full")


@pytest.mark.parametrize("size", [0, 1, 15, 35])
def test_holdout_size_is_not_inflated_by_floating_point_error(spark, size):
    df = spark.range(size).withColumn("label", (col("id") % 3 == 0).cast("int"))
    assert with_stratified_holdout(df, "id", "label", 0.2, 1).where(
        "is_test"
    ).count() == -(-size // 5)


def test_class_smaller_than_fold_count_is_spread_across_folds(spark):
    df = spark.range(13).withColumn("label", (col("id") < 3).cast("int"))
    fold_sizes_df = (
        with_stratified_folds(df, "id", "label", 5, 1)
        .groupBy("label", "fold_no")
        .count()
    )
    assert (
        sorted(fold_sizes_df.select("label", "count").collect())
        == [(0, 2)] * 5 + [(1, 1)] * 3
    )


def test_splits_depend_on_seed_not_partitioning(spark):
    df = spark.range(1000).withColumn("label", (col("id") % 4 == 0).cast("int"))

    def assign_splits(source_df, seed):
        split_df = with_stratified_holdout(
            with_stratified_folds(source_df, "id", "label", 5, seed),
            "id",
            "label",
            0.2,
            seed,
        )
        return {row.id: (row.fold_no, row.is_test) for row in split_df.collect()}

    baseline = assign_splits(df, 42)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert assign_splits(df.orderBy(desc("id")).repartition(3), 42) == baseline
    assert (
        sum(
            assignment == baseline[key]
            for key, assignment in assign_splits(df, 43).items()
        )
        < 250
    )
    assert {fold for fold, is_test in baseline.values() if is_test} == {0, 1, 2, 3, 4}
