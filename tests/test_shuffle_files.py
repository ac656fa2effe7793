import os
import time

import pytest
from pyspark.sql.functions import count, xxhash64

from stayline.operators.joins import LookupTable
from stayline.sources.workspace import materialize, materialize_with_counts

MATERIALIZERS = {
    "materialize": materialize,
    "measured": lambda df: materialize_with_counts(df, count("*")),
    "lookup": lambda df: LookupTable(df, ["key"]),
}


def list_shuffle_files(spark):
    manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = [local_dir.getPath() for local_dir in manager.localDirs()]
    entries = (entry for local_dir in local_dirs for entry in os.walk(local_dir))
    return {
        f"{root}/{name}"
        for root, _, names in entries
        for name in names
        if "shuffle" in name
    }


def remaining_shuffle_bytes(spark, files_before, max_bytes):
    """Return the size of new shuffle files, polling until it is at most max_bytes or timing out."""
    for _ in range(50):
        total_bytes = sum(
            spark._jvm.java.io.File(path).length()
            for path in list_shuffle_files(spark) - files_before
        )
        if total_bytes <= max_bytes:
            break
        time.sleep(0.1)
    return total_bytes


@pytest.mark.parametrize("store", MATERIALIZERS)
def test_materialization_cleans_up_upstream_shuffle_files(spark, store):
    files_before = list_shuffle_files(spark)
    counts_df = spark.range(100_000).groupBy(xxhash64("id").alias("key")).count()
    MATERIALIZERS[store](counts_df)
    assert remaining_shuffle_bytes(spark, files_before, 10_000) <= 10_000
    assert counts_df.toArrow().num_rows == 100_000
