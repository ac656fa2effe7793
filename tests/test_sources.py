import csv

import pytest
from pyspark.sql.functions import assert_true, col

from stayline.operators.balance import run_concurrently
from stayline.sources import changelog, workspace
from stayline.sources.changelog import ChangeLog
from stayline.sources.versions import (
    VersionedFolder,
    current_version_path,
    read_stored_table,
    replace_table,
)
from tests.support import list_workspace_entries

# Synthetic record for building deliberately malformed test input.
CSV_RECORD = (
    "1-A,Male,0,No,No,5,Yes,No,DSL,No,No,No,No,No,No,One year,No,Card,20.5,102.5,No"
)


def test_failed_write_preserves_previous_table_version(spark, tmp_path):
    path = str(tmp_path)
    replace_table(spark.range(3), path)
    failing_df = spark.range(9).where(assert_true(col("id") < 8, "stopped").isNull())
    with pytest.raises(Exception, match="stopped"):
        replace_table(failing_df, path)
    assert read_stored_table(spark, path).count() == 3
    replace_table(spark.range(5), path)
    assert read_stored_table(spark, path).count() == 5


def test_current_version_path_raises_for_unpublished_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nothing has been published"):
        current_version_path(spark, str(tmp_path))


def test_writer_discards_only_its_own_versions(spark, tmp_path):
    replace_table(spark.range(1), str(tmp_path))
    folder = VersionedFolder(spark, str(tmp_path))
    for _ in range(3):
        with folder.publish() as path:
            spark.range(1).write.parquet(path)
    folder.discard_own_before(4)
    assert [version.number for version in folder.versions()] == [1, 4]
    assert len(list(tmp_path.glob("0*"))) == 2


def test_change_log_handles_late_data_duplicates_and_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(changelog, "BATCHES_BEFORE_COMPACTION", 2)
    schema = "key int, at int, value string"
    log = ChangeLog(spark, str(tmp_path), schema, ["key"], ["at"])
    assert log.read().count() == 0
    batches = [
        [(1, 5, "new"), (2, 1, "a")],
        [(1, 2, "late")],
        [(2, 3, None)],
        [(3, 1, "c")],
    ] * 2
    for batch in batches:
        log.upsert(spark.createDataFrame(batch, schema))
        log.compact_if_due()
    assert sorted(log.read().collect()) == [(1, 5, "new"), (2, 3, None), (3, 1, "c")]
    assert log.entries().count() <= 4


def test_small_batches_do_not_trigger_compaction_of_large_snapshot(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(changelog, "BATCHES_BEFORE_COMPACTION", 1)
    log = ChangeLog(spark, str(tmp_path), "id bigint", ["id"])
    log.start_from(spark.range(50_000))
    for batch_size, expected_count in [(2, 50_002), (30_000, 50_000)]:
        log.upsert(spark.range(batch_size))
        log.compact_if_due()
        assert log.entries().count() == expected_count


def test_workspace_path_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in workspace.new_workspace_path(
        spark, "trial"
    )


def test_cleanup_removes_only_short_lived_dataframes_and_scratch_tables(spark):
    retained_df = workspace.materialize(spark.range(3))
    entries_before = list_workspace_entries(spark)
    with workspace.short_lived(spark), workspace.ScratchSpace(
        spark, "trial"
    ) as scratch:
        run_concurrently(
            spark, lambda: workspace.materialize(scratch.store(spark.range(5)))
        )
        assert len(list_workspace_entries(spark) - entries_before) == 2
    assert list_workspace_entries(spark) <= entries_before and retained_df.count() == 3


def test_local_temp_dir_is_rejected_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace._create_local_temp_dir("yarn")
