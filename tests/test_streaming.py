"""Check that streaming results match batch SQL despite out-of-order data, restarts and failures."""

import random
from datetime import UTC, datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from stayline.jobs.merging import CustomerTable
from stayline.session import session_settings
from stayline.sources import changelog, files
from stayline.sources.schemas import TABLE_SCHEMAS
from stayline.sources.tables import read_table, stream_parquet
from stayline.streaming.ingest import LineIngest
from stayline.streaming.scores import HighRiskAlerts, LiveTiers, ScoreOutcomes
from stayline.streaming.updates import DailyNotices, LiveFeatures, LiveSegments
from tests import awkward
from tests.support import (
    assert_same_rows,
    expected_rows,
    physical_plan,
    collect_rows,
    list_workspace_entries,
    create_table_df,
    read_table_rows,
)

UPDATES = "subscriber_updates"
SCORES = "score_events"

# Each entry is (reference query, job class, input feeds, static tables).
JOBS = [
    ("stream_export_ingest", LineIngest, ["export_lines"], []),
    ("stream_feature_upsert", LiveFeatures, [UPDATES], []),
    ("stream_churn_drivers", LiveSegments, [UPDATES], ["subscribers"]),
    ("stream_daily_churn", DailyNotices, [UPDATES], []),
    ("stream_high_risk_alerts", HighRiskAlerts, [SCORES], []),
    ("stream_revenue_at_risk", LiveTiers, [SCORES], ["subscribers", "risk_scores"]),
    ("stream_score_outcomes", ScoreOutcomes, [SCORES, UPDATES], []),
]


class FeedSimulator:
    """Simulate feeds that deliver rows one file at a time, out of order and with duplicates."""

    def __init__(self, spark, folder, data_dir, feeds):
        self.spark = spark
        self.folder = folder
        self.feeds = feeds
        rng = random.Random(5)
        self.waiting = []
        for feed in feeds:
            (folder / feed).mkdir(parents=True)
            records = read_table_rows(data_dir, feed)
            rng.shuffle(records)
            self.waiting += [
                (feed, records[i::4] + rng.sample(records, 20)) for i in range(4)
            ]
        rng.shuffle(self.waiting)

    def deliver(self, num_files):
        for _ in range(num_files):
            feed, records = self.waiting.pop()
            awkward.write_table(
                self.folder / feed / f"{len(self.waiting)}.parquet", feed, records
            )

    def stream(self):
        streams = [
            stream_parquet(
                self.spark, str(self.folder / feed), TABLE_SCHEMAS[feed], batch_bytes=1
            )
            for feed in self.feeds
        ]
        return streams[0] if len(streams) == 1 else ScoreOutcomes.combine(*streams)


def stop_after_next_publication(patch):
    write_text = files.write_text

    def write_then_fail(*args):
        write_text(*args)
        raise OSError("simulated stop")

    patch.setattr(files, "write_text", write_then_fail)


def stop_before_the_batch_is_acknowledged(patch):
    compact = changelog.ChangeLog.compact_if_due

    def compact_then_fail(log):
        compact(log)
        raise OSError("simulated stop")

    patch.setattr(changelog.ChangeLog, "compact_if_due", compact_then_fail)


def run_with_injected_failures(job_factory, simulator, monkeypatch):
    monkeypatch.setattr(changelog, "BATCHES_BEFORE_COMPACTION", 2)
    simulator.deliver(1)
    job_factory().drain(simulator.stream())
    for inject_failure in (
        stop_after_next_publication,
        stop_before_the_batch_is_acknowledged,
    ):
        simulator.deliver(1)
        with monkeypatch.context() as patch:
            inject_failure(patch)
            with pytest.raises(StreamingQueryException, match="simulated stop"):
                job_factory().drain(simulator.stream())
    simulator.deliver(len(simulator.waiting))
    return collect_rows(job_factory().drain(simulator.stream()))


@pytest.mark.parametrize(
    ("query", "job", "feeds", "tables"), JOBS, ids=[job[0] for job in JOBS]
)
def test_stream_matches_batch_with_late_data_duplicates_and_failures(
    spark, awkward_dir, tmp_path, monkeypatch, query, job, feeds, tables
):
    static_dfs = [read_table(spark, awkward_dir, name) for name in tables]
    simulator = FeedSimulator(spark, tmp_path / "inbox", awkward_dir, feeds)
    result = run_with_injected_failures(
        lambda: job(spark, str(tmp_path / "job"), *static_dfs), simulator, monkeypatch
    )
    assert_same_rows(result, expected_rows(awkward_dir, query))


@pytest.mark.parametrize(
    ("query", "job", "feed"),
    [
        ("stream_high_risk_alerts", HighRiskAlerts, SCORES),
        ("stream_daily_churn", DailyNotices, UPDATES),
    ],
)
def test_micro_batches_join_state_without_broadcast(
    spark, awkward_dir, tmp_path, no_broadcast, query, job, feed
):
    simulator = FeedSimulator(spark, tmp_path / "inbox", awkward_dir, [feed])
    simulator.deliver(len(simulator.waiting))
    result_df = job(spark, str(tmp_path / "job")).drain(simulator.stream())
    assert_same_rows(collect_rows(result_df), expected_rows(awkward_dir, query))


def test_alerts_match_batch_for_in_order_scores(spark, awkward_dir, tmp_path):
    """In-order batches continue from each customer's latest score without reprocessing history."""
    events_df = read_table(spark, awkward_dir, SCORES)
    job = HighRiskAlerts(spark, str(tmp_path))
    is_early = col("scored_at") < "2024-08-25"
    for batch_df in (
        events_df.where(is_early),
        events_df.limit(0),
        events_df.where(~is_early),
    ):
        job.apply(batch_df)
    assert_same_rows(
        collect_rows(job.read()), expected_rows(awkward_dir, "stream_high_risk_alerts")
    )


def test_report_matches_initial_snapshot_before_updates(spark, awkward_dir, tmp_path):
    job = LiveSegments(
        spark, str(tmp_path / "job"), read_table(spark, awkward_dir, "subscribers")
    )
    result_df = job.drain(
        FeedSimulator(spark, tmp_path / "inbox", awkward_dir, [UPDATES]).stream()
    )
    assert_same_rows(
        collect_rows(result_df), expected_rows(awkward_dir, "churn_drivers")
    )


def test_merge_avoids_shuffling_unchanged_customers_and_ignores_stale_updates(
    spark, tmp_path
):
    table = CustomerTable(spark, str(tmp_path), ["contract"])
    table.start_from(
        create_table_df(
            spark, "subscribers", customer_id=["A", "B"], contract=["a", "b"]
        )
    )
    table.merge(create_updates_df(spark, 1, day=[20], contract=["newer"]))
    table.merge(create_updates_df(spark, 2, day=[10], contract=["older"]))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan_lines = physical_plan(table.read()).split("\n\n")[0].splitlines()
    first_branch = "".join(line for line in plan_lines if line.startswith("   :"))
    assert "LeftAnti" in first_branch and " Exchange" not in first_branch
    assert sorted(table.read().collect()) == [("A", "newer", 1), ("B", "b", None)]


def create_updates_df(spark, update_id, day, customer_id=("A",), **attributes):
    changed_at = [datetime(2024, 7, day_of_month, tzinfo=UTC) for day_of_month in day]
    ids = range(update_id, update_id + len(day))
    return create_table_df(
        spark,
        UPDATES,
        update_id=ids,
        customer_id=customer_id,
        changed_at=changed_at,
        **attributes,
    )


def test_aggregates_keep_precision_after_retracting_extreme_charges(spark, tmp_path):
    charges = {"customer_id": ["A", "B", "C"], "monthly_charges": [1e27, -3e300, 20.25]}
    customers_df = create_table_df(spark, "subscribers", **charges)
    segments = LiveSegments(spark, str(tmp_path / "segments"), customers_df)
    initial_scores_df = create_table_df(
        spark, "risk_scores", customer_id=["A", "B", "C"], risk_score=[0.1] * 3
    )
    tiers = LiveTiers(spark, str(tmp_path / "tiers"), customers_df, initial_scores_df)
    for job in (segments, tiers):
        job.prepare()
    for i, (customer_id, total) in enumerate(
        [("unknown", -3e300), ("B", 1e27), ("A", 20.25)]
    ):
        segments.apply(
            create_updates_df(spark, i, [1], [customer_id], change_type=["delete"])
        )
        event = {
            "score_id": [i],
            "scored_at": [datetime(2024, 7, 1)],
            "risk_score": [0.9],
        }
        tiers.apply(create_table_df(spark, SCORES, customer_id=[customer_id], **event))
        assert segments.read().first().avg_monthly_charges == pytest.approx(
            total / (3 - i)
        )
        low_risk = tiers.read().where("risk_tier = 'Low Risk'").first()
        assert low_risk.monthly_revenue == pytest.approx(total)
        assert low_risk.avg_predicted_cltv == pytest.approx(6 * total / (3 - i))

    notices = DailyNotices(spark, str(tmp_path / "notices"))
    for i, charge in enumerate([-1e27, 20.25, 1e27]):
        notices.apply(
            create_updates_df(spark, i, [1], churn=["Yes"], monthly_charges=[charge])
        )
        assert notices.read().first().notice_revenue == pytest.approx(charge)


@pytest.mark.parametrize("kind", [LiveSegments, LiveTiers, HighRiskAlerts])
def test_small_batch_avoids_full_state_scan(spark, tmp_path, kind):
    def create_records_df(ids_df, day):
        return ids_df.selectExpr(
            "md5(string(id)) AS customer_id",
            *(f"id + 1000000 * {day} AS {name}" for name in ("update_id", "score_id")),
            *(
                f"timestamp_seconds({day} * 86400) AS {ts_col}"
                for ts_col in ("changed_at", "scored_at")
            ),
            *(
                f"'Yes' AS {name}"
                for name in ("contract", "payment_method", "internet_service")
            ),
            *("'No' AS churn", "'upsert' AS change_type", "20D AS monthly_charges"),
            "0.9D AS risk_score",
        )

    def get_bytes_read():
        fs_stats = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        return max(stats.getBytesRead() for stats in fs_stats)

    customers_df = create_records_df(spark.range(0, 600_000, 1, 2), 50)
    static_dfs = {
        LiveSegments: [customers_df],
        LiveTiers: [customers_df, customers_df],
        HighRiskAlerts: [],
    }[kind]
    job = kind(spark, str(tmp_path), *static_dfs)
    settings = {"spark.sql.shuffle.partitions": "2"}
    # Disable vectored reads, which bypass the Hadoop FileSystem counters.
    spark.conf.set("parquet.hadoop.vectored.io.enabled", "false")
    with session_settings(spark, settings):
        job.prepare()
        job.apply(customers_df)
        bytes_before = get_bytes_read()
        job.apply(
            create_records_df(spark.range(1), 20).union(
                create_records_df(spark.range(1, 3), 51)
            )
        )
        # Each page lookup fills a read buffer, so a few MB are read regardless of state size.
        assert (
            0
            < get_bytes_read() - bytes_before
            < files.size_of(spark, str(tmp_path)) / 6
        )
    spark.conf.unset("parquet.hadoop.vectored.io.enabled")


def test_micro_batches_do_not_leak_workspace_files(spark, awkward_dir, tmp_path):
    simulator = FeedSimulator(spark, tmp_path / "inbox", awkward_dir, [SCORES])
    entries_before = list_workspace_entries(spark)
    simulator.deliver(3)
    HighRiskAlerts(spark, str(tmp_path / "job")).start(
        simulator.stream()
    ).awaitTermination()
    assert list_workspace_entries(spark) <= entries_before
