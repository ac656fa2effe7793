"""Test that auxiliary CLI commands run their jobs; ``test_jobs`` covers the four main steps."""

import json

import pytest

from stayline.cli import main
from tests.support import read_table_rows, write_export_files

TABLE_BY_OPTION = {
    "customers": "subscribers",
    "extract": "next_extract",
    "updates": "subscriber_updates",
    "scores": "score_events",
    "standing": "risk_scores",
    "contacts": "retention_contacts",
}


@pytest.fixture
def run(spark, awkward_dir, tmp_path, capsys):
    """Return a CLI runner that uses the given tables and a small forest, and captures stdout."""
    config_path = tmp_path / "config.json"
    config_path.write_text(
        json.dumps({"model": {"trees": 2, "rebalancing": "class_weight"}})
    )

    def run_command(command, /, *table_options, **options):
        options |= {
            option: f"{awkward_dir}/{TABLE_BY_OPTION[option]}.parquet"
            for option in table_options
        }
        cli_args = [f"--{option}={value}" for option, value in options.items()]
        main(["--config", str(config_path), command, *cli_args], spark)
        return capsys.readouterr().out

    return run_command


@pytest.mark.parametrize(
    ("command", "tables", "column"),
    [
        ("merge", ["customers", "updates"], "last_update_id"),
        ("dashboard", ["extract", "standing"], "revenue_at_risk"),
        ("uplift", ["customers", "contacts", "extract"], "probability_offer"),
        ("stream-features", ["updates"], "num_addon_services"),
        ("stream-segments", ["customers", "updates"], "churn_rate_pct"),
        ("stream-notices", ["updates"], "notice_revenue"),
        ("stream-alerts", ["scores"], "previous_score"),
        ("stream-tiers", ["customers", "standing", "scores"], "avg_predicted_cltv"),
        ("stream-outcomes", ["scores", "updates"], "followed_rate"),
    ],
)
def test_feed_commands_print_saved_results(run, tmp_path, command, tables, column):
    stdout = run(command, *tables, output=tmp_path / "job")
    header, *rows = (line for line in stdout.splitlines() if line.startswith("|"))
    assert column in header and rows


def test_backfill_accepts_dates_option(run, tmp_path):
    stdout = run(
        "backfill",
        "customers",
        "updates",
        dates="2024-07-15,2024-07-15",
        output=tmp_path,
    )
    assert "2024-07-15" in stdout


def test_export_commands_read_csv_files(run, awkward_dir, tmp_path):
    export_dir = write_export_files(
        tmp_path / "export", read_table_rows(awkward_dir, "export_lines")
    )
    assert "west.csv" in run("audit", export=export_dir)
    assert "south.csv" in run(
        "stream-ingest", export=export_dir, output=tmp_path / "job"
    )


def test_scoring_commands_use_tuned_model(run, tmp_path):
    model_dir = tmp_path / "trained"
    assert "is_best" in run("tune", "customers", output=model_dir)
    assert "Risk" in run("score", "extract", output=model_dir)
    assert "retrained" in run("refresh", "customers", "extract", output=model_dir)
    assert "Risk" in run(
        "stream-scores", "updates", trained=model_dir, output=tmp_path / "job"
    )


def test_rejects_unknown_query(run, awkward_dir):
    with pytest.raises(SystemExit, match="no query named nothing"):
        run("query", name="nothing", data=awkward_dir)
