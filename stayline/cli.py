"""Command-line interface. Subcommands and options are generated from the ``Commands`` methods."""

from __future__ import annotations

import inspect
import json
import logging
from argparse import ArgumentParser
from collections.abc import Mapping, Sequence
from datetime import date
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from stayline.analytics.quality import audit_export
from stayline.analytics.value import summarize_tiers
from stayline.functions.risk import Economics
from stayline.jobs import (
    features,
    full_run,
    loading,
    reporting,
    training,
    upkeep,
    valuation,
)
from stayline.jobs.backfill import write_snapshots
from stayline.jobs.merging import merge_feed
from stayline.jobs.outputs import Outputs
from stayline.jobs.refresh import refresh_dashboard
from stayline.modeling.settings import ModelSettings
from stayline.modeling.uplift import estimate_offer_uplift
from stayline.plans.catalog import all_queries
from stayline.roles import ColumnRoles
from stayline.session import build_session
from stayline.sources.export import read_export, stream_export
from stayline.sources.schemas import SCORE_EVENTS_SCHEMA, UPDATES_SCHEMA
from stayline.sources.tables import stream_parquet
from stayline.sources.versions import (
    current_version_path,
    read_stored_table,
    replace_table,
)
from stayline.streaming.base import MicroBatchJob
from stayline.streaming.ingest import FileIngest
from stayline.streaming.scores import HighRiskAlerts, LiveTiers, ScoreOutcomes
from stayline.streaming.updates import (
    DailyNotices,
    LiveFeatures,
    LiveScores,
    LiveSegments,
)

_MAX_DISPLAY_ROWS = 40
_OPTION_HELP = {
    "export": "folder of raw CSV files with headers",
    "output": "folder for the stored results",
    "customers": "Parquet customer table",
    "extract": "Parquet table of a later customer extract",
    "updates": "folder of the change feed's Parquet files",
    "scores": "folder of the score feed's Parquet files",
    "standing": "Parquet table with one risk_score per customer",
    "trained": "output folder that holds the saved model",
    "every": "keep running, with this pause between batches, such as '5 minutes'",
    "name": "one of the names that 'queries' lists",
    "data": "folder that holds the tables as <name>.parquet",
    "path": "a stored output, such as OUTPUT/engineered_features",
    "contacts": "Parquet table of assignments to an offer or a control group",
    "dates": "days separated by commas, such as 2024-07-01,2024-08-01",
}


class Commands:
    """CLI subcommands, bound to a session and a config of ``roles``, ``model`` and ``economics``."""

    def __init__(self, spark: SparkSession, config: Mapping[str, Any]) -> None:
        if unknown_sections := set(config) - {"roles", "model", "economics"}:
            raise ValueError(
                f"unknown config sections: {', '.join(sorted(unknown_sections))}"
            )
        self._spark = spark
        self._roles = ColumnRoles.from_dict(config.get("roles", {}))
        self._model = ModelSettings(**config.get("model", {}))
        self._economics = Economics(**config.get("economics", {}))

    def run(self, export: str, output: str) -> DataFrame:
        """Run steps 1 to 4, or resume an interrupted run."""
        settings = self._model, self._economics, self._roles
        return full_run.run_all_steps(self._lines(export), Outputs(output), *settings)

    def audit(self, export: str) -> DataFrame:
        """Count each export file's lines by outcome, without storing anything."""
        return audit_export(self._lines(export), self._roles).orderBy("file_name")

    def load(self, export: str, output: str) -> None:
        """Overwrite the stored customer table with an export, and quarantine invalid lines."""
        loading.load_export(self._lines(export), Outputs(output), self._roles)

    def segments(self, export: str, output: str) -> DataFrame:
        """Step 1: load an export and write the segment, funnel and cohort reports."""
        return reporting.analyse_export(
            self._lines(export), Outputs(output), self._roles
        )

    def reports(self, output: str, customers: str | None = None) -> DataFrame:
        """Write the reports of step 1 from a customer table, by default the loaded one."""
        customers_df, roles = self._customers(customers, output)
        return reporting.write_reports(customers_df, Outputs(output).dashboard, roles)

    def features(self, output: str, customers: str | None = None) -> DataFrame:
        """Step 2: store and preview the features of a table, by default the loaded customers."""
        customers_df, roles = self._customers(customers, output)
        return features.store_features(customers_df, Outputs(output), roles).preview()

    def train(self, output: str) -> None:
        """Step 3: cross-validate, fit and save the model, and print its metrics."""
        print(
            json.dumps(
                training.train_model(self._spark, Outputs(output), self._model),
                indent=2,
            )
        )

    def value(self, output: str, customers: str | None = None) -> DataFrame:
        """Step 4: score the customers of step 2, compute CLTV and write the dashboard export."""
        customers_df, roles = self._customers(customers, output)
        cltv_df = valuation.export_customer_values(
            customers_df, Outputs(output), self._economics
        )
        return summarize_tiers(cltv_df, roles).orderBy("tier_no")

    def overview(self, output: str) -> DataFrame:
        """Show the dashboard KPIs from the export of step 4."""
        return valuation.dashboard_overview(
            self._spark, Outputs(output).dashboard, self._roles
        )

    def dashboard(self, extract: str, standing: str, output: str) -> DataFrame:
        """Refresh the dashboard's four files from an extract and precomputed scores."""
        input_dfs = self._extract(extract), self._table(standing)
        refresh_dashboard(
            *input_dfs, Outputs(output).dashboard, self._economics, self._roles
        )
        return self.overview(output)

    def backfill(
        self, customers: str, updates: str, dates: str, output: str
    ) -> DataFrame:
        """Backfill point-in-time feature snapshots, labelled with cancellation notices."""
        snapshot_dates = [date.fromisoformat(day) for day in dates.split(",")]
        input_dfs = self._table(customers), self._table(updates)
        return write_snapshots(*input_dfs, snapshot_dates, Outputs(output).snapshots)

    def uplift(
        self, customers: str, contacts: str, extract: str, output: str
    ) -> DataFrame:
        """Estimate and store how much an offer would reduce each active customer's churn."""
        input_dfs = (
            self._table(customers),
            self._table(contacts),
            self._extract(extract),
        )
        return replace_table(
            estimate_offer_uplift(*input_dfs, roles=self._roles), Outputs(output).uplift
        )

    def score(self, extract: str, output: str) -> DataFrame:
        """Score a later extract with the saved model."""
        return upkeep.score_extract(self._extract(extract), Outputs(output))

    def tune(self, output: str, customers: str | None = None) -> DataFrame:
        """Search for the best depth and leaf size, and save that model."""
        customers_df, roles = self._customers(customers, output)
        return upkeep.tune_model(
            customers_df, Outputs(output), settings=self._model, roles=roles
        )

    def refresh(
        self, extract: str, output: str, customers: str | None = None
    ) -> DataFrame:
        """Retrain on a later extract, and replace the saved model if the new one is better."""
        previous_df, _ = self._customers(customers, output)
        return upkeep.refresh_model(
            previous_df, self._extract(extract), Outputs(output)
        )

    def merge(self, customers: str, updates: str, output: str) -> DataFrame:
        """Merge the change feed into a stored customer table."""
        return merge_feed(self._table(customers), self._table(updates), output)

    def stream_ingest(
        self, export: str, output: str, every: str | None = None
    ) -> DataFrame:
        """Load CSV files as they arrive, keeping one row per customer."""
        job = FileIngest(self._spark, output, self._roles)
        return _run_stream(job, stream_export(self._spark, export), every)

    def stream_features(
        self, updates: str, output: str, every: str | None = None
    ) -> DataFrame:
        """Incrementally update each customer's engineered features."""
        return _run_stream(
            LiveFeatures(self._spark, output), self._updates(updates), every
        )

    def stream_segments(
        self, customers: str, updates: str, output: str, every: str | None = None
    ) -> DataFrame:
        """Incrementally update the churn-by-segment report."""
        job = LiveSegments(self._spark, output, self._table(customers))
        return _run_stream(job, self._updates(updates), every)

    def stream_notices(
        self, updates: str, output: str, every: str | None = None
    ) -> DataFrame:
        """Maintain daily counts of cancellation notices."""
        return _run_stream(
            DailyNotices(self._spark, output), self._updates(updates), every
        )

    def stream_scores(
        self, trained: str, updates: str, output: str, every: str | None = None
    ) -> DataFrame:
        """Score each changed record with the saved model and compute its lifetime value."""
        job = LiveScores(self._spark, output, Outputs(trained).model, self._economics)
        return _run_stream(job, self._updates(updates), every)

    def stream_alerts(
        self, scores: str, output: str, every: str | None = None
    ) -> DataFrame:
        """Store an alert whenever a customer enters the High Risk tier."""
        return _run_stream(
            HighRiskAlerts(self._spark, output), self._scores(scores), every
        )

    def stream_tiers(
        self,
        customers: str,
        standing: str,
        scores: str,
        output: str,
        every: str | None = None,
    ) -> DataFrame:
        """Incrementally update customer count, revenue and lifetime value per risk tier."""
        input_dfs = self._table(customers), self._table(standing)
        job = LiveTiers(self._spark, output, *input_dfs, self._economics)
        return _run_stream(job, self._scores(scores), every)

    def stream_outcomes(
        self, scores: str, updates: str, output: str, every: str | None = None
    ) -> DataFrame:
        """Monitor live scores against the cancellation notices that follow them."""
        stream_df = ScoreOutcomes.combine(self._scores(scores), self._updates(updates))
        return _run_stream(ScoreOutcomes(self._spark, output), stream_df, every)

    def queries(self) -> None:
        """List the predefined queries."""
        for name, query in all_queries().items():
            print(f"{name:30}{inspect.getdoc(query)}")

    def query(self, name: str, data: str, output: str | None = None) -> DataFrame:
        """Run a predefined query, and store its full result if an output is given."""
        if name not in all_queries():
            raise SystemExit(f"there is no query named {name}; 'queries' lists them")
        result = all_queries()[name](self._spark, data)
        return replace_table(result, output) if output else result

    def current(self, path: str) -> None:
        """Print the path of a stored output's current version."""
        print(current_version_path(self._spark, path))

    def _lines(self, path: str) -> DataFrame:
        return read_export(self._spark, path)

    def _table(self, path: str) -> DataFrame:
        return read_stored_table(self._spark, path)

    def _customers(
        self, path: str | None, output: str
    ) -> tuple[DataFrame, ColumnRoles]:
        if path is None:
            return self._table(Outputs(output).customers), loading.loaded_roles(
                self._roles
            )
        return self._table(path), self._roles

    def _extract(self, path: str) -> DataFrame:
        return self._table(path).dropDuplicates([self._roles.customer_id])

    def _updates(self, path: str) -> DataFrame:
        return stream_parquet(self._spark, path, UPDATES_SCHEMA)

    def _scores(self, path: str) -> DataFrame:
        return stream_parquet(self._spark, path, SCORE_EVENTS_SCHEMA)


def _run_stream(
    job: MicroBatchJob, stream_df: DataFrame, trigger_interval: str | None
) -> DataFrame:
    job.start(stream_df, trigger_interval).awaitTermination()
    return job.read()


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="stayline", description="Churn and lifetime-value jobs on Spark."
    )
    parser.add_argument(
        "--config", type=Path, help="JSON file of roles, model and economics"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, method in vars(Commands).items():
        if name.startswith("_"):
            continue
        summary = inspect.getdoc(method)
        subparser = subparsers.add_parser(
            name.replace("_", "-"), help=summary, description=summary
        )
        subparser.set_defaults(method=method)
        for param in list(inspect.signature(method).parameters.values())[1:]:
            is_required = param.default is param.empty
            subparser.add_argument(
                f"--{param.name}", required=is_required, help=_OPTION_HELP[param.name]
            )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command and show the first rows of its result."""
    options = vars(_build_parser().parse_args(argv))
    method = options.pop("method")
    config_file = options.pop("config")
    config = json.loads(config_file.read_text(encoding="utf-8")) if config_file else {}
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("stayline").setLevel(logging.INFO)
    result = method(Commands(spark or build_session(), config), **options)
    if result is not None:
        result.show(_MAX_DISPLAY_ROWS, truncate=40)
