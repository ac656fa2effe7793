"""Input readers and output setup shared by the queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayline.analytics.value import attach_scores
from stayline.jobs.outputs import Outputs
from stayline.modeling.encoding import Encoding
from stayline.modeling.training import fit_final_model
from stayline.sources.tables import read_table
from stayline.sources.workspace import new_workspace_path


def read_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the customer table."""
    return read_table(spark, data_dir, "subscribers")


def read_next_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the next extract and deduplicate by customer, since the source repeats some rows."""
    return read_table(spark, data_dir, "next_extract").dropDuplicates(["customer_id"])


def read_scored_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the customer table joined with the external scorecard's ``risk_score``."""
    return attach_scores(
        read_subscribers(spark, data_dir), read_table(spark, data_dir, "risk_scores")
    )


def read_subscriber_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the customer table as training examples with ``id``, ``label`` and ``point`` columns."""
    customers_df = read_subscribers(spark, data_dir)
    return Encoding.fit(customers_df).examples(customers_df)


def create_outputs(spark: SparkSession) -> Outputs:
    """Create empty output locations in the shared workspace."""
    return Outputs(new_workspace_path(spark, "outputs"))


def create_outputs_with_model(spark: SparkSession, data_dir: str) -> Outputs:
    """Create output locations and save the final model there, trained on the customer table."""
    outputs = create_outputs(spark)
    fit_final_model(read_subscribers(spark, data_dir)).save(spark, outputs.model)
    return outputs
