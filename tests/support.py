"""Helpers for comparing results."""

from __future__ import annotations

import io
import math
from collections.abc import Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from itertools import repeat
from pathlib import Path
from typing import Any

import duckdb
import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stayline.plans.catalog import Query, all_queries, render_sql
from stayline.sources.files import list_names
from stayline.sources.schemas import TABLE_SCHEMAS
from stayline.sources.tables import create_small_df
from stayline.sources.workspace import get_workspace_dir

Record = dict[str, Any]

# A mean on a half-cent boundary can round either way, depending on summation order.
_ROUNDED_MEAN_COLUMNS = {"avg_monthly_charges", "avg_charge", "avg_predicted_cltv"}


def collect_rows(df: DataFrame) -> list[Record]:
    return df.toArrow().to_pylist()


@contextmanager
def running(
    spark: SparkSession,
    data_dir: str,
    names: Iterable[str],
    queries: dict[str, Query] | None = None,
) -> Iterator[dict[str, Future[list[Record]]]]:
    """Yield a future per query. Queries run concurrently as they are mostly idle on small tables."""

    def run_query(name: str) -> list[Record]:
        return collect_rows((queries or all_queries())[name](spark, data_dir))

    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_query, name) for name in dict.fromkeys(names)}
        pool.shutdown(cancel_futures=True)


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def list_workspace_entries(spark: SparkSession) -> set[str]:
    return set(list_names(spark, get_workspace_dir(spark)))


def create_table_df(spark: SparkSession, name: str, **columns: Sequence) -> DataFrame:
    """Create a DataFrame with the named table's schema, filling unspecified columns with nulls."""
    column_names = StructType.fromDDL(TABLE_SCHEMAS[name]).names
    records = zip(*(columns.get(column, repeat(None)) for column in column_names))
    return create_small_df(spark, records, TABLE_SCHEMAS[name])


def read_table_rows(data_dir: str, name: str) -> list[Record]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def read_churn_labels(data_dir: str, name: str) -> dict[str, bool]:
    return {
        row["customer_id"]: row["churn"] == "Yes"
        for row in read_table_rows(data_dir, name)
    }


def write_export_files(output_dir: Path, lines: Sequence[Record]) -> str:
    """Reconstruct the source CSV files from export line records."""
    output_dir.mkdir(exist_ok=True)
    for name in {line["file_name"] for line in lines}:
        text_by_line_no = {
            line["line_no"]: line["line_text"]
            for line in lines
            if line["file_name"] == name
        }
        (output_dir / name).write_bytes(
            "".join(
                text_by_line_no[line_no] + "\r\n" for line_no in sorted(text_by_line_no)
            ).encode()
        )
    return str(output_dir)


def run_duckdb_sql(data_dir: str, statement: str) -> list[Record]:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        result = connection.sql(statement)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def expected_rows(data_dir: str, query_name: str) -> list[Record]:
    return run_duckdb_sql(data_dir, render_sql(query_name))


def assert_same_rows(actual: Sequence[Record], expected: Sequence[Record]) -> None:
    """Assert that columns and rows match, ignoring row order and float rounding differences."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_order), sorted(expected, key=_order)
    ):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)} instead of {list(expected_row)}"
        for name in actual_row:
            assert _values_match(
                name, actual_row[name], expected_row[name]
            ), f"{name} differs: {actual_row} != {expected_row}"


def _order(row: Record) -> tuple[list[str], list[float]]:
    values = [
        value.timestamp() if hasattr(value, "tzinfo") else value
        for value in row.values()
    ]
    non_float_keys = [repr(value) for value in values if not isinstance(value, float)]
    return non_float_keys, [value for value in values if isinstance(value, float)]


def _values_match(name: str, actual: Any, expected: Any) -> bool:
    if not (isinstance(actual, float) and isinstance(expected, float)):
        return actual == expected
    is_rounded = name in _ROUNDED_MEAN_COLUMNS and expected == round(expected, 2)
    return math.isclose(
        actual, expected, rel_tol=1e-9, abs_tol=0.01001 if is_rounded else 1e-9
    )


def pairwise_auc(labels: Sequence[int], scores: Sequence[float]) -> float | None:
    """Compute ROC-AUC by comparing every positive example with every negative example."""
    is_positive = np.array(labels, bool)
    score_array = np.array(scores)
    differences = score_array[is_positive, None] - score_array[None, ~is_positive]
    return float((np.sign(differences).mean() + 1) / 2) if differences.size else None
