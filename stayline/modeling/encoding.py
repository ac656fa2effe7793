"""Encode customer records as numeric model features."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, concat_ws, count, lit, when

from stayline.functions.arrays import names_where
from stayline.functions.customers import has_churned, numeric_features
from stayline.operators.ordered import with_rank
from stayline.operators.reshape import columns_by_name, unpivot_columns
from stayline.roles import TELECOM_ROLES, ColumnRoles
from stayline.sources import files

# Spark ignores files with a leading underscore, so this can sit next to a table's Parquet files.
_FILE_NAME = "_encoding.json"


def _count_by_level(customers: DataFrame, roles: ColumnRoles) -> DataFrame:
    return (
        unpivot_columns(
            customers, [], columns_by_name(roles.encoded), "column_name", "level_value"
        )
        .where(col("level_value").isNotNull())
        .groupBy("column_name", "level_value")
        .agg(count("*").alias("customer_count"))
    )


def build_level_report(
    customers: DataFrame, roles: ColumnRoles = TELECOM_ROLES
) -> DataFrame:
    """List each categorical level with its count and indicator name (null for baseline level 0)."""
    levels = with_rank(
        _count_by_level(customers, roles), ["column_name"], ["level_value"]
    )
    indicator = when(col("rank") > 1, concat_ws("_", "column_name", "level_value"))
    return levels.select(
        "column_name",
        "level_value",
        (col("rank") - 1).cast("int").alias("level_no"),
        indicator.alias("indicator_name"),
        "customer_count",
    )


@dataclass(frozen=True)
class Indicator:
    """A 0/1 feature indicating whether a column equals a given level."""

    column: str
    level: str

    @property
    def name(self) -> str:
        """The feature's name, such as ``contract_One year``."""
        return f"{self.column}_{self.level}"

    def value(self) -> Column:
        """Return the indicator as a 0/1 column expression."""
        return col(self.column).cast("string").eqNullSafe(self.level).cast("int")


@dataclass(frozen=True)
class Encoding:
    """A fitted one-hot encoding, with each categorical column's levels in code point order.

    The first level of a column is its baseline and has no indicator. Nulls and unseen values also
    encode as all zeros, so later extracts are encoded exactly like the training data.
    """

    roles: ColumnRoles
    levels: Mapping[str, list[str]]

    @classmethod
    def fit(cls, customers: DataFrame, roles: ColumnRoles = TELECOM_ROLES) -> Encoding:
        """Learn the levels in one scan. Raise rather than truncate if there are too many."""
        level_rows = _count_by_level(customers, roles).take(roles.max_levels + 1)
        if len(level_rows) > roles.max_levels:
            top_column = Counter(row.column_name for row in level_rows).most_common(1)[
                0
            ][0]
            raise ValueError(
                f"more levels than max_levels to encode; is {top_column} free text?"
            )
        levels = {
            column: sorted(
                row.level_value for row in level_rows if row.column_name == column
            )
            for column in roles.encoded
        }
        return cls(roles, levels)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the roles and levels as JSON in ``folder``."""
        files.write_text(
            spark, f"{folder}/{_FILE_NAME}", json.dumps(asdict(self), indent=2)
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Encoding:
        """Load the encoding saved in ``folder``."""
        payload = json.loads(files.read_text(spark, f"{folder}/{_FILE_NAME}"))
        return cls(ColumnRoles.from_dict(payload["roles"]), payload["levels"])

    @property
    def indicators(self) -> list[Indicator]:
        """The indicators for all non-baseline levels, grouped by source column."""
        return [
            Indicator(column, level)
            for column in self.roles.encoded
            for level in self.levels[column][1:]
        ]

    def features(self) -> dict[str, Column]:
        """Return all feature expressions, keyed by name."""
        indicators = {
            indicator.name: indicator.value() for indicator in self.indicators
        }
        return numeric_features(self.roles) | indicators

    @property
    def feature_names(self) -> list[str]:
        """The feature names in code point order, matching their order in the feature array."""
        return sorted(
            [*numeric_features(self.roles), *(ind.name for ind in self.indicators)]
        )

    def point(self) -> Column:
        """Return the feature array used as model input."""
        features = self.features()
        return to_feature_array(features[name] for name in sorted(features))

    def examples(self, customers: DataFrame) -> DataFrame:
        """Convert customer records to labelled examples with ``id``, ``label`` and ``point``."""
        return customers.select(
            col(self.roles.row_key).alias("id"),
            has_churned(self.roles).cast("int").alias("label"),
            self.point().alias("point"),
        )

    def indicator_values(self) -> Column:
        """Return the indicator values as one array, in the order of ``indicators``."""
        return array(*(indicator.value() for indicator in self.indicators)).cast(
            "array<int>"
        )

    def unseen_columns(self) -> Column:
        """Return the names of the columns whose non-null value was not seen during fitting."""
        unseen = {}
        for column in self.roles.encoded:
            value = col(column).cast("string")
            unseen[column] = value.isNotNull() & ~value.isin(self.levels[column])
        return names_where(unseen)


def to_feature_array(features: Iterable[Column]) -> Column:
    """Assemble features into an array of doubles, replacing nulls with 0."""
    return array(*(coalesce(feature.cast("double"), lit(0.0)) for feature in features))
