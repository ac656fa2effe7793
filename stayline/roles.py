"""Configuration that maps customer table columns to their roles in the analysis."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from stayline.sources.schemas import CUSTOMER_COLUMNS


@dataclass(frozen=True)
class ColumnRoles:
    """Column mapping for a customer table, with defaults for a telecom provider.

    Attributes:
        customer_id: The customer identifier.
        row_id: A unique row identifier. Required only if a customer can have multiple rows.
        label: The churn label.
        positive: The exact label value that marks a churned customer.
        tenure: Customer tenure in months.
        monthly: The current monthly charges.
        total: Total charges to date, as a number or a raw exported string.
        contract: The contract type.
        internet: The internet service type, or ``No`` for none.
        numbers: Additional integer attributes passed to the model unchanged.
        flags: Yes/No attributes.
        categories: Categorical attributes to one-hot encode.
        addons: Optional services; counted when ``Yes``, and one-hot encoded.
        segments: The (title, column) dimensions by which churn is reported.
        exported: The fields of a raw CSV export, in order. Fields without a role load as strings.
        max_levels: The maximum total number of levels across encoded attributes. Exceeding it is
            an error, as it usually means a free-text column was configured as categorical.
    """

    customer_id: str = "customer_id"
    row_id: str | None = None
    label: str = "churn"
    positive: str | int | bool = "Yes"
    tenure: str = "tenure"
    monthly: str = "monthly_charges"
    total: str = "total_charges"
    contract: str = "contract"
    internet: str = "internet_service"
    numbers: tuple[str, ...] = ("senior_citizen",)
    flags: tuple[str, ...] = (
        "partner",
        "dependents",
        "phone_service",
        "paperless_billing",
    )
    categories: tuple[str, ...] = (
        "gender",
        "multiple_lines",
        "internet_service",
        "contract",
        "payment_method",
    )
    addons: tuple[str, ...] = (
        "online_security",
        "online_backup",
        "device_protection",
        "tech_support",
        "streaming_tv",
        "streaming_movies",
    )
    segments: tuple[tuple[str, str], ...] = (
        ("Contract Type", "contract"),
        ("Payment Method", "payment_method"),
        ("Internet Service", "internet_service"),
    )
    exported: tuple[str, ...] = CUSTOMER_COLUMNS
    max_levels: int = 10_000

    @classmethod
    def from_dict(cls, config: Mapping[str, Any]) -> ColumnRoles:
        """Build roles from parsed JSON, using defaults for omitted roles."""
        return cls(**{role: _lists_to_tuples(value) for role, value in config.items()})

    @property
    def row_key(self) -> str:
        """The column that uniquely identifies a row."""
        return self.row_id or self.customer_id

    @property
    def encoded(self) -> tuple[str, ...]:
        """The attributes that are one-hot encoded."""
        return (*self.categories, *self.addons)

    @property
    def discrete(self) -> tuple[str, ...]:
        """The integer, Yes/No and categorical attributes."""
        return (*self.numbers, *self.flags, *self.encoded)

    @property
    def predictors(self) -> tuple[str, ...]:
        """All attributes used to derive the model's features."""
        return (*self.discrete, self.tenure, self.monthly, self.total)


def _lists_to_tuples(value: Any) -> Any:
    return tuple(map(_lists_to_tuples, value)) if isinstance(value, list) else value


TELECOM_ROLES = ColumnRoles()
