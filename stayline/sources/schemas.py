"""Schema definitions for the provider's source tables."""

from __future__ import annotations

# Customer attributes and their data types, in export column order.
ATTRIBUTE_TYPES = {
    "gender": "string",
    "senior_citizen": "int",
    "partner": "string",
    "dependents": "string",
    "tenure": "int",
    "phone_service": "string",
    "multiple_lines": "string",
    "internet_service": "string",
    "online_security": "string",
    "online_backup": "string",
    "device_protection": "string",
    "tech_support": "string",
    "streaming_tv": "string",
    "streaming_movies": "string",
    "contract": "string",
    "paperless_billing": "string",
    "payment_method": "string",
    "monthly_charges": "double",
    "total_charges": "string",
    "churn": "string",
}
ATTRIBUTES = tuple(ATTRIBUTE_TYPES)
CUSTOMER_COLUMNS = ("customer_id", *ATTRIBUTES)

_ATTRIBUTES_DDL = ", ".join(
    f"{name} {dtype}" for name, dtype in ATTRIBUTE_TYPES.items()
)

CUSTOMERS_SCHEMA = f"customer_id string, {_ATTRIBUTES_DDL}"
EXPORT_LINES_SCHEMA = (
    "line_id bigint, file_name string, line_no bigint, line_text string"
)
UPDATES_SCHEMA = (
    "update_id bigint, customer_id string, changed_at timestamp, received_at timestamp, "
    f"change_type string, {_ATTRIBUTES_DDL}"
)
RISK_SCORES_SCHEMA = "customer_id string, risk_score double"
SCORE_EVENTS_SCHEMA = (
    "score_id bigint, customer_id string, scored_at timestamp, received_at timestamp, "
    "risk_score double"
)
SIGNUPS_SCHEMA = (
    "customer_id string, signed_up_on date, cancelled_on date, sales_channel string, "
    "acquisition_cost double"
)
RETENTION_CONTACTS_SCHEMA = (
    "contact_id bigint, campaign string, customer_id string, arm string, assigned_at timestamp, "
    "offer_cost double, agent_note string"
)

# Sort keys for selecting the latest record: event time, then the ingestion ID as a tiebreaker.
UPDATE_ORDER = ("changed_at", "update_id")
SCORE_ORDER = ("scored_at", "score_id")

TABLE_SCHEMAS = {
    "subscribers": CUSTOMERS_SCHEMA,
    "next_extract": CUSTOMERS_SCHEMA,
    "export_lines": EXPORT_LINES_SCHEMA,
    "subscriber_updates": UPDATES_SCHEMA,
    "risk_scores": RISK_SCORES_SCHEMA,
    "score_events": SCORE_EVENTS_SCHEMA,
    "signups": SIGNUPS_SCHEMA,
    "retention_contacts": RETENTION_CONTACTS_SCHEMA,
}
