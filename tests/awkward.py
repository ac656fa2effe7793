"""Small tables covering edge cases: nulls, ties, boundary values, duplicates and one hot key.

All rows, including the deliberately malformed export lines, are synthetic test data.
"""

from __future__ import annotations

import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stayline.roles import TELECOM_ROLES
from stayline.sources.schemas import ATTRIBUTES, CUSTOMER_COLUMNS, TABLE_SCHEMAS
from tests.support import Record

SCHEMAS = TABLE_SCHEMAS | {
    "customer": "c_custkey bigint, c_mktsegment string",
    "orders": "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, "
    "o_orderdate timestamp_ntz, o_orderpriority string",
}

HOT_CUSTOMER_ID = "c7"
_CUSTOMER_IDS = [f"c{i}" for i in range(300)] + [
    "",
    " c1",
    "C1",
    "é",
    "～",
    "\U0001f600",
    'a,"b"\nc',
]
_YES_NO_VALUES = ["Yes", "Yes", "No", "No", "No internet service", "yes", "Yes ", None]
_ATTRIBUTE_VALUES = dict.fromkeys(ATTRIBUTES, _YES_NO_VALUES) | {
    "gender": ["Female", "Male", "male", "MALE", "", None],
    "senior_citizen": [0, 0, 1, 7, None],
    "tenure": [-1, 0, 1, 6, 7, 12, 13, 24, 25, 48, 49, 72, None],
    "internet_service": ["DSL", "Fiber optic", "Fiber Optic", "No", "no", None],
    "contract": [
        "Month-to-month",
        "Month-to-month",
        "One year",
        "One year ",
        "Two year",
        None,
    ],
    "payment_method": [
        "Card",
        "a.b `c`",
        'x, "y"',
        "～",
        "\U0001f600",
        "it's \\",
        "",
        None,
    ],
    "monthly_charges": [
        -3.0,
        -0.0,
        0.0,
        0.545,
        9.995,
        20.0,
        20.0,
        20.0,
        70.35,
        100.0,
        1e7,
        None,
    ],
    "total_charges": [
        *["300.5", " 8 ", "1e3", "-4.", "+.5", "1200", "0"],
        *[
            " ",
            "",
            "1d",
            "1,204.50",
            "NaN",
            "inf",
            "1e999",
            "\t5",
            "5\n",
            "٣",
            "0x10",
            None,
        ],
    ],
    "churn": ["Yes", "Yes", "No", "No", "No", "yes", None],
}
_SCORES = [
    0.0,
    0.001,
    0.02,
    0.07,
    0.29,
    0.3,
    0.3004,
    0.5,
    0.545,
    0.6,
    0.6004,
    0.7,
    1.0,
    -1.0,
    55.0,
]
_START_TIME = datetime(2024, 6, 30, tzinfo=UTC)


def generate_tables(seed: int = 0) -> dict[str, list[Record]]:
    rng = random.Random(seed)
    subscribers = _generate_subscribers(rng)
    return {
        "subscribers": subscribers,
        "next_extract": _with_duplicates(rng, _generate_next_extract(rng, subscribers)),
        "export_lines": _generate_export_lines(rng),
        "subscriber_updates": _with_duplicates(
            rng, [_random_update(rng, i) for i in range(900)]
        ),
        "risk_scores": [
            {"customer_id": customer_id, "risk_score": _score(rng)}
            for customer_id in _CUSTOMER_IDS[20:]
        ],
        "score_events": _with_duplicates(
            rng, [_random_score_event(rng, i) for i in range(900)]
        ),
        "signups": [
            _random_signup(rng, customer_id) for customer_id in _CUSTOMER_IDS[:-30]
        ],
        "retention_contacts": _with_duplicates(
            rng, [_random_contact(rng, i) for i in range(300)]
        ),
        "customer": [
            {"c_custkey": i, "c_mktsegment": rng.choice(["A", "a", None])}
            for i in range(40)
        ],
        "orders": [_order(rng, i) for i in range(120)],
    }


def write_tables(output_dir: Path, tables: dict[str, list[Record]]) -> str:
    for table_name, records in tables.items():
        write_table(output_dir / f"{table_name}.parquet", table_name, records)
    return str(output_dir)


def write_table(path: Path, table_name: str, records: list[Record]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def _random_attributes(rng: random.Random) -> Record:
    return {name: rng.choice(values) for name, values in _ATTRIBUTE_VALUES.items()}


def _generate_subscribers(rng: random.Random) -> list[Record]:
    """Generate subscribers, about 20% of whom are churners with identical attributes."""
    churner_attributes = _random_attributes(rng) | {
        "churn": "Yes",
        "tenure": 1,
        "monthly_charges": 20.0,
    }
    subscriber_ids = [
        customer_id for i, customer_id in enumerate(_CUSTOMER_IDS) if i % 10 != 9
    ]
    return [
        {
            "customer_id": customer_id,
            **(churner_attributes if rng.random() < 0.2 else _random_attributes(rng)),
        }
        for customer_id in subscriber_ids
    ]


def _generate_next_extract(
    rng: random.Random, subscribers: list[Record]
) -> list[Record]:
    def random_changes() -> Record:
        return {
            name: rng.choice(_ATTRIBUTE_VALUES[name])
            for name in rng.sample(ATTRIBUTES, 2)
        }

    updated_records = [
        record | random_changes() for record in subscribers if rng.random() < 0.8
    ]
    return updated_records + [
        {"customer_id": customer_id, **_random_attributes(rng)}
        for customer_id in _CUSTOMER_IDS[9::10]
    ]


def _with_duplicates(rng: random.Random, records: list[Record]) -> list[Record]:
    all_records = records + rng.choices(records, k=len(records) // 8)
    return rng.sample(all_records, len(all_records))


def _random_customer_id(rng: random.Random) -> str:
    return HOT_CUSTOMER_ID if rng.random() < 1 / 3 else rng.choice(_CUSTOMER_IDS[200:])


def _random_timestamp(rng: random.Random) -> datetime:
    """Pick a midnight on a ten-day grid, with up to one microsecond of jitter to cover boundaries and ties."""
    return _START_TIME + timedelta(
        days=1 + 10 * rng.randrange(12), microseconds=rng.randint(-1, 1)
    )


def _score(rng: random.Random) -> float | None:
    return rng.choice([*_SCORES, None]) if rng.random() < 0.7 else rng.random()


def _random_update(rng: random.Random, update_id: int) -> Record:
    return {
        "update_id": update_id,
        "customer_id": _random_customer_id(rng),
        "changed_at": _random_timestamp(rng),
        "received_at": _random_timestamp(rng),
        "change_type": rng.choice(["upsert", "upsert", "upsert", "delete", "Delete"]),
        **_random_attributes(rng),
    }


def _random_score_event(rng: random.Random, score_id: int) -> Record:
    return {
        "score_id": score_id,
        "customer_id": _random_customer_id(rng),
        "scored_at": _random_timestamp(rng),
        "received_at": _random_timestamp(rng),
        "risk_score": _score(rng),
    }


def _random_signup(rng: random.Random, customer_id: str) -> Record:
    dates = [
        date(1970, 1, 1),
        date(2023, 12, 31),
        date(2024, 1, 1),
        date(2024, 2, 29),
        None,
    ]
    dates += [date(2024, 6, 1), date(2024, 6, 30), date(2024, 7, 1)]
    return {
        "customer_id": customer_id,
        "signed_up_on": rng.choice(dates),
        "cancelled_on": rng.choice(dates),
        "sales_channel": rng.choice(["web", "Web", None]),
        "acquisition_cost": rng.choice([0.0, 80.0, 125.5, None]),
    }


def _random_contact(rng: random.Random, contact_id: int) -> Record:
    campaign = rng.choice(["spring", "Spring", "offers only"])
    arms = ["offer", "Offer", None] + ([] if campaign == "offers only" else ["control"])
    return {
        "contact_id": contact_id,
        "campaign": campaign,
        "customer_id": _random_customer_id(rng),
        "arm": rng.choice(arms),
        "assigned_at": _random_timestamp(rng),
        "offer_cost": rng.choice([0.0, 12.5, None]),
    }


def _order(rng: random.Random, order_key: int) -> Record:
    order_dates = [
        datetime(2000, 9, 14, 23, 59),
        datetime(2000, 9, 15),
        datetime(1999, 1, 1),
        None,
        None,
    ]
    return {
        "o_orderkey": order_key,
        "o_custkey": rng.choice([*range(45), None]),
        "o_orderstatus": rng.choice(["F", "O", None]),
        "o_totalprice": rng.choice([10.0, 33.31, float("nan"), float("inf"), None]),
        "o_orderdate": rng.choice(order_dates),
        "o_orderpriority": rng.choice(["1", "2"]),
    }


def _generate_export_lines(rng: random.Random) -> list[Record]:
    lines = []
    for file_name, num_lines in [
        ("north.csv", 300),
        ("south.csv", 200),
        ("west.csv", 0),
    ]:
        texts = [
            "﻿" + ",".join(CUSTOMER_COLUMNS),
            *(_random_export_line(rng) for _ in range(num_lines)),
        ]
        texts += texts[1:6]
        lines += [
            (file_name, line_no, text) for line_no, text in enumerate(texts, start=1)
        ]
    columns = ("line_id", "file_name", "line_no", "line_text")
    return [
        dict(zip(columns, (line_id, *line)))
        for line_id, line in enumerate(lines, start=1)
    ]


def _random_export_line(rng: random.Random) -> str:
    record = {
        TELECOM_ROLES.customer_id: _random_customer_id(rng),
        **_random_attributes(rng),
    }
    if rng.random() < 0.3:
        corrupt_column = rng.choice(
            ["customer_id", "senior_citizen", "tenure", "monthly_charges"]
        )
        record[corrupt_column] = rng.choice(
            [None, " ", " +7 ", "7.0", "2147483648", "1e999", "x"]
        )
    quote_all = rng.random() < 0.3
    fields = []
    for value in record.values():
        text = rng.choice(["", "NA", "#N/A", "nan"]) if value is None else str(value)
        text = text.replace("\n", " ")
        needs_quotes = quote_all or '"' in text or "," in text
        fields.append('"' + text.replace('"', '""') + '"' if needs_quotes else text)
    line = ",".join(fields)
    malformed_lines = ["", "  ", "\t", line[:50], line + ",", line + line]
    malformed_lines += [f'"{line}', f'{line}"', f"x{line}"]
    return rng.choice(malformed_lines) if rng.random() < 0.15 else line
