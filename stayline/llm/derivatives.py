"""Derive metadata (WAT) and plain-text (WET) records from the responses in a web archive.

Each record references its response in ``WARC-Refers-To``, and the metadata record also references
the text record in ``WARC-Concurrent-To``. Record ids are hashed from the response id and dates are
taken from the capture, so reruns produce byte-identical output.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from stayline.llm.tasks import Batches, rows_to_batches, map_batches
from stayline.llm.warc import (
    Message,
    verify_digest,
    compute_digest,
    format_record,
    parse_message,
    parse_record,
)
from stayline.llm.web_pages import Page, extract_payload, read_page

_CONTENT_TYPES = {
    "metadata": "application/json",
    "conversion": "text/plain; charset=utf-8",
}
_UNKNOWN_DATE = "1970-01-01T00:00:00Z"


class _DerivedRow(NamedTuple):
    warc_type: str | None = None
    record_id: str | None = None
    refers_to: str | None = None
    target_uri: str | None = None
    block_digest: str | None = None
    source_block_digest: str | None = None
    source_payload_digest: str | None = None
    problem: str | None = None
    record: bytes | None = None


_DERIVED_SCHEMA = pa.schema(
    dict.fromkeys(_DerivedRow._fields, pa.string()) | {"record": pa.binary()}
)


def derive_records(records: DataFrame) -> DataFrame:
    """Emit a metadata record for every response, plus a conversion record for HTML or text.

    The metadata is JSON containing the source's WARC and HTTP headers in their original order, its
    digests, and the page's title, meta tags and links. Declared source digests are verified and
    passed through unchanged; missing ones are computed.

    Rows are converted independently, so duplicate responses produce duplicate records. Other record
    types are skipped. A null or malformed record produces one row with only ``problem`` set, and a
    response without an id is referenced by a hash of its bytes.

    Args:
        records: A DataFrame with the binary column ``record``; other columns are ignored.

    Returns:
        ``warc_type``, ``record_id``, ``refers_to``, ``target_uri``, ``block_digest``,
        ``source_block_digest``, ``source_payload_digest``, ``problem`` (null if there is none) and
        the serialized ``record``.
    """

    def derive_batches(batches: Batches) -> Batches:
        sources = (source.as_py() for batch in batches for source in batch["record"])
        return rows_to_batches(
            (row for source in sources for row in _derive_rows(source or b"")),
            _DERIVED_SCHEMA,
        )

    return map_batches(records.select("record"), derive_batches, _DERIVED_SCHEMA)


def _derive_rows(raw_record: bytes) -> Iterator[_DerivedRow]:
    try:
        source = parse_record(raw_record)
    except ValueError as error:
        yield _DerivedRow(problem=str(error))
        return
    if (source.get("WARC-Type") or "").lower() != "response":
        return
    response = parse_message(source.body) if source.body.startswith(b"HTTP/") else None
    base_row = _build_base_row(source, response, raw_record)
    try:
        page = response and read_page(response)
    except ValueError as error:
        page, base_row = None, base_row._replace(problem=base_row.problem or str(error))

    blocks = {
        "metadata": json.dumps(
            _build_metadata(source, response, page, base_row)
        ).encode()
    }
    if page:
        blocks["conversion"] = page.text.encode(errors="replace")
    record_ids = {
        warc_type: _make_record_id(f"{warc_type} of {base_row.refers_to}")
        for warc_type in blocks
    }
    date = source.get("WARC-Date")
    for warc_type, block in blocks.items():
        digest = compute_digest(block)
        headers = [
            ("WARC-Type", warc_type),
            ("WARC-Record-ID", record_ids[warc_type]),
            ("WARC-Date", date or _UNKNOWN_DATE),
            ("WARC-Target-URI", base_row.target_uri),
            ("WARC-Refers-To", base_row.refers_to),
            (
                "WARC-Concurrent-To",
                record_ids.get("conversion") if warc_type == "metadata" else None,
            ),
            ("WARC-Block-Digest", digest),
            ("WARC-Source-Payload-Digest", base_row.source_payload_digest),
            ("Content-Type", _CONTENT_TYPES[warc_type]),
        ]
        row = base_row._replace(
            warc_type=warc_type, record_id=record_ids[warc_type], block_digest=digest
        )
        yield row._replace(record=format_record(headers, block))


def _build_base_row(
    source: Message, response: Message | None, raw_record: bytes
) -> _DerivedRow:
    """Build a row with the fields common to all records derived from one response."""
    payload = extract_payload(response) if response else source.body
    block_digest = source.get("WARC-Block-Digest")
    payload_digest = source.get("WARC-Payload-Digest")
    # Crawlers differ on whether they digest the payload before or after de-chunking it.
    payload_variants = (payload, response.body) if response else (payload,)
    problem = None
    if verify_digest(block_digest, source.body) is False:
        problem = "the block does not match its digest"
    elif all(
        verify_digest(payload_digest, variant) is False for variant in payload_variants
    ):
        problem = "the payload does not match its digest"
    return _DerivedRow(
        refers_to=source.get("WARC-Record-ID")
        or _make_record_id(compute_digest(raw_record)),
        target_uri=source.get("WARC-Target-URI"),
        source_block_digest=block_digest or compute_digest(source.body),
        source_payload_digest=payload_digest or compute_digest(payload),
        problem=problem,
    )


def _build_metadata(
    source: Message, response: Message | None, page: Page | None, base_row: _DerivedRow
) -> dict:
    return {
        "warc_version": source.first_line,
        "warc_headers": source.headers,
        "block_digest": base_row.source_block_digest,
        "payload_digest": base_row.source_payload_digest,
        "http_status_line": response and response.first_line,
        "http_headers": response and response.headers,
        "title": page and page.title,
        "metas": page and page.metas,
        "links": page and page.links,
        "problem": base_row.problem,
    }


def _make_record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"
