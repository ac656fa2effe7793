"""Tests for WARC I/O and derived records. All captures, including the corrupt ones, are synthetic."""

import base64
import gzip
import hashlib
import json
from html.parser import HTMLParser

import pytest
from pyspark.sql.functions import lit

from stayline.llm import warc
from stayline.llm.derivatives import derive_records
from stayline.llm.web_pages import parse_html, read_page
from stayline.sources.tables import create_small_df
from tests.llm.corpora import random_text
from tests.support import collect_rows, read_table_rows

PAGE_HTML = """<!DOCTYPE html><html><head><TITLE>Caf&eacute;  menu</TITLE>
<meta name="robots" content='noai'><style>p{}</style><script>var t="</p>";</script></head>
<body><!-- <p>hidden</p> --><h1>Soup</h1><p>Hot <b>and</b>
sour, 1 < 2 &lt;p&gt;<br><a title="a>b" href="/x?a=1&amp;b=2">More</a></body>""".encode()
PAGE_TEXT = "Café menu\nSoup\nHot and sour, 1 < 2 <p>\nMore"


def sha1_digest(content):
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def make_http_response(body, *headers):
    return "\r\n".join(["HTTP/1.1 200 OK", *headers, "", ""]).encode() + body


def make_warc_response(block, **fields):
    headers = [
        (f"WARC-{name.replace('_', '-')}", value) for name, value in fields.items()
    ]
    return warc.format_record([("WARC-Type", "response"), *headers], block)


def table(spark, records):
    df = create_small_df(spark, [(record,) for record in records], "record binary")
    return df.withColumns({"problem": lit(0), "refers_to": lit(0)})


def test_derived_records_reference_response_and_preserve_headers_and_digests(spark):
    block = make_http_response(
        PAGE_HTML, "Content-Type: text/html", "Link: a", "Link: b,\r\n  c"
    )
    digest_fields = {
        "Block_Digest": sha1_digest(block),
        "Payload_Digest": sha1_digest(PAGE_HTML),
    }
    capture_fields = {
        "Target_URI": "https://example.com/é",
        "Date": "2020-01-02T03:04:05Z",
    }
    source = make_warc_response(
        block, Record_ID="<urn:x:1>", **capture_fields, **digest_fields
    )
    derived = collect_rows(derive_records(table(spark, [source])))
    metadata, conversion = records = [
        warc.parse_record(row["record"]) for row in derived
    ]
    for row, record in zip(derived, records):
        assert row["refers_to"] == record.get("WARC-Refers-To") == "<urn:x:1>"
        assert [record.get("WARC-Target-URI"), record.get("WARC-Date")] == list(
            capture_fields.values()
        )
        assert (
            row["block_digest"]
            == record.get("WARC-Block-Digest")
            == sha1_digest(record.body)
        )
        assert [row["source_block_digest"], row["source_payload_digest"]] == list(
            digest_fields.values()
        )
        assert row["problem"] is None and row["record"].endswith(
            record.body + b"\r\n\r\n"
        )
    assert [record.get("WARC-Type") for record in records] == ["metadata", "conversion"]
    assert (
        metadata.get("WARC-Concurrent-To")
        == derived[1]["record_id"]
        != derived[0]["record_id"]
    )
    assert conversion.body.decode() == PAGE_TEXT
    envelope = json.loads(metadata.body)
    assert (
        list(map(tuple, envelope["warc_headers"])) == warc.parse_record(source).headers
    )
    assert envelope["http_headers"][1:] == [["Link", "a"], ["Link", "b, c"]]
    assert envelope["links"] == [{"element": "a", "url": "/x?a=1&b=2"}]
    assert envelope["metas"] == [{"name": "robots", "content": "noai"}]


@pytest.mark.parametrize(
    ("body", "field"),
    [
        ("<p>né".encode("latin-1"), "Content-Type: text/html; charset=ISO-8859-1"),
        ('<meta charset="cp1252">né'.encode("cp1252"), "Server: none"),
        ("<p>né".encode("utf-16"), "Content-Type: text/html; charset=utf-8"),
        ("né".encode(), "Content-Type: text/plain; charset=no-such"),
        (gzip.compress("<p>né".encode(), mtime=0), "Content-Encoding: gzip"),
        (b"2;x=y\r\nn\xc3\r\n1\r\n\xa9\r\n0\r\n\r\n", "Transfer-Encoding: chunked"),
        ("né".encode(), "Transfer-Encoding: chunked"),
    ],
)
def test_decodes_http_encodings_and_charsets(body, field):
    assert read_page(warc.parse_message(make_http_response(body, field))).text == "né"


def test_handles_edge_case_records(spark):
    both_types = ["metadata", "conversion"]
    cases = [
        (None, [None], "not a WARC"),
        (make_warc_response(make_http_response(PAGE_HTML))[:-40], [None], "shorter"),
        (warc.format_record([("WARC-Type", "request")], b"GET /"), [], ""),
        (make_warc_response(b""), ["metadata"], "None"),
        (make_warc_response(make_http_response(b"")), both_types, "None"),
        (
            make_warc_response(make_http_response(random_text(1, 500_000).encode())),
            both_types,
            "None",
        ),
        (
            make_warc_response(
                make_http_response(b"\x89PNG", "Content-Type: image/png")
            ),
            ["metadata"],
            "None",
        ),
        (
            make_warc_response(make_http_response(b"junk", "Content-Encoding: gzip")),
            ["metadata"],
            "unpacked",
        ),
        (
            make_warc_response(
                make_http_response(PAGE_HTML), Block_Digest=sha1_digest(b"other")
            ),
            both_types,
            "block does not match",
        ),
        (
            make_warc_response(make_http_response(PAGE_HTML), Payload_Digest="md5:00"),
            both_types,
            "payload does not match",
        ),
    ]
    derived = collect_rows(
        derive_records(table(spark, [record for record, _, _ in cases] * 2))
    )
    expected = [
        (warc_type, problem)
        for _, warc_types, problem in cases
        for warc_type in warc_types
    ]
    assert derived[: len(expected)] == derived[len(expected) :]
    for row, (warc_type, problem) in zip(derived, expected):
        assert row["warc_type"] == warc_type and problem in str(row["problem"])
    assert collect_rows(derive_records(table(spark, []))) == []


@pytest.mark.parametrize(
    "opening", ["<", "<a ", "<!--", "<script>", '<a b="', "<a b= ", "1"]
)
def test_parses_malformed_html_in_one_pass(opening):
    assert parse_html("seen &#" + opening * 100_000).text.startswith("seen")


def test_text_and_links_match_stdlib_parser(medium_dir):
    class ReferenceParser(HTMLParser):
        text, links = "", ()

        def handle_starttag(self, tag, attrs):
            self.links += tuple(value for name, value in attrs if name == "href")

        def handle_data(self, data):
            self.text += "" if self.cdata_elem in ("script", "style") else data

    for source in (row["html"] for row in read_table_rows(medium_dir, "pages")):
        reference, page = ReferenceParser(), parse_html(source)
        reference.feed(source)
        assert "".join(page.text.split()) == "".join(reference.text.split())
        assert tuple(link["url"] for link in page.links) == reference.links


def test_archive_round_trip_ignores_orphan_files_from_failed_tasks(spark, tmp_path):
    archive_dir = tmp_path / "with space"
    records = [
        make_warc_response(
            make_http_response(make_warc_response(random_text(seed, 300).encode()))
        )
        for seed in range(40)
    ]
    warc.write_archives(
        table(spark, [*records, None]), str(archive_dir), file_bytes=2000
    )
    (archive_dir / "abandoned.warc.gz").write_bytes(gzip.compress(records[0]))
    rows = collect_rows(warc.read_archives(spark, str(archive_dir)))
    assert sorted(row["record"] for row in rows) == sorted(records)
    assert len({row["file"] for row in rows}) > 8


def test_reads_plain_and_gzipped_third_party_archives(spark, tmp_path):
    records = [
        make_warc_response(b""),
        make_warc_response(make_http_response(PAGE_HTML)),
    ]
    (tmp_path / "a 1.warc").write_bytes(b"".join(records))
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    rows = collect_rows(
        warc.read_archives(spark, str(tmp_path)).orderBy("file", "record_no")
    )
    assert [row["record"] for row in rows] == records * 2
    with (tmp_path / "a 1.warc").open("r+b") as stream, pytest.raises(
        ValueError, match="ends"
    ):
        stream.truncate(200)
        list(warc.split_records(stream))
