import random
import re

import pytest

from stayline.llm.license_templates import BASE_TEMPLATES, TEMPLATES, Template
from stayline.llm.licenses import scan_licenses
from stayline.llm.queries import license_labels
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    with_doc_ids,
    random_text,
)
from tests.support import collect_rows, read_table_rows

PHRASES = {
    b"under the mit license": "mit",
    b"apache license version 2": "apache-2",
    b"cc by nc": "cc-by-nc",
}


def reference_scan(text):
    """Return the word count and the start index and label of each base phrase match."""
    words = re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )
    return len(words), [
        (start, label)
        for start in range(len(words))
        for phrase, label in PHRASES.items()
        if words[start : start + len(phrase.split())] == phrase.split()
    ]


def matches(spark, texts, *scan_args):
    rows = collect_rows(
        scan_licenses(
            create_documents_df(spark, with_doc_ids(texts)), *scan_args
        ).orderBy("doc_id")
    )
    return [row["matches"] for row in rows]


def test_indexed_scan_matches_brute_force(spark):
    rng = random.Random(0)
    fragments = "Under the|MIT|mit License|apache_license,|version\n2|20|CC|cc-by|by|NC|ncé".split(
        "|"
    )
    random_texts = [
        " ".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(400)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "by nc",
        "cc by",
        EDGE_CASE_TEXTS[-1] + " CC BY-NC",
    ]
    rows = collect_rows(
        scan_licenses(create_documents_df(spark, with_doc_ids(texts)), BASE_TEMPLATES)
    )
    assert sum(len(row["matches"]) for row in rows) > 200
    for row in rows:
        actual = [(match["first_word"], match["label"]) for match in row["matches"]]
        assert (row["n_words"], actual) == reference_scan(texts[row["doc_id"]])


def test_each_template_fully_matches_its_own_wording(spark):
    texts = [
        f"{random_text(1, 9)}\n# {template.wording}\n{random_text(2, 9)}"
        for template in TEMPLATES
    ]
    for template_no, doc_matches in enumerate(matches(spark, texts)):
        assert (template_no, 1.0) in [
            (match["template_no"], match["score"]) for match in doc_matches
        ]


def test_match_requires_all_key_phrases_near_expected_positions(spark):
    # A fictional license for this test.
    template = Template("pond", "{free to paddle} on every calm pond, {ducks excepted}")
    texts = [
        "Be free to paddle on every calm pond, ducks excepted.",
        "Be free to paddle on any very calm and shallow pond, ducks excepted.",
        "Be free to paddle on every calm pond, geese excepted.",
        "Ducks excepted, be free to paddle on every calm pond.",
        f"Be free to paddle on every calm pond {random_text(1, 7)} ducks excepted.",
    ]
    [exact_match], [fuzzy_match], *other_matches = matches(spark, texts, [template])
    assert (
        exact_match["first_word"],
        exact_match["end_word"],
        exact_match["score"],
    ) == (1, 10, 1)
    assert fuzzy_match["end_word"] == 13 and 0.8 < fuzzy_match["score"] < 1
    assert other_matches == [[], [], []]
    assert matches(spark, texts, [template], 0.99)[1] == []


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    docs_df = create_documents_df(
        spark, [(1, "CC BY-NC"), (1, "CC BY-NC"), (None, "CC BY-NC")]
    )
    assert [len(row["matches"]) for row in collect_rows(scan_licenses(docs_df))] == [
        1,
        1,
        1,
    ]
    assert matches(spark, []) == []


def test_rejects_template_without_key_phrases(spark):
    with pytest.raises(ValueError, match="key phrases"):
        matches(spark, ["text"], [Template("vague", "no braces here")])


def test_license_labels_query_returns_base_and_extended_labels(spark, medium_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(medium_dir, "documents")
    }
    rows = license_labels(spark, medium_dir).collect()
    assert len(rows) == len(texts)
    for doc_id, *base_values, labels, score in rows:
        n_words, base_matches = reference_scan(texts[doc_id])
        starts = [start for start, _ in base_matches]
        base_labels = sorted({label for _, label in base_matches})
        first_start = min(starts, default=None)
        last_start = max(starts, default=None)
        assert base_values == [
            n_words,
            len(base_matches),
            first_start,
            last_start,
            ",".join(base_labels),
        ]
        extra_labels = ["gpl-3"] * (
            "General Public License, version 3" in texts[doc_id]
        )
        assert set(base_labels + extra_labels) <= set(labels.split(",")) and (
            score > 0
        ) == bool(labels)
