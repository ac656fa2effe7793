import inspect
from pathlib import Path

from stayline.plans.catalog import all_queries, queries_with_sql

QUERY_DOCS_PATH = Path(__file__).parents[1] / "docs" / "queries.md"


def test_docs_list_every_query_with_its_docstring():
    table_rows = [
        line
        for line in QUERY_DOCS_PATH.read_text(encoding="utf-8").splitlines()
        if "| `" in line
    ]
    queries = all_queries().items()
    assert table_rows == [
        f"| `{name}` | {inspect.getdoc(query)} |" for name, query in queries
    ]


def test_every_sql_file_maps_to_a_registered_query():
    assert set(queries_with_sql()) <= set(all_queries())
