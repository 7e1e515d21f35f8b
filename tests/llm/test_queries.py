"""Test the report queries against sample, edge-case and empty datasets."""

import duckdb
import pytest

from chainframe.catalog import discover_queries
from chainframe.llm import queries, sql
from chainframe.llm.tables import read_corpus_table
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import TABLE_SCHEMAS

QUERIES = discover_queries(queries)
DATA_DIR_FIXTURES = ["sample_dir", "odd_corpus_dir", "empty_corpus_dir"]


@pytest.mark.parametrize("data", DATA_DIR_FIXTURES)
@pytest.mark.parametrize(
    "name", [name for name in QUERIES if hasattr(sql, name.upper())]
)
def test_report_matches_reference_sql(spark, request, name, data):
    data_dir = request.getfixturevalue(data)
    connection = duckdb.connect()
    for table in TABLE_SCHEMAS:
        connection.sql(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    expected = connection.sql(getattr(sql, name.upper()))
    result = QUERIES[name](spark, data_dir)
    assert result.columns == expected.columns
    assert sorted(collect_sorted_rows(result), key=repr) == sorted(
        expected.fetchall(), key=repr
    )


@pytest.mark.parametrize("data", DATA_DIR_FIXTURES)
@pytest.mark.parametrize(
    "name", [name for name in QUERIES if not hasattr(sql, name.upper())]
)
def test_report_has_one_row_per_input_row(spark, request, name, data):
    data_dir = request.getfixturevalue(data)
    doc_ids = [row[:1] for row in collect_sorted_rows(QUERIES[name](spark, data_dir))]
    assert doc_ids == collect_sorted_rows(
        read_corpus_table(spark, data_dir, "documents"), "doc_id"
    )
