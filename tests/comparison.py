"""Helpers for comparing Spark results with DuckDB and inspecting query plans."""

import json
import math

import duckdb

from chainframe.schema import LEDGER_TABLES
from tests.builders import SCHEMAS


def connect_duckdb(data_dir):
    """Return a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame as sorted tuples, selecting only ``columns`` if given."""
    return _sort_rows((df.selectExpr(*columns) if columns else df).collect())


def collect_ledger_rows(store):
    """Collect the four ledger tables from the latest snapshot, excluding ``created_at``."""
    snapshot = store.latest()
    return {
        name: collect_sorted_rows(snapshot.table(name).drop("created_at"))
        for name in LEDGER_TABLES
    }


def collect_stored_heights(store):
    return [
        height
        for (height,) in collect_sorted_rows(store.latest().table("blocks"), "height")
    ]


def assert_matches_sql(df, query, data_dir, json_column=None):
    """Assert that ``df`` has the same columns and rows as the DuckDB result of ``query``.

    Values must match exactly, except that doubles get a tolerance for rounding error in sums.
    ``json_column`` is compared after parsing because the job re-serializes its JSON.
    """
    expected = connect_duckdb(data_dir).sql(query)
    assert df.columns == expected.columns
    actual_rows = collect_sorted_rows(df)
    expected_rows = _sort_rows(expected.fetchall())
    assert len(actual_rows) == len(expected_rows)
    comparators = [
        _json_equal if name == json_column else _values_equal for name in df.columns
    ]
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        matches = (
            is_equal(a, b)
            for is_equal, a, b in zip(comparators, actual_row, expected_row)
        )
        assert all(matches), f"{actual_row} != {expected_row}"


def get_physical_plan(df):
    """Return the physical plan as text. After an action, this is the final adaptive (AQE) plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def _values_equal(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-12)
    return type(actual) is type(expected) and actual == expected


def _json_equal(actual, expected):
    return json.loads(actual) == json.loads(expected)


def _sort_rows(rows):
    return sorted(map(tuple, rows), key=lambda row: [(v is not None, v) for v in row])
