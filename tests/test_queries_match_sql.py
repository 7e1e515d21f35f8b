"""Test that each query with DuckDB reference SQL returns the same rows as that SQL."""

from importlib import import_module

import pytest
from pyspark.sql import DataFrameWriter

from chainframe.catalog import QUERIES
from tests.comparison import assert_matches_sql, get_physical_plan

# Queries with no exact SQL equivalent; these are covered by other test modules.
QUERIES_WITHOUT_SQL = {
    "answer_questions",
    "approx_active_addresses",
    "approx_heavy_addresses",
    "approx_known_txids",
    "approx_value_quantiles",
    "classify_address_owners",
    "cluster_store",
    "merkle_root_check",
    "predict_fees",
    "segment_addresses",
    "unusual_transactions",
}
JSON_COLUMNS = {"flatten_inputs": "script_sig", "flatten_outputs": "script_pubkey"}
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def get_reference_sql(query_name):
    module = import_module(QUERIES[query_name].__module__.replace(".queries", ".sql"))
    return getattr(
        module,
        "SPENDING_BY_HEIGHT" if query_name == "adhoc_sql" else query_name.upper(),
    )


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every DataFrame written to Parquet during the test."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return plans


@pytest.mark.parametrize("data", ["sample_dir", "messy_dir", "empty_dir"])
@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITHOUT_SQL]
)
def test_query_matches_reference_sql(spark, request, name, data):
    data_dir = request.getfixturevalue(data)
    intermediate_plans = (
        request.getfixturevalue("written_plans") if data == "messy_dir" else []
    )
    result_df = QUERIES[name](spark, data_dir)
    plan = "".join([*intermediate_plans, get_physical_plan(result_df)])
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
    assert_matches_sql(
        result_df, get_reference_sql(name), data_dir, JSON_COLUMNS.get(name)
    )
