"""Tests that each approximate query stays within its documented error bound."""

from bisect import bisect_left, bisect_right

import pytest

from chainframe.plans.sketches import queries
from chainframe.plans.sql_terms import FETCH_CTES, LEDGER_CTES
from tests.comparison import connect_duckdb, collect_sorted_rows


@pytest.fixture(params=["large_dir", "messy_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_exact_query(data_dir, statement):
    return (
        connect_duckdb(data_dir)
        .sql(f"WITH {LEDGER_CTES}, {FETCH_CTES} {statement}")
        .fetchall()
    )


def test_active_addresses(spark, data_dir):
    exact_rows = run_exact_query(
        data_dir,
        """SELECT day, count(*), count(DISTINCT address),
               (SELECT count(DISTINCT address) FROM placed_outputs
                WHERE day BETWEEN o.day - 6 AND o.day)
           FROM placed_outputs o WHERE address IS NOT NULL GROUP BY day ORDER BY day""",
    )
    estimates = collect_sorted_rows(queries.approx_active_addresses(spark, data_dir))
    assert [row[:2] for row in estimates] == [row[:2] for row in exact_rows]
    for estimate, exact in zip(estimates, exact_rows):
        assert estimate[2:] == pytest.approx(exact[2:], rel=0.03)


def test_value_quantiles(spark, data_dir):
    rows = run_exact_query(
        data_dir, "SELECT total FROM totals WHERE output_count > 0 ORDER BY total"
    )
    totals = [total for (total,) in rows]
    estimates = collect_sorted_rows(queries.approx_value_quantiles(spark, data_dir))
    assert [row[0] for row in estimates] == (
        [1, 10, 25, 50, 75, 90, 99] if totals else []
    )
    for percentile, count, estimate in estimates:
        rank = count * percentile / 100
        tolerance = count * 0.001 + 1
        assert count == len(totals)
        assert bisect_left(totals, estimate) <= rank + tolerance
        assert bisect_right(totals, estimate) >= rank - tolerance


def test_heavy_addresses(spark, data_dir):
    exact_counts = dict(
        run_exact_query(
            data_dir, "SELECT address, count(address) FROM chain_outputs GROUP BY ALL"
        )
    )
    threshold = sum(exact_counts.values()) / 1000
    estimates = dict(
        collect_sorted_rows(queries.approx_heavy_addresses(spark, data_dir))
    )
    assert {
        address for address, count in exact_counts.items() if count >= threshold
    } <= estimates.keys()
    for address, estimate in estimates.items():
        assert exact_counts[address] >= threshold / 2
        assert abs(estimate - exact_counts[address]) <= threshold / 4


def test_known_txids(spark, data_dir):
    is_stored = dict(
        run_exact_query(
            data_dir,
            "SELECT txid, txid IN (SELECT txid FROM chain_transactions) FROM sent",
        )
    )
    estimates = collect_sorted_rows(queries.approx_known_txids(spark, data_dir))
    assert [txid for txid, _ in estimates] == sorted(is_stored)
    assert all(might_exist for txid, might_exist in estimates if is_stored[txid])
    false_positives = sum(
        might_exist for txid, might_exist in estimates if not is_stored[txid]
    )
    assert false_positives <= len(is_stored) * 0.005 + 2
