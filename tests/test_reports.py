"""Tests for the three analytics reports, using chains small enough to verify by hand."""

import pytest

from chainframe import Ledger, Store
from chainframe.plans.analytics import reports
from chainframe.plans.ingest.sync import sync
from chainframe.schema import LEDGER_TABLES
from chainframe.sources.ledger_store import get_stored_ledger
from tests.builders import block, make_fetches, make_df, make_transaction
from tests.comparison import collect_sorted_rows

FIRST_TIME = "2023-11-14 22:23:20"
SECOND_TIME = "2023-11-14 22:33:20"


@pytest.fixture(scope="module")
def chain(session, tmp_path_factory):
    def make_inputs(count):
        return [("old", vout) for vout in range(count)]

    t1 = make_transaction(
        "t1", make_inputs(3), [(600, "A"), (400, "B"), (0.29, None)], fee=0.0003
    )
    t2 = make_transaction(
        "t2", make_inputs(4), [(500, None), (300, None), (200, None)], fee=0.0001
    )
    rows = make_fetches(
        block(1, make_transaction("c1", pays=[(50, "A")]), t1),
        block(2, make_transaction("c2", pays=[(50, None)]), t2),
        block(3, make_transaction("c3", pays=[(50, "C")]), t1),
    )
    store = Store(session, str(tmp_path_factory.mktemp("chain")))
    sync(store, make_df(session, "block_fetches", rows), tip_height=3, prune_height=1)
    return get_stored_ledger(store.latest())


def test_duplicate_txid_is_dropped_with_its_inputs_and_outputs(chain):
    assert [chain.table(name).count() for name in LEDGER_TABLES] == [3, 5, 10, 9]


def test_high_fee_blocks_counts_coinbase_as_zero_fee(spark, chain):
    report_df = reports.high_fee_blocks(chain, transactions_above=1)
    assert collect_sorted_rows(report_df) == [(1, FIRST_TIME, 2, 0.00015)]
    assert (
        collect_sorted_rows(reports.high_fee_blocks(chain, transactions_above=2)) == []
    )


def test_counting_outputs_once_per_input_changes_top_transaction(spark, chain):
    assert collect_sorted_rows(reports.high_value_transactions(chain)) == [
        ("t1", 1000.29, 1, FIRST_TIME)
    ]
    per_input_df = reports.high_value_transactions(chain, once_per_input=True)
    assert collect_sorted_rows(per_input_df) == [("t2", 4000.0, 2, SECOND_TIME)]


@pytest.mark.parametrize("limit", [1, None])
def test_high_volume_blocks_excludes_blocks_without_addresses_before_limit(
    spark, chain, limit
):
    report_df = reports.high_volume_blocks(chain, limit=limit)
    assert collect_sorted_rows(report_df) == [(1, FIRST_TIME, 1050.29, 2, 350.0, 66.67)]
    assert (
        collect_sorted_rows(reports.high_volume_blocks(chain, 105_029_000_000, limit))
        == []
    )


def create_ledger_from_totals(spark, totals):
    """Build a single-block ledger with one three-input, three-output transaction per total."""
    tx_ids = range(len(totals))
    rows_by_table = {
        "blocks": [{"id": 0, "height": 0, "timestamp": 0}],
        "transactions": [{"id": n, "txid": f"t{n:02}", "block_id": 0} for n in tx_ids],
        "inputs": [{"transaction_id": n} for n in tx_ids for _ in range(3)],
        "outputs": [
            {"transaction_id": n, "value": v} for n in tx_ids for v in (totals[n], 0, 0)
        ],
    }
    return Ledger.of(
        **{
            name: make_df(spark, f"chain_{name}", rows_by_table[name])
            for name in rows_by_table
        }
    )


@pytest.mark.parametrize(
    "totals, expected",
    [
        ([0, 5], []),
        ([5, 5, 5], []),
        (range(1, 12), ["t10", "t09"]),
        ([*range(1, 37), 99, 99, 99, 99, 99], ["t36", "t37", "t38"]),
        ([*range(1, 36), 99, 99, 99, 99, 99], []),
    ],
)
def test_ties_share_the_lowest_rank(spark, totals, expected):
    report_df = reports.high_value_transactions(
        create_ledger_from_totals(spark, totals), total_above=0
    )
    assert [row.txid for row in report_df.collect()] == expected
