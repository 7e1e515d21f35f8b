"""Test catalog queries on a small synthetic ledger against hand-computed results."""

from datetime import date, timedelta

import pytest

from chainframe.catalog import QUERIES
from tests.builders import (
    PRUNED_ERROR,
    START_TIME,
    TIMEOUT_ERROR,
    block,
    make_fetches,
    make_transaction,
    write_data_folder,
)
from tests.comparison import collect_sorted_rows

BTC, DAY = 100_000_000, 86_400


def table(columns, *rows):
    """Build row dicts for the given columns, filling the first with sequential IDs from 1."""
    return [
        dict(zip(columns.split(), (row_id, *row)))
        for row_id, row in enumerate(rows, start=1)
    ]


def at(minutes):
    return START_TIME + timedelta(minutes=minutes)


INPUT_COLUMNS = "id transaction_id previous_txid previous_vout"
OUTPUT_COLUMNS = "id transaction_id vout value address"
LARGE_TX = make_transaction(
    "big", [("late", 1), ("late", 7), ("x", 0)], [(60, "bet"), (40, "A"), (1, "A")]
)
LATE_TX = make_transaction("late", pays=[(1, None), (2, "C")], fee=0.5)

TABLES = {
    "chain_blocks": table(
        "id hash height timestamp", ("b1", 1, 0), ("b2", 2, 2 * DAY), ("b3", 3, 8 * DAY)
    ),
    "chain_transactions": table(
        "id txid block_id fee",
        ("mint", 1, 0),
        ("mix", 2, BTC),
        ("on", 3, 5),
        ("lost", 99, None),
    ),
    "chain_inputs": table(
        INPUT_COLUMNS,
        (1, "", 0),
        (2, "mint", 0),
        (2, "mint", 1),
        (3, "mix", 0),
        (4, "nowhere", 0),
    ),
    "chain_outputs": table(
        OUTPUT_COLUMNS,
        (1, 0, 6 * BTC, "bet"),
        (1, 1, 2 * BTC, "A"),
        (1, 1, 2 * BTC, "A"),
        (2, 0, 4 * BTC, "B"),
        (2, 1, 3 * BTC, None),
        (3, 0, 4 * BTC, "A"),
        (4, 0, 1 * BTC, "B"),
    ),
    "address_labels": table(
        "label_id address owner_kind labelled_at",
        ("bet", "betting", at(0)),
        ("bet", "exchange", at(1)),
        ("bet", None, at(2)),
    ),
    "lookup_requests": table(
        "request_id key_kind lookup_key",
        ("height", "02"),
        ("height", "2 "),
        ("block_hash", "b1"),
        ("txid", "mix"),
        ("txid", "MIX"),
        ("address", "B"),
        ("address", "B"),
    ),
    # Fetch n arrives n minutes after START_TIME.
    "block_fetches": make_fetches(
        block(
            3,
            make_transaction("on", [("mix", 0)], [(4, "A"), (1, "D")]),
            hash="b3",
            time=0,
        ),
        block(2, time=3_599),
        block(5, LARGE_TX, time=3_600),
        (4, TIMEOUT_ERROR),
        block(4, LATE_TX, LARGE_TX, time=10),
        (6, PRUNED_ERROR),
    ),
    "node_polls": table(
        "poll_id polled_at tip_height", (at(2), 6), (at(4), None), (at(6), 5)
    ),
    "chat_questions": table("question_id asked_at", (at(0),), (at(1),), (at(2),)),
    "model_replies": table(
        "reply_id question_id replied_at reply",
        (3, at(12), None),
        (1, at(5), "slow"),
        (2, at(12), "too late"),
        (1, at(1), "fast"),
    ),
}

EXPECTED = {
    "taint_shares": [("mix", 0.75), ("on", 0.75)],
    "address_flows": [
        ("A", "B", 1, BTC),
        ("B", "A", 1, 4 * BTC),
        ("bet", "B", 1, 3 * BTC),
    ],
    "address_ledger": [
        ("A", 1, 4 * BTC, 0, 4 * BTC),
        ("A", 2, 0, 4 * BTC, 0),
        ("A", 3, 4 * BTC, 0, 4 * BTC),
        ("B", 2, 4 * BTC, 0, 4 * BTC),
        ("B", 3, 0, 4 * BTC, 0),
        ("bet", 1, 6 * BTC, 0, 6 * BTC),
        ("bet", 2, 0, 6 * BTC, 0),
    ],
    "unspent_age_bands": [
        (date(1970, 1, 1), 0, 3, 10 * BTC),
        (date(1970, 1, 3), 0, 2, 7 * BTC),
        (date(1970, 1, 9), 0, 1, 4 * BTC),
        (date(1970, 1, 9), 1, 1, 3 * BTC),
    ],
    "coin_days_destroyed": [
        (date(1970, 1, 3), 2, 8 * BTC, 16),
        (date(1970, 1, 9), 1, 4 * BTC, 24),
    ],
    "fee_audit": [
        ("lost", None, None, "unknown"),
        ("mix", BTC, BTC, "match"),
        ("on", 5, 0, "mismatch"),
    ],
    "resolve_inputs": [
        (1, 1, "coinbase", None, None, None),
        (2, 2, "resolved", 1, 6 * BTC, "bet"),
        (3, 2, "resolved", 2, 2 * BTC, "A"),
        (4, 3, "resolved", 4, 4 * BTC, "B"),
        (5, 4, "unknown", None, None, None),
    ],
    "sync_lag_by_poll": [(1, 3, 0, 3), (2, 3, 1, None), (3, 6, 0, 0)],
    "reconcile_fetched_blocks": [
        (2, "block-2", "replaced", None, None, None, None),
        (3, "b3", "differs", 0, 0, -1, -BTC),
    ],
    "lookup_blocks": [
        (1, "b2", 2, "1970-01-03 00:00:00"),
        (3, "b1", 1, "1970-01-01 00:00:00"),
    ],
    "lookup_transactions": [
        (4, True, 2, BTC, ["mint:0", "mint:1"], [4 * BTC, 3 * BTC]),
        (5, False, None, None, None, None),
    ],
    "lookup_address_outputs": [
        (4, "B", "mix", 0, 4 * BTC, 2),
        (7, "B", "lost", 0, BTC, None),
    ],
    "stream_hourly_volume": [
        ("1970-01-01 00:00:00", 3, 4, BTC // 2, 159 * BTC),
        ("1970-01-01 01:00:00", 1, 1, 0, 101 * BTC),
    ],
    "stream_fetch_health": [
        (f"2024-03-10 {start}:00", 6, 1, 1, 5)
        for start in ("00:15", "00:30", "00:45", "01:00")
    ],
    "stream_address_reuse": [
        ("A", 3, 3, 5, 5, 86 * BTC),
        ("bet", 2, 4, 5, 2, 120 * BTC),
    ],
    "stream_large_transfer_alerts": [("big", 3, 5, 3, 3, 101 * BTC)],
    "stream_labelled_payments": [("big", 0, 5, "bet", "exchange", 60 * BTC)],
    "stream_spend_matches": [("big", 0, "late", 1, 2 * BTC, 1)],
    "stream_question_replies": [
        (1, "replied", 4, 60_000_000),
        (2, "timeout", None, None),
        (3, "error", 1, 600_000_000),
    ],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("by_hand"), **TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_computed_rows(spark, data_dir, name):
    assert collect_sorted_rows(QUERIES[name](spark, data_dir)) == EXPECTED[name]


def test_peel_chain_follows_larger_output_and_can_branch(spark, tmp_path):
    # t6 double-spends the larger output of t2, and t7 spends the smaller (peeled) output of t5.
    outpoints = [
        ("outside", 0),
        ("t1", 1),
        ("t2", 1),
        ("t3", 1),
        ("t4", 1),
        ("t2", 1),
        ("t5", 0),
    ]
    tx_ids = range(1, 8)
    data_dir = write_data_folder(
        tmp_path,
        chain_transactions=table("id txid", *((f"t{n}",) for n in tx_ids)),
        chain_inputs=table(
            INPUT_COLUMNS, *((n, *outpoint) for n, outpoint in zip(tx_ids, outpoints))
        ),
        chain_outputs=table(
            OUTPUT_COLUMNS,
            *((n, *output) for n in tx_ids for output in [(0, n), (1, 100)]),
        ),
    )
    assert collect_sorted_rows(QUERIES["peel_chains"](spark, data_dir)) == [
        ("t1", 5, 6, 21)
    ]
