"""Test keyed tables, the store's key indexes, and indexed lookups."""

import pytest

from chainframe import Store
from chainframe.plans.analytics import lookups
from chainframe.plans.ingest.sync import sync
from chainframe.sources import filesystem, keyed_table
from chainframe.sources.key_index import build_key_indexes
from chainframe.sources.keyed_table import KeyedTable
from chainframe.sources.ledger_store import attach_ledger
from chainframe.sources.tables import read_feed, read_ledger
from tests.builders import block, make_fetches, make_df, make_transaction
from tests.comparison import get_physical_plan, collect_sorted_rows

NUMBERS_TABLE = KeyedTable("numbers", "id", "id bigint")


def holding(spark, row_count):
    txn = Store.scratch(spark).begin()
    NUMBERS_TABLE.add(txn, spark.range(row_count))
    return txn.commit().store.latest()


def test_lookup_input_size_grows_sublinearly_with_table_size(spark, monkeypatch):
    monkeypatch.setattr(keyed_table, "ROWS_PER_FOLDER", 1_000)
    input_bytes = []
    for row_count in (4_000, 64_000):
        matched_df = NUMBERS_TABLE.matching(
            holding(spark, row_count), spark.range(-1, 2)
        )
        assert collect_sorted_rows(matched_df) == [(0,), (1,)]
        assert "PushedFilters: [In(key_hash" in get_physical_plan(matched_df)
        input_bytes.append(
            sum(
                filesystem.size_in_bytes(spark, file)
                for file in matched_df.inputFiles()
            )
        )
    assert input_bytes[1] < 3.5 * input_bytes[0]


@pytest.mark.parametrize("keys", [0, 600, 30_000])
def test_unseen_returns_only_new_keys_for_any_batch_size(spark, monkeypatch, keys):
    monkeypatch.setattr(keyed_table, "ROWS_PER_FOLDER", 100)
    monkeypatch.setattr(keyed_table, "_ROWS_PER_NAMED_KEY", 1)
    unseen_df = NUMBERS_TABLE.unseen(holding(spark, 500), spark.range(400, keys))
    assert collect_sorted_rows(unseen_df) == [(number,) for number in range(500, keys)]


def test_compaction_merges_runs_and_drops_deleted_rows(spark, store, monkeypatch):
    monkeypatch.setattr(keyed_table, "RUNS_PER_LEVEL", 2)
    txn = store.begin()
    for number in range(4):
        NUMBERS_TABLE.add(txn, spark.range(number, number + 1))
    NUMBERS_TABLE.remove(txn, spark.range(2))
    assert collect_sorted_rows(NUMBERS_TABLE.matching(txn, spark.range(3))) == [(2,)]
    NUMBERS_TABLE.add(txn, spark.range(1, 10, 8))
    assert collect_sorted_rows(NUMBERS_TABLE.read(txn.commit())) == [
        (1,),
        (2,),
        (3,),
        (9,),
    ]
    (run_path,) = store.latest().locations("numbers")
    assert spark.read.parquet(run_path).count() == 4


@pytest.mark.parametrize("searchable", [False, True])
def test_point_lookups_find_newly_synced_rows(spark, store, searchable):
    special_char_address = "it's \\ ${a} é"
    payment_tx = make_transaction("t", pays=[(1, "miner"), (2, special_char_address)])
    fetches_df = make_df(
        spark, "block_fetches", make_fetches(block(0), block(1, payment_tx))
    )
    sync(store, fetches_df, tip_height=0)
    if searchable:
        build_key_indexes(store)
    sync(store, fetches_df, tip_height=1)
    ledger = read_ledger(spark, store.location)
    expected = {
        ("block_hash", "block-1"): [2],
        ("height", 0): [1],
        ("height", " 0"): [],
        ("txid", "t"): [2],
        ("txid", "T"): [],
        ("address", "miner"): [1, 2],
        ("address", special_char_address): [3],
    }
    for (kind, key), ids in expected.items():
        assert collect_sorted_rows(lookups.find_by_key(ledger, kind, key), "id") == [
            (n,) for n in ids
        ]
    pushed_filter = "(id,3)" if searchable else "EqualTo(address,"
    assert pushed_filter in get_physical_plan(
        lookups.find_by_key(ledger, "address", special_char_address)
    )


def test_indexed_lookups_match_unindexed_lookups(spark, store, messy_dir):
    attach_ledger(store, messy_dir)
    build_key_indexes(store)
    requests_df = read_feed(spark, messy_dir, "lookup_requests")
    unindexed = read_ledger(spark, messy_dir)
    indexed = read_ledger(spark, store.location)
    for lookup in (lookups.blocks, lookups.transactions, lookups.address_outputs):
        assert (
            collect_sorted_rows(lookup(requests_df, indexed))
            == collect_sorted_rows(lookup(requests_df, unindexed))
            != []
        )
