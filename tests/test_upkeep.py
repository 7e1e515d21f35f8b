from collections import defaultdict
from urllib.parse import urlparse

import duckdb
import pytest
from pyspark.sql import DataFrameWriter

from chainframe import Store
from chainframe.plans.audits.queries import merkle_root_check
from chainframe.plans.audits.rows import find_orphan_rows
from chainframe.plans.ingest.flatten import new_transactions
from chainframe.plans.ingest.sync import sync
from chainframe.plans.upkeep import inspection, layout, repairs
from chainframe.plans.upkeep.queries import cluster_store
from chainframe.plans.upkeep.summaries import AddressTotals, UnspentOutputs
from chainframe.sources import filesystem
from chainframe.sources.key_index import SEARCH_KEYS, UNIQUE_KEYS, build_key_indexes
from chainframe.sources.ledger_store import (
    attach_ledger,
    create_scratch_ledger_store,
    get_stored_ledger,
)
from chainframe.sources.tables import read_ledger
from tests.brute_force import merkle_root
from tests.builders import (
    block,
    make_fetches,
    make_df,
    make_transaction,
    write_data_folder,
)
from tests.comparison import (
    connect_duckdb,
    collect_ledger_rows,
    collect_sorted_rows,
    collect_stored_heights,
)
from tests.messy import MAX_HEIGHT

BTC = 100_000_000


def list_data_dirs(store):
    return filesystem.glob(store.spark, store.path("data/*/*"))


def test_clustering_preserves_rows_and_writes_non_overlapping_files(store, messy_dir):
    attach_ledger(store, messy_dir)
    rows_before = collect_ledger_rows(store)
    clustered_snapshot = layout.cluster(store, file_bytes=2_000)
    assert collect_ledger_rows(store) == rows_before

    for row in layout.describe_file_layout(clustered_snapshot).collect():
        key = layout.ACCESS_KEYS[row.table_name]
        agg_exprs = f"count(*), count(DISTINCT {key}), min({key}), max({key})"
        expected = connect_duckdb(messy_dir).sql(
            f"SELECT {agg_exprs} FROM chain_{row.table_name}"
        )
        assert [row[1:5]] == expected.fetchall()
        assert row.file_count > 1
        assert row.overlapping_files == 0


def test_clustered_files_have_txid_bloom_filter(store, messy_dir):
    attach_ledger(store, messy_dir)
    (file,) = layout.cluster(store).table("transactions").inputFiles()
    probe = f"parquet_bloom_probe('{urlparse(file).path}', 'txid', 'absent')"
    assert duckdb.sql(f"SELECT bloom_filter_excludes FROM {probe}").fetchall() == [
        (True,)
    ]


def test_layout_report_detects_overlapping_files(store, messy_dir):
    repartitioned_df = (
        attach_ledger(store, messy_dir).table("inputs").repartition(3, "transaction_id")
    )
    report_df = layout.describe_file_layout(
        store.write("inputs", repartitioned_df)
    ).filter("table_name = 'inputs'")
    assert collect_sorted_rows(report_df, "file_count", "overlapping_files") == [(3, 2)]


def test_clustering_handles_empty_ledger(spark, empty_dir):
    report_df = cluster_store(spark, empty_dir).drop("table_name", "file_count")
    assert collect_sorted_rows(report_df) == [(0, 0, None, None, 0)] * 4


def test_dump_table_rejects_unknown_table(spark, messy_dir, tmp_path):
    with pytest.raises(ValueError, match="unknown table"):
        inspection.dump_table(
            read_ledger(spark, messy_dir), "wallets", str(tmp_path / "dump")
        )


@pytest.mark.parametrize(
    "repair, table, column",
    [
        (repairs.fill_next_hash, "blocks", "next_hash"),
        (repairs.repair_addresses, "outputs", "address"),
    ],
)
def test_repair_updates_only_target_column_and_is_idempotent(
    store, messy_dir, repair, table, column
):
    before_df = attach_ledger(store, messy_dir).table(table)
    assert any(row[-1] for row in repair(store).collect())
    after_df = store.latest().table(table)
    assert after_df.columns == before_df.columns
    assert collect_sorted_rows(after_df.drop(column)) == collect_sorted_rows(
        before_df.drop(column)
    )
    data_dirs = list_data_dirs(store)
    assert not any(row[-1] for row in repair(store).collect())
    assert list_data_dirs(store) == data_dirs


def test_removing_competing_blocks_leaves_one_per_height_and_no_new_orphans(
    store, messy_dir
):
    ledger_before = get_stored_ledger(attach_ledger(store, messy_dir))
    heights = collect_stored_heights(store)
    deleted_blocks = repairs.remove_rival_blocks(store).collect()
    ledger_after = get_stored_ledger(store.latest())
    assert collect_stored_heights(store) == sorted(set(heights))
    assert collect_sorted_rows(find_orphan_rows(ledger_after)) == collect_sorted_rows(
        find_orphan_rows(ledger_before)
    )
    for table in ("transactions", "inputs", "outputs"):
        deleted_count = (
            ledger_before.table(table).count() - ledger_after.table(table).count()
        )
        assert (
            deleted_count == sum(row[f"deleted_{table}"] for row in deleted_blocks) > 0
        )
    data_dirs = list_data_dirs(store)
    assert repairs.remove_rival_blocks(store).isEmpty()
    assert list_data_dirs(store) == data_dirs


def test_repairs_skip_unaffected_files_and_keep_indexes_and_summaries_consistent(
    spark, store, messy_dir
):
    attach_ledger(store, messy_dir)
    build_key_indexes(store)
    sync(
        store,
        make_df(spark, "block_fetches", make_fetches(block(MAX_HEIGHT + 1))),
        MAX_HEIGHT + 1,
    )
    synced_outputs_dir = store.latest().locations("outputs")[-1]
    totals = AddressTotals(Store.scratch(spark))
    totals.catch_up(read_ledger(spark, store.location))
    for repair in (repairs.repair_addresses, repairs.remove_rival_blocks):
        stale_rows = collect_sorted_rows(totals.read())
        repair(store)
        rebuilt_totals = AddressTotals(Store.scratch(spark))
        for summary in (totals, rebuilt_totals):
            summary.catch_up(read_ledger(spark, store.location))
        assert (
            collect_sorted_rows(totals.read())
            == collect_sorted_rows(rebuilt_totals.read())
            != stale_rows
        )
    assert synced_outputs_dir in store.latest().locations("outputs")

    reindexed_snapshot = build_key_indexes(
        create_scratch_ledger_store(spark, store.location)
    )
    for index in (UNIQUE_KEYS, SEARCH_KEYS):
        assert collect_sorted_rows(index.read(store.latest())) == collect_sorted_rows(
            index.read(reindexed_snapshot)
        )


@pytest.mark.parametrize(
    "kind, expected",
    [
        (
            AddressTotals,
            [("A", 2, 4 * BTC, 3 * BTC), ("B", 1, 2 * BTC, 2 * BTC), ("a", 1, 0, 0)],
        ),
        (
            UnspentOutputs,
            [("early", 0, 3 * BTC, "A"), ("late", 1, 0, "a"), ("old", 1, 2 * BTC, "B")],
        ),
    ],
)
@pytest.mark.parametrize("cuts", [["= 1", "= 2", "= 1"], ["= 2", "<= 2"], ["= 2"]])
def test_summaries_are_independent_of_batch_order_and_boundaries(
    spark, store, kind, expected, cuts
):
    old_tx = make_transaction("old", [("late", 2)], [(1, "A"), (2, "B")])
    early_tx = make_transaction("early", [("old", 0), ("late", 0)], [(3, "A")])
    late_tx = make_transaction("late", [("old", 0)], [(9, None), (0, "a"), (9, None)])
    blocks = [block(0, old_tx), block(1, early_tx), block(2, late_tx, old_tx)]
    fetches_df = make_df(spark, "block_fetches", make_fetches(*blocks))
    sync(store, fetches_df, tip_height=0)
    ledger = get_stored_ledger(store.latest())
    summary = kind(store)
    summary.build(ledger)
    transactions_df = new_transactions(fetches_df, ledger, *summary.lists)
    for predicate in cuts:
        summary.merge(transactions_df.filter(f"height {predicate}"))
    if len(cuts) == 1:
        sync(store, fetches_df, tip_height=2)
        summary.catch_up(get_stored_ledger(store.latest()))
    assert collect_sorted_rows(summary.read()) == expected


@pytest.mark.parametrize(
    "kind, expected",
    [
        (AddressTotals, [("A", 1, BTC, BTC), ("B", 1, 2 * BTC, 2 * BTC)]),
        (UnspentOutputs, [("spend", 0, 2 * BTC, "B")]),
    ],
)
@pytest.mark.parametrize("order", [(1, 2, 3, 1), (3, 2, 1), (2, 3, "synced")])
def test_summaries_deduplicate_txids_across_batches(
    spark, store, kind, expected, order
):
    blocks = [
        block(0, tx=[]),
        block(1, make_transaction("twice", pays=[(1, "A")])),
        block(2, make_transaction("spend", [("twice", 0)], [(2, "B")])),
        block(3, make_transaction("twice", [("spend", 0)], [(7, "A"), (1, "C")])),
    ]
    fetches_df = make_df(spark, "block_fetches", make_fetches(*blocks))
    summary = kind(Store.scratch(spark))
    sync(store, fetches_df, tip_height=0)
    summary.build(read_ledger(spark, store.location))
    for step in order:
        if step == "synced":
            sync(store, fetches_df, tip_height=1)
            summary.catch_up(read_ledger(spark, store.location))
        else:
            summary.merge_fetches(fetches_df.filter(f"height = {step}"))
    assert collect_sorted_rows(summary.read()) == expected


def test_non_conflicting_transactions_are_staged_once_and_stored_once(
    spark, messy_dir, monkeypatch
):
    summary = UnspentOutputs(Store.scratch(spark))
    summary.build(read_ledger(spark, messy_dir))
    rows_before = collect_sorted_rows(summary.read())
    written_counts = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, folder, **options):
        original_parquet(writer, folder, **options)
        if "payments" in writer._df.columns:
            written_counts.append(spark.read.parquet(folder).count())

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    txids = [f"{n:02x}" + "fe" * 31 for n in range(20)]
    new_block = block(
        MAX_HEIGHT + 1, *(make_transaction(txid, pays=[(1, "A")]) for txid in txids)
    )
    summary.merge_fetches(make_df(spark, "block_fetches", make_fetches(new_block)))
    assert sum(written_counts) == 2 * len(txids)
    assert set(collect_sorted_rows(summary.read())) == {
        *rows_before,
        *((txid, 0, BTC, "A") for txid in txids),
    }


def test_merkle_roots_match_reference_implementation(spark, sample_dir):
    ledger = read_ledger(spark, sample_dir)
    leaves_by_block = defaultdict(list)
    for _, block_id, txid in collect_sorted_rows(
        ledger.transactions, "id", "block_id", "txid"
    ):
        leaves_by_block[block_id].append(bytes.fromhex(txid)[::-1])
    roots = {
        block_id: merkle_root(leaves)[::-1].hex()
        for block_id, leaves in leaves_by_block.items()
    }
    expected = [
        (row.hash, row.height, roots.get(row.id), roots.get(row.id) == row.merkle_root)
        for row in ledger.blocks.collect()
    ]
    assert collect_sorted_rows(merkle_root_check(spark, sample_dir)) == sorted(expected)
    assert {matches for *_, matches in expected} == {True, False}


def test_merkle_root_check_handles_empty_blocks_and_mixed_case_or_malformed_txids(
    spark, tmp_path
):
    txid = "aB" * 32
    blocks = [{"id": n, "hash": str(n), "merkle_root": txid.upper()} for n in range(3)]
    transactions = [
        {"id": 1, "block_id": 1, "txid": txid},
        {"id": 2, "block_id": 2, "txid": "ab"},
    ]
    data_dir = write_data_folder(
        tmp_path, chain_blocks=blocks, chain_transactions=transactions
    )
    assert collect_sorted_rows(merkle_root_check(spark, data_dir).drop("height")) == [
        ("0", None, False),
        ("1", txid.lower(), True),
        ("2", None, False),
    ]
