import json

import pytest

from chainframe.plans.audits.rows import find_orphan_rows, repeated_ids
from chainframe.plans.ingest.queries import sync_new_blocks
from chainframe.plans.ingest.sync import (
    SyncRun,
    load,
    load_files,
    next_height,
    sync,
    sync_from_folder,
)
from chainframe.plans.upkeep.inspection import compute_block_stats
from chainframe.schema import LEDGER_TABLES, ledger_columns
from chainframe.sources.ledger_store import (
    attach_ledger,
    create_scratch_ledger_store,
    get_stored_ledger,
)
from chainframe.sources.store import PendingCommit
from chainframe.sources.tables import read_feed, read_ledger
from tests.builders import (
    PRUNED_ERROR,
    TIMEOUT_ERROR,
    block,
    make_fetches,
    make_df,
    make_transaction,
    write_data_folder,
)
from tests.comparison import (
    collect_ledger_rows,
    collect_sorted_rows,
    collect_stored_heights,
)
from tests.messy import MAX_HEIGHT


def run(store, responses, tip, prune=0, first_id=1):
    fetches_df = make_df(
        store.spark, "block_fetches", make_fetches(*responses, first_id=first_id)
    )
    return sync(store, fetches_df, tip, prune)


def test_sync_stores_block_with_all_columns(store):
    spend_tx = make_transaction(
        "spend", [("old", 3)], [(0.29, "A"), (1e-08, None)], fee=0.00001
    )
    run(store, [block(0, make_transaction("mint"), spend_tx)], tip=0)
    header = (
        "block-0",
        0,
        1,
        1_700_000_000,
        1000,
        4000,
        "root",
        2**32 - 1,
        "17034219",
        1.5,
    )
    assert collect_ledger_rows(store) == {
        "blocks": [(1, *header, "block--1", None)],
        "transactions": [
            (1, "mint", 1, 2, 200, 800, 0),
            (2, "spend", 1, 2, 200, 800, 1000),
        ],
        "inputs": [
            (1, 1, "", 0, 0, "{}"),
            (2, 2, "old", 3, 2**32 - 1, '{"asm":"","hex":""}'),
        ],
        "outputs": [
            (1, 2, 0, 29_000_000, '{"addresses":["A"]}', "A"),
            (2, 2, 1, 1, "{}", None),
        ],
    }
    tables = {name: store.latest().table(name) for name in LEDGER_TABLES}
    assert all(df.columns == ledger_columns(name) for name, df in tables.items())
    (load_time,) = {row.created_at for df in tables.values() for row in df.collect()}
    assert load_time is not None


def test_sync_skips_pruned_heights_and_stops_at_fetch_error(store):
    responses = [
        block(0),
        block(1),
        (2, PRUNED_ERROR),
        block(2),
        block(3),
        (4, TIMEOUT_ERROR),
        block(5),
    ]
    assert run(store, responses, tip=5, prune=1) == SyncRun(
        first_height=1, stopped_at=4
    )
    assert collect_stored_heights(store) == [1, 3]

    assert run(store, [*responses, block(4), block(6)], tip=5) == SyncRun(4, 6)
    assert collect_stored_heights(store) == [1, 3, 4, 5]
    assert collect_sorted_rows(store.latest().table("skipped_heights"), "height") == [
        (2,)
    ]
    quarantine_df = store.latest().table("quarantine")
    assert collect_sorted_rows(quarantine_df, "height", "reason") == [
        (2, "pruned"),
        (4, "fetch_error"),
    ]


def test_sync_with_no_resolved_heights_does_not_advance_progress(store):
    run(store, [block(0), block(1)], tip=1)
    assert not run(
        store, [(100, TIMEOUT_ERROR)], tip=100, prune=100, first_id=10
    ).advanced
    assert run(store, [block(2), block(3)], tip=3, first_id=20) == SyncRun(2, 4)
    assert collect_sorted_rows(store.latest().table("sync_runs").drop("version")) == [
        (0, 2, "caught_up"),
        (2, 4, "caught_up"),
        (100, 100, "unsettled"),
    ]


def test_duplicate_hash_stops_sync_and_is_skipped_by_load(store):
    duplicate_block = block(1, hash="block-0")
    for first_height in (0, 1):
        sync_run = run(store, [block(0), duplicate_block, block(2)], tip=2)
        assert (sync_run, sync_run.reason) == (
            SyncRun(first_height, 1),
            "repeated_hash",
        )
    assert [len(rows) for rows in collect_ledger_rows(store).values()] == [1, 1, 1, 1]

    rows = make_fetches(duplicate_block, block(2), block(3, hash="block-2"))
    load(store, make_df(store.spark, "block_fetches", rows))
    assert collect_stored_heights(store) == [0, 2]


def test_incremental_sync_does_not_read_ledger_tables(store, monkeypatch):
    run(store, [block(0, make_transaction("old"))], tip=0)
    tables_read = []
    original_table = PendingCommit.table
    monkeypatch.setattr(
        PendingCommit,
        "table",
        lambda self, name: tables_read.append(name) or original_table(self, name),
    )
    run(store, [block(1, make_transaction("old"), make_transaction("new"))], tip=1)
    assert not set(tables_read) & set(LEDGER_TABLES)
    assert collect_sorted_rows(store.latest().table("transactions"), "txid") == [
        ("new",),
        ("old",),
    ]


def test_sync_without_tip_height_is_noop(store):
    assert not run(store, [block(0)], tip=None).advanced
    assert collect_stored_heights(store) == []


@pytest.mark.parametrize("failing_table", ["blocks", "outputs"])
def test_failure_between_table_writes_commits_nothing_and_can_be_retried(
    store, monkeypatch, failing_table
):
    responses = [block(0), block(1)]
    run(store, responses, tip=0)
    rows_before = collect_ledger_rows(store)
    original_append = PendingCommit.append

    def failing_append(self, name, df):
        if name == failing_table:
            raise OSError("disk full")
        return original_append(self, name, df)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(PendingCommit, "append", failing_append)
        run(store, responses, tip=1)
    assert store.unused_folders()
    assert collect_ledger_rows(store) == rows_before

    run(store, responses, tip=1)
    assert all(
        [row[0] for row in rows] == [1, 2]
        for rows in collect_ledger_rows(store).values()
    )


def test_incremental_syncs_match_single_sync_and_leave_orphan_rows_unmatched(
    spark, store, messy_dir, monkeypatch
):
    attach_ledger(store, messy_dir)
    with monkeypatch.context() as patch:
        patch.setattr("chainframe.plans.ingest.append._MOST_IDS_TO_BROADCAST", 0)
        sync_from_folder(store, messy_dir)
    incremental_store = create_scratch_ledger_store(spark, messy_dir)
    feed_name = "block_fetches"
    for tip in (9, 28, 28):
        sync(
            incremental_store,
            read_feed(spark, messy_dir, feed_name),
            MAX_HEIGHT + tip,
            MAX_HEIGHT + 3,
        )
    assert collect_ledger_rows(incremental_store) == collect_ledger_rows(store)

    synced_ledger = get_stored_ledger(store.latest())
    assert collect_sorted_rows(find_orphan_rows(synced_ledger)) == collect_sorted_rows(
        find_orphan_rows(read_ledger(spark, messy_dir))
    )
    assert (
        collect_sorted_rows(repeated_ids(synced_ledger), "repeated_ids") == [(0,)] * 4
    )


def test_sync_returns_only_new_blocks_when_old_files_are_compacted(
    store, monkeypatch, tmp_path
):
    monkeypatch.setattr("chainframe.sources.store.MAX_SMALL_PARTS", 2)
    run(store, [block(0)], tip=0)
    feeds = {"block_fetches": make_fetches(block(1)), "node_polls": [{"tip_height": 1}]}
    new_blocks_df = sync_new_blocks(
        store.spark, write_data_folder(tmp_path / "store", **feeds)
    )
    assert collect_sorted_rows(new_blocks_df, "height", "tx_count") == [(1, 1)]


def test_load_files_allows_height_gaps_and_quarantines_malformed_lines(store, tmp_path):
    shared_tx = make_transaction("shared", pays=[(1, "A")], fee=0.5)
    rows = make_fetches(
        block(7, shared_tx),
        block(2, shared_tx),
        block(2, hash="rival"),
        block(3, bits=None),
    )
    # The last line simulates a file truncated mid-write.
    lines = [json.dumps(row, default=str) for row in rows] + [
        "",
        '{"fetch_id": 9, "hei',
    ]
    (tmp_path / "files").mkdir()
    for name in ("a.json", "b.json"):
        (tmp_path / "files" / name).write_text("\n".join(lines))

    for _ in range(2):
        load_files(store, str(tmp_path / "files"))
        assert collect_sorted_rows(
            compute_block_stats(get_stored_ledger(store.latest()))
        ) == [
            (2, "block-2", 1, 1, 1, 50_000_000, 100_000_000),
            (7, "block-7", 0, 0, 0, 0, 0),
        ]
        assert collect_sorted_rows(
            store.latest().table("quarantine"), "reason", "body"
        ) == [
            ("block_field", rows[3]["body"]),
            ("fetch_error", lines[-1]),
        ]
    assert next_height(store.latest()) == 8
