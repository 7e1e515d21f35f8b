"""Tests for streaming job state across micro-batches and restarts."""

from itertools import count

import pyarrow.parquet as pq
import pytest

from chainframe.plans.ingest.sync import WAITING_FETCHES
from chainframe.scratch import materialize
from chainframe.sources.ledger_store import attach_ledger, create_ledger
from chainframe.sources.tables import read_feed, stream_feed
from chainframe.streaming.job import AVAILABLE_NOW_TRIGGER
from chainframe.streaming.ledger_sync import LedgerSync
from chainframe.streaming.replies import QuestionReplies
from chainframe.streaming.totals import AddressReuse, FetchHealth, HourlyVolume
from chainframe.streaming.transactions import (
    LabelledPayments,
    LargeTransferAlerts,
    SpendMatches,
)
from tests.builders import (
    TIMEOUT_ERROR,
    make_arrow_table,
    block,
    make_fetches,
    make_transaction,
)
from tests.comparison import collect_sorted_rows, collect_stored_heights


@pytest.fixture
def deliver(spark, store, tmp_path):
    """Return a helper that writes responses to a new source file and runs a job on all available data."""
    source_dir = tmp_path / "inbox"
    first_ids = count(step=100)
    source_dir.mkdir()

    def write_and_process(job, *responses):
        first_id = next(first_ids)
        arrow_table = make_arrow_table(
            "block_fetches", make_fetches(*responses, first_id=first_id)
        )
        pq.write_table(arrow_table, source_dir / f"{first_id}.parquet")
        stream_df = stream_feed(spark, str(source_dir), "block_fetches")
        job.start(store, stream_df, trigger=AVAILABLE_NOW_TRIGGER).awaitTermination()
        return store.latest()

    return write_and_process


def test_blocks_after_height_gap_are_buffered_across_restarts(store, deliver):
    create_ledger(store)
    deliver(LedgerSync(), block(0), (1, TIMEOUT_ERROR), block(2))
    buffered_df = deliver(LedgerSync(), block(2, hash="rival"), block(4)).table(
        WAITING_FETCHES
    )
    assert collect_stored_heights(store) == [0]
    assert collect_sorted_rows(buffered_df, "height") == [(2,), (2,), (4,)]

    snapshot = deliver(LedgerSync(), block(1), block(0, hash="late rival"))
    assert collect_sorted_rows(snapshot.table("blocks"), "id", "hash") == [
        (1, "block-0"),
        (2, "block-1"),
        (3, "block-2"),
    ]
    assert collect_sorted_rows(snapshot.table(WAITING_FETCHES), "height") == [(4,)]
    assert collect_sorted_rows(snapshot.table("quarantine"), "height", "reason") == [
        (1, "fetch_error")
    ]


def test_recreated_store_replays_stream_from_start(store, deliver):
    create_ledger(store)
    deliver(LedgerSync(), block(0))
    create_ledger(store)
    deliver(LedgerSync(), block(1))
    assert collect_stored_heights(store) == [0, 1]
    assert sum("/checkpoints/" in folder for folder in store.unused_folders()) == 1


def test_spend_is_matched_to_late_arriving_output(deliver):
    job = SpendMatches()
    first_snapshot = deliver(job, block(9, make_transaction("spender", [("maker", 1)])))
    assert collect_sorted_rows(job.result(first_snapshot)) == []
    assert collect_sorted_rows(job.waiting.read(first_snapshot), "txid") == [
        ("spender",)
    ]
    second_snapshot = deliver(
        job, block(4, make_transaction("maker", pays=[(1, "A"), (2, "B")]))
    )
    assert collect_sorted_rows(job.result(second_snapshot)) == [
        ("spender", 0, "maker", 1, 200_000_000, 5)
    ]
    assert job.waiting.read(second_snapshot).isEmpty()


@pytest.mark.parametrize(
    "kind",
    [
        LedgerSync,
        HourlyVolume,
        AddressReuse,
        FetchHealth,
        LargeTransferAlerts,
        LabelledPayments,
        SpendMatches,
        QuestionReplies,
    ],
)
def test_replaying_committed_batch_is_idempotent(spark, store, messy_dir, kind):
    labels_df = read_feed(spark, messy_dir, "address_labels")
    job = kind(labels_df) if kind is LabelledPayments else kind()
    batch_df = materialize(
        job.prepare(*(read_feed(spark, messy_dir, feed) for feed in job.feeds))
    )
    attach_ledger(store, messy_dir)
    results = []
    for _ in range(2):
        pending = store.begin()
        job.update(pending, batch_df)
        results.append(collect_sorted_rows(job.result(pending.commit())))
    assert results[0] and results[0] == results[1]
