import pytest

from chainframe.plans.audits.rows import find_orphan_rows
from chainframe.plans.ingest import reorg
from chainframe.plans.ingest.sync import SyncRun, sync
from chainframe.sources.ledger_store import get_stored_ledger
from tests.builders import (
    PRUNED_ERROR,
    TIMEOUT_ERROR,
    block,
    make_fetches,
    make_df,
    make_transaction,
)
from tests.comparison import (
    collect_ledger_rows,
    collect_sorted_rows,
    collect_stored_heights,
)

BTC = 100_000_000
RETAINED_TX = make_transaction("kept", [("mint-0", 0)], [(3, "A")])


def create_fetches_df(store, *responses):
    return make_df(store.spark, "reorg_fetches", make_fetches(*responses))


@pytest.fixture
def chain(store):
    conflicted_tx = make_transaction("loser", [("mint-1", 0)], [(4, "B"), (1, "C")])
    sync(
        store,
        create_fetches_df(
            store, block(0), block(1), block(2, RETAINED_TX, conflicted_tx), block(3)
        ),
        tip_height=3,
    )
    return store


def test_sync_after_rewind_reinserts_deleted_keys_with_new_ids(chain):
    fetches_df = create_fetches_df(
        chain, block(0, hash="odd"), block(1), block(2), block(2, hash="new")
    )
    assert collect_sorted_rows(reorg.rewind_store(chain, fetches_df)) == [
        ("block-2", 2, 1, "new", 2, 2, 3),
        ("block-3", 3, 1, None, 1, 1, 1),
    ]
    assert collect_stored_heights(chain) == [0, 1]
    assert find_orphan_rows(get_stored_ledger(chain.latest())).isEmpty()
    assert reorg.rewind_store(chain, fetches_df).isEmpty()

    assert sync(
        chain, create_fetches_df(chain, block(2, RETAINED_TX)), tip_height=2
    ) == SyncRun(2, 3)
    stored_rows = collect_sorted_rows(
        chain.latest().table("transactions"), "id", "txid", "block_id"
    )
    assert stored_rows == [(1, "mint-0", 1), (2, "mint-1", 2), (6, "kept", 5)]


def test_rewind_is_noop_without_fork_point_or_valid_response_above_it(chain):
    for responses in ([block(2, hash="new")], [block(1), (2, TIMEOUT_ERROR), block(9)]):
        assert reorg.rewind_store(chain, create_fetches_df(chain, *responses)).isEmpty()
    assert collect_stored_heights(chain) == [0, 1, 2, 3]


def test_apply_reorg_reports_transaction_outcomes_and_is_idempotent(chain):
    replacement_tx = make_transaction("winner", [("mint-1", 0)], [(2, "D")])
    new_branch = [
        block(2, replacement_tx, make_transaction("mint-0"), hash="b2"),
        (3, PRUNED_ERROR),
        (4, PRUNED_ERROR),
    ]
    new_branch += [block(4, RETAINED_TX), block(5, hash="b2"), block(6)]
    fetches_df = create_fetches_df(chain, block(1), *new_branch)
    assert collect_sorted_rows(reorg.apply_reorg(chain, fetches_df)) == [
        ("kept", "reconfirmed", 2, 4, 3 * BTC),
        ("loser", "conflicted", 2, None, 5 * BTC),
        ("mint-3", "dropped", 3, None, 50 * BTC),
        ("winner", "new", None, 2, 2 * BTC),
    ]
    assert collect_stored_heights(chain) == [0, 1, 2, 4]
    rows_after_reorg = collect_ledger_rows(chain)
    assert reorg.apply_reorg(chain, fetches_df).isEmpty()
    assert collect_ledger_rows(chain) == rows_after_reorg
    assert chain.latest().table(reorg.TRANSACTION_OUTCOMES_TABLE).count() == 4
