"""Handle chain reorganisations, where the node has switched to another branch.

The latest fetch takes precedence here: a height's *current block* is its valid fetch with the
highest ``fetch_id``. The *fork* is the highest height whose current block is stored.
"""

from pyspark.sql import DataFrame

from chainframe.ledger import IS_COINBASE, Ledger
from chainframe.operators.dedupe import first_per_key
from chainframe.operators.joins import lookup_join
from chainframe.plans.ingest.append import parse_in_full
from chainframe.plans.ingest.documents import IS_VALID, parse_fetches
from chainframe.plans.ingest.sync import (
    NEXT_HEIGHT,
    WAITING_FETCHES,
    advance_sync_progress,
    next_height,
)
from chainframe.plans.upkeep.deletion import delete_blocks, build_deletion_report
from chainframe.scratch import materialize, materialize_measuring, scratch_scope
from chainframe.sources.ledger_store import get_stored_ledger
from chainframe.sources.store import PendingCommit, Store

TRANSACTION_OUTCOMES_TABLE = "transaction_fates"

_CURRENT_BLOCK_ORDER = "reason NULLS FIRST, fetch_id DESC"


def rewind_store(store: Store, fetches: DataFrame) -> DataFrame:
    """Delete the stored blocks above the fork, so that the next sync loads the new branch.

    Nothing is deleted without a fork, or if the node has sent no block for any stored height above
    it. Returns the deleted blocks with the ``fork_height`` and the ``node_hash`` at their height.
    """
    pending_commit = store.begin()
    deleted_ledger = _delete_blocks_above_fork(pending_commit, parse_fetches(fetches))
    pending_commit.commit()
    return build_deletion_report(deleted_ledger, "fork_height", "node_hash")


def apply_reorg(store: Store, fetches: DataFrame) -> DataFrame:
    """Rewind to the fork and load the new branch in one commit. Returns each transaction's outcome.

    A txid is ``reconfirmed`` if it is in both branches and ``new`` if it is only in the new one.
    Otherwise it is ``conflicted`` if the new branch spends any of the same outpoints, and
    ``dropped`` if not. The report is also appended to the store's ``transaction_fates`` table.
    """
    pending_commit = store.begin()
    with scratch_scope(store.spark):
        staged_df = materialize(parse_in_full(fetches))
        deleted_ledger = _delete_blocks_above_fork(pending_commit, staged_df)
        start_height = next_height(pending_commit)
        _, batch = advance_sync_progress(
            pending_commit, staged_df, start_height, preference=_CURRENT_BLOCK_ORDER
        )
        batch.write(pending_commit, staged_df)
        ledger = get_stored_ledger(pending_commit)
        added_ledger = ledger.of_blocks(
            ledger.blocks.filter(f"height >= {start_height}")
        )
        report = pending_commit.append(
            TRANSACTION_OUTCOMES_TABLE,
            _classify_transaction_outcomes(deleted_ledger, added_ledger),
        )
    pending_commit.commit()
    return report


def _delete_blocks_above_fork(
    pending_commit: PendingCommit, parsed_df: DataFrame
) -> Ledger:
    headers = parsed_df.filter(IS_VALID).selectExpr(
        "fetch_id", "height", "hash AS node_hash"
    )
    current_headers = first_per_key(headers, ["height"], "fetch_id DESC")
    stored_blocks = pending_commit.table("blocks")
    refetched_blocks, (fork_height, max_refetched_height) = materialize_measuring(
        lookup_join(
            stored_blocks.select("id", "hash", "height"),
            current_headers,
            ["height"],
            "inner",
        ),
        "max(IF(hash = node_hash, height, NULL))",
        "max(height)",
    )
    has_fork = fork_height is not None and fork_height < max_refetched_height
    if has_fork:
        pending_commit.progress[NEXT_HEIGHT] = fork_height + 1
        pending_commit.drop(WAITING_FETCHES)
    stale_blocks = (
        stored_blocks.filter(f"height > {fork_height}" if has_fork else "false")
        .join(refetched_blocks.select("id", "node_hash"), "id", "left")
        .selectExpr("*", f"{fork_height or 0}L AS fork_height")
    )
    return delete_blocks(pending_commit, stale_blocks)


def _classify_transaction_outcomes(
    deleted_ledger: Ledger, added_ledger: Ledger
) -> DataFrame:
    def summarize_branch(ledger: Ledger, prefix: str) -> DataFrame:
        transactions = ledger.transactions_with_blocks()
        return transactions.join(
            ledger.output_totals(), "transaction_id", "left"
        ).selectExpr(
            "txid",
            f"height AS {prefix}_height",
            f"coalesce(total_output, 0) AS {prefix}_value",
        )

    outpoint_keys = ["previous_txid", "previous_vout"]
    new_branch_spends = added_ledger.inputs.select(*outpoint_keys).distinct()
    conflicts = (
        lookup_join(
            deleted_ledger.inputs.filter(f"NOT {IS_COINBASE}"),
            new_branch_spends,
            outpoint_keys,
            "left_semi",
        )
        .join(deleted_ledger.txids(), "transaction_id")
        .selectExpr("txid", "true AS is_conflicted")
        .distinct()
    )
    return (
        summarize_branch(deleted_ledger, "old")
        .join(summarize_branch(added_ledger, "new"), "txid", "full")
        .join(conflicts, "txid", "left")
        .selectExpr(
            "txid",
            """CASE WHEN new_height IS NOT NULL THEN nvl2(old_height, 'reconfirmed', 'new')
                    WHEN is_conflicted THEN 'conflicted' ELSE 'dropped' END AS fate""",
            "old_height",
            "new_height",
            "coalesce(new_value, old_value) AS value_sum",
        )
    )
