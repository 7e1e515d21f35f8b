"""Jobs that write fetched blocks to a store: the initial bulk load and the incremental sync.

Each run commits its rows, quarantined records and progress atomically. Runs are idempotent: a
crashed run can simply be restarted, and rerunning a completed one adds nothing.
"""

import logging
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame

from chainframe.operators.dedupe import first_per_key
from chainframe.operators.ordered import find_first_missing
from chainframe.plans.ingest.append import AppendBatch, CandidateBlocks, parse_in_full
from chainframe.plans.ingest.documents import IS_VALID, IS_VALID_OR_PRUNED
from chainframe.plans.ingest.flatten import select_block_per_height
from chainframe.scratch import materialize, materialize_measuring, scratch_scope
from chainframe.session import compute_task_count
from chainframe.sources.ledger_store import ensure_ledger, get_stored_ledger
from chainframe.sources.node import Node, fetch_blocks
from chainframe.sources.store import PendingCommit, Snapshot, Store
from chainframe.sources.tables import read_feed
from chainframe.sources.text_files import read_fetch_files

log = logging.getLogger(__name__)

SKIPPED_HEIGHTS = "skipped_heights"
SYNC_RUNS = "sync_runs"
WAITING_FETCHES = "waiting_fetches"
# Progress key for the sync checkpoint: one past the highest stored or skipped height.
NEXT_HEIGHT = "next_height"

_FEWEST_BODY_BYTES_PER_TASK = 1 << 20
_MOST_BODY_BYTES_PER_TASK = 128 << 20


@dataclass(frozen=True)
class SyncRun:
    """Result of a sync that stored or skipped every height in ``[first_height, stopped_at)``.

    ``reason`` says why it stopped: ``caught_up``, ``unsettled`` (no valid or pruned fetch at
    ``stopped_at``) or ``repeated_hash`` (the block there has a duplicate hash).
    """

    first_height: int
    stopped_at: int
    reason: str = field(default="caught_up", compare=False)

    @property
    def advanced(self) -> bool:
        return self.stopped_at > self.first_height


def get_node_height_bounds(polls_df: DataFrame) -> tuple[int | None, int]:
    """Return the maximum tip height (or None) and the minimum prune height across node polls."""
    tip_height, prune_height = polls_df.selectExpr(
        "max(tip_height)", "coalesce(min(prune_height), 0)"
    ).first()
    return tip_height, prune_height


def next_height(snapshot: Snapshot) -> int:
    """Return the start height of the next sync: one past the highest stored or skipped height."""
    if NEXT_HEIGHT in snapshot.progress:
        return snapshot.progress[NEXT_HEIGHT]
    return get_stored_ledger(snapshot).next_height()


def load_files(store: Store, folder: str) -> None:
    """Bulk load a folder of JSON fetch files. See ``load``."""
    load(store, read_fetch_files(store.spark, folder))


def load(store: Store, fetches_df: DataFrame) -> None:
    """Select one block per height from the fetches and append it to the store.

    Intended for bulk loads, so gaps are allowed. A block is dropped if its height or hash is
    already stored, or if its hash appears at a lower height. A later sync resumes after the
    highest block.
    """
    ensure_ledger(store)
    pending_commit = store.begin()
    with scratch_scope(store.spark):
        staged_df = materialize(parse_in_full(fetches_df))
        stored_heights_df = pending_commit.table("blocks").select("height").distinct()
        new_blocks_df = select_block_per_height(staged_df).join(
            stored_heights_df, "height", "left_anti"
        )
        candidates = CandidateBlocks(pending_commit, new_blocks_df)
        candidates.additions(staged_df, candidates.without_repeats()).write(
            pending_commit, staged_df
        )
    pending_commit.progress.pop(NEXT_HEIGHT, None)
    pending_commit.commit()


def sync(
    store: Store, fetches_df: DataFrame, tip_height: int | None, prune_height: int = 0
) -> SyncRun:
    """Append the blocks from the store's next height up to the node's tip, in height order.

    Heights below ``prune_height`` and heights that the node reports as pruned are skipped. The
    run stops at the first height that has no valid or pruned fetch, or whose block hash duplicates
    a stored or earlier block. Later heights are deferred to the next run, so the store never has a
    gap that a retry could have filled.
    """
    ensure_ledger(store)
    pending_commit = store.begin()
    first_height = max(next_height(pending_commit), prune_height)
    if tip_height is None or tip_height < first_height:
        return SyncRun(first_height, first_height)
    with scratch_scope(store.spark):
        pending_df = fetches_df.filter(
            f"height BETWEEN {first_height} AND {tip_height}"
        )
        staged_df = materialize(parse_in_full(pending_df))
        run, append_batch = advance_sync_progress(
            pending_commit, staged_df, first_height, tip_height
        )
        append_batch.write(pending_commit, staged_df)
    pending_commit.commit()
    return run


def advance_sync_progress(
    pending_commit: PendingCommit,
    staged_df: DataFrame,
    first_height: int,
    last_height: int | None = None,
    preference: str = "fetch_id",
) -> tuple[SyncRun, AppendBatch]:
    """Advance the sync checkpoint over the contiguous settled heights from ``first_height``.

    A height is settled if it has a valid or pruned fetch. If it has several, the first according
    to the SQL ordering ``preference`` is used. Returns the run and the rows to append. The
    checkpoint is unchanged if the run makes no progress.
    """
    valid_or_pruned_df = staged_df.filter(
        f"{IS_VALID_OR_PRUNED} AND height >= {first_height}"
    )
    run = SyncRun(
        first_height,
        find_first_missing(valid_or_pruned_df, "height", first_height),
        "unsettled",
    )
    if last_height is not None and run.stopped_at > last_height:
        run = SyncRun(first_height, last_height + 1)
    append_batch = AppendBatch()
    if run.advanced:
        contiguous_df = valid_or_pruned_df.filter(f"height < {run.stopped_at}")
        deduped_df = first_per_key(contiguous_df, ["height"], preference)
        candidates = CandidateBlocks(pending_commit, deduped_df.filter(IS_VALID))
        if candidates.first_repeat is not None:
            run = SyncRun(first_height, candidates.first_repeat, "repeated_hash")
        height_filter = f"height < {run.stopped_at}"
        append_batch = candidates.additions(
            contiguous_df, candidates.blocks.filter(height_filter)
        )
        skipped_df = deduped_df.filter(f"NOT {IS_VALID} AND {height_filter}")
        append_batch.tables[SKIPPED_HEIGHTS] = skipped_df.selectExpr(
            "height", "fetch_id"
        )
    if run.advanced:
        pending_commit.progress[NEXT_HEIGHT] = run.stopped_at
    log.info(
        "sync from height %d stops at %d: %s", first_height, run.stopped_at, run.reason
    )
    append_batch.tables[SYNC_RUNS] = pending_commit.store.spark.sql(
        f"SELECT {pending_commit.version + 1}L AS version, {first_height}L AS first_height,"
        f" {run.stopped_at}L AS stopped_at, '{run.reason}' AS reason"
    )
    return run, append_batch


def sync_staged_batch(
    pending_commit: PendingCommit,
    batch_df: DataFrame,
    first_height: int,
    last_height: int | None = None,
) -> SyncRun:
    """Sync a batch of staged fetches that will not be redelivered.

    Fetches above an unsettled height are buffered, already parsed, in ``waiting_fetches`` until
    the gap is filled.
    """
    combined_df = batch_df
    if WAITING_FETCHES in pending_commit:
        combined_df = batch_df.unionByName(pending_commit.table(WAITING_FETCHES))
    run, append_batch = advance_sync_progress(
        pending_commit, combined_df, first_height, last_height
    )
    # While a gap remains, the backlog only grows, so append to it instead of rewriting it.
    rewrite_backlog = run.advanced or run.reason == "repeated_hash"
    if rewrite_backlog:
        pending_commit.drop(WAITING_FETCHES)
    backlog_filter = f"{IS_VALID_OR_PRUNED} AND height >= {run.stopped_at + (run.reason != 'caught_up')}"
    append_batch.tables[WAITING_FETCHES] = (
        combined_df if rewrite_backlog else batch_df
    ).filter(backlog_filter)
    append_batch.write(pending_commit, batch_df)
    return run


def sync_from_folder(store: Store, data_dir: str) -> SyncRun:
    """Sync from the ``block_fetches`` and ``node_polls`` feeds in a data directory."""
    tip_height, prune_height = get_node_height_bounds(
        read_feed(store.spark, data_dir, "node_polls")
    )
    return sync(
        store,
        read_feed(store.spark, data_dir, "block_fetches"),
        tip_height,
        prune_height,
    )


def sync_from_node(
    store: Store, node: Node, connections: int = 8, heights_per_commit: int = 10_000
) -> SyncRun:
    """Fetch and store all blocks up to a live node's current tip.

    A long catch-up commits every ``heights_per_commit`` heights to limit the work lost on failure.
    Valid blocks above a failed height are buffered and not refetched. The prune height defaults
    to 0 if it cannot be read.
    """
    tip_height = node.tip_height()
    start_height = max(next_height(ensure_ledger(store)), _get_prune_height(node))
    run = SyncRun(start_height, start_height)
    while (
        tip_height is not None
        and run.stopped_at <= tip_height
        and run.reason == "caught_up"
    ):
        first_height = run.stopped_at
        pending_commit = store.begin()
        last_height = min(first_height + heights_per_commit - 1, tip_height)
        with scratch_scope(store.spark):
            staged_df = _fetch_and_parse(
                pending_commit, node, first_height, last_height, connections
            )
            run = sync_staged_batch(
                pending_commit, staged_df, first_height, last_height
            )
        pending_commit.commit()
    return replace(run, first_height=start_height)


def _get_prune_height(node: Node) -> int:
    try:
        return node.prune_height() or 0
    except Exception as error:
        log.warning("the node's prune height is unknown and counts as 0: %s", error)
        return 0


def _fetch_and_parse(
    snapshot: Snapshot,
    node: Node,
    first_height: int,
    last_height: int,
    connections: int,
) -> DataFrame:
    """Fetch block bodies over a few connections, then repartition by data size for parsing."""
    spark = snapshot.store.spark
    buffered_heights = set()
    if WAITING_FETCHES in snapshot:
        backlog_df = snapshot.table(WAITING_FETCHES).filter(
            f"height BETWEEN {first_height} AND {last_height}"
        )
        buffered_heights = {
            height for (height,) in backlog_df.select("height").distinct().collect()
        }
    fetches_df = fetch_blocks(
        spark,
        node.block_document,
        first_height,
        last_height,
        connections,
        leave_out=buffered_heights,
    )
    raw_df, (total_bytes,) = materialize_measuring(
        fetches_df, "nvl(sum(octet_length(body)), 0)"
    )
    num_partitions = compute_task_count(
        spark, total_bytes, _FEWEST_BODY_BYTES_PER_TASK, _MOST_BODY_BYTES_PER_TASK
    )
    return materialize(parse_in_full(raw_df.repartition(num_partitions, "height")))
