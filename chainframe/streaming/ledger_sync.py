"""Incrementally sync the four ledger tables from a stream of fetches or directly from a node."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from chainframe.plans.ingest.append import parse_in_full
from chainframe.plans.ingest.sync import next_height, sync_from_node, sync_staged_batch
from chainframe.plans.upkeep.inspection import compute_block_stats
from chainframe.scratch import new_scratch_path
from chainframe.sources.ledger_store import get_stored_ledger
from chainframe.sources.node import Node, NodeError
from chainframe.sources.store import PendingCommit, Snapshot, Store
from chainframe.streaming.job import FIVE_MINUTE_TRIGGER, StreamJob

log = logging.getLogger(__name__)


class LedgerSync(StreamJob):
    """Append blocks to an existing ledger store in height order, like the batch sync.

    A stream delivers each fetch only once, so fetches above an unresolved height are parsed and
    buffered in ``waiting_fetches`` until the gap is filled.
    """

    name = "ledger_sync"

    def __init__(self, prune_height: int = 0):
        self.prune_height = prune_height

    def prepare(self, fetches_df: DataFrame) -> DataFrame:
        return parse_in_full(fetches_df)

    def update(self, pending: PendingCommit, batch_df: DataFrame) -> None:
        sync_staged_batch(
            pending, batch_df, max(next_height(pending), self.prune_height)
        )

    def result(self, snapshot: Snapshot) -> DataFrame:
        return compute_block_stats(get_stored_ledger(snapshot))


def start_node_sync(
    store: Store, node: Node, trigger: dict | None = None
) -> StreamingQuery:
    """Sync from a node immediately, then poll it on each trigger (every five minutes by default).

    The store tracks sync progress, so the stream acts only as a timer and its checkpoint is
    disposable. If the node is unreachable, the sync is retried on the next trigger.
    """

    def poll_node(_tick_df: DataFrame, _batch_id: int) -> None:
        try:
            sync_from_node(store, node)
        except (OSError, NodeError) as error:
            log.warning("the node did not answer: %s", error)

    ticks_df = (
        store.spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
    )
    return (
        ticks_df.writeStream.option(
            "checkpointLocation", new_scratch_path(store.spark, "beats")
        )
        .trigger(**(trigger or FIVE_MINUTE_TRIGGER))
        .foreachBatch(poll_node)
        .start()
    )
