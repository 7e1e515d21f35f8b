"""Base class and shared helpers for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from chainframe.operators.dedupe import first_per_key
from chainframe.scratch import materialize, materialize_with_count, scratch_scope
from chainframe.sources.keyed_table import KeyedTable
from chainframe.sources.store import PendingCommit, Snapshot, Store

FIVE_MINUTE_TRIGGER = {"processingTime": "5 minutes"}
AVAILABLE_NOW_TRIGGER = {"availableNow": True}


class StreamJob(ABC):
    """A streaming query that writes each micro-batch to a store in a single commit."""

    # Used as the name of the job's checkpoint directory.
    name: str
    # The input feeds, in the order ``prepare`` receives them.
    feeds: tuple[str, ...] = ("block_fetches",)

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Transform the input streams into the rows that ``update`` needs."""

    @abstractmethod
    def update(self, pending: PendingCommit, batch_df: DataFrame) -> None:
        """Apply one micro-batch of prepared rows. Implementations must be idempotent."""

    @abstractmethod
    def result(self, snapshot: Snapshot) -> DataFrame:
        """Read the job's results so far from a snapshot."""

    def start(
        self, store: Store, *streams: DataFrame, trigger: dict | None = None
    ) -> StreamingQuery:
        """Start or resume the job. By default it catches up, then runs every five minutes."""

        def commit_batch(batch_df: DataFrame, _batch_id: int) -> None:
            pending = store.begin()
            with scratch_scope(store.spark):
                self.update(pending, materialize(batch_df, store.spark))
            pending.commit()

        return (
            self.prepare(*streams)
            .writeStream.trigger(**(trigger or FIVE_MINUTE_TRIGGER))
            .option(
                "checkpointLocation",
                f"{store.checkpoint_folder(store.latest())}/{self.name}",
            )
            .foreachBatch(commit_batch)
            .start()
        )


def deduplicate_across_batches(
    pending: PendingCommit, seen: KeyedTable, batch_df: DataFrame, order_by: str
) -> DataFrame:
    """Return the first row by ``order_by`` for each key not yet in ``seen``.

    The result is materialized and added to ``seen``. Only the batch's own keys are looked up,
    so the cost per batch stays roughly constant as the state grows.
    """
    deduplicated_df = first_per_key(
        seen.unseen(pending, batch_df), [seen.key], order_by
    )
    new_rows_df, row_count = materialize_with_count(deduplicated_df)
    seen.add(pending, new_rows_df, row_count)
    return new_rows_df
