"""Replay recorded feeds through a streaming job, for backfills or testing."""

from pyspark.sql import DataFrame

from chainframe.scratch import new_scratch_path
from chainframe.sources.store import Snapshot, Store
from chainframe.sources.tables import read_feed, stream_feed
from chainframe.streaming.job import AVAILABLE_NOW_TRIGGER, StreamJob


def replay(
    job: StreamJob, store: Store, data_dir: str, num_batches: int = 3
) -> Snapshot:
    """Replay the job's feeds in arrival order, split into ``num_batches`` batches.

    The job is started once per batch and stops when it has caught up, so every batch after the
    first is read by a query that resumes from its checkpoint.
    """
    spark = store.spark
    input_dirs = {feed: new_scratch_path(spark, "inbox") for feed in job.feeds}
    batches = {
        feed: _split_by_id_range(read_feed(spark, data_dir, feed), num_batches)
        for feed in job.feeds
    }
    for batch_index in range(num_batches):
        for feed, input_dir in input_dirs.items():
            batches[feed][batch_index].write.mode("append").parquet(input_dir)
        streams = [
            stream_feed(spark, input_dir, feed)
            for feed, input_dir in input_dirs.items()
        ]
        job.start(store, *streams, trigger=AVAILABLE_NOW_TRIGGER).awaitTermination()
    return store.latest()


def _split_by_id_range(feed_df: DataFrame, num_splits: int) -> list[DataFrame]:
    """Split a feed into consecutive ranges of its first column, an id assigned in arrival order."""
    id_col = feed_df.columns[0]
    min_id, max_id = feed_df.selectExpr(
        f"nvl(min({id_col}), 0)", f"nvl(max({id_col}), 0)"
    ).first()
    width = (max_id - min_id) // num_splits + 1
    starts = range(min_id, min_id + num_splits * width, width)
    return [
        feed_df.filter(f"{id_col} BETWEEN {start} AND {start + width - 1}")
        for start in starts
    ]
