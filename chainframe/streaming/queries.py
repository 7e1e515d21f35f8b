"""Queries that replay a data directory's feeds through the streaming jobs into a scratch store."""

from pyspark.sql import DataFrame, SparkSession

from chainframe.plans.ingest.sync import next_height
from chainframe.plans.upkeep.inspection import compute_block_stats_from_height
from chainframe.sources.ledger_store import (
    create_scratch_ledger_store,
    get_stored_ledger,
)
from chainframe.sources.store import Store
from chainframe.sources.tables import read_feed
from chainframe.streaming.job import StreamJob
from chainframe.streaming.ledger_sync import LedgerSync
from chainframe.streaming.replay import replay
from chainframe.streaming.replies import QuestionReplies
from chainframe.streaming.totals import AddressReuse, FetchHealth, HourlyVolume
from chainframe.streaming.transactions import (
    LabelledPayments,
    LargeTransferAlerts,
    SpendMatches,
)


def stream_sync_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statistics for each block that the streaming sync appended to the ledger."""
    store = create_scratch_ledger_store(spark, data_dir)
    first_height = next_height(store.latest())
    return compute_block_stats_from_height(
        get_stored_ledger(replay(LedgerSync(), store, data_dir)), first_height
    )


def stream_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate blocks, transactions, fees and volume per hour of block time."""
    return _replay_and_get_result(HourlyVolume(), spark, data_dir)


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count attempts, pruned responses and failures in one-hour windows sliding by 15 minutes."""
    return _replay_and_get_result(FetchHealth(), spark, data_dir)


def stream_large_transfer_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per transaction with many inputs and outputs that moves over 100 BTC."""
    return _replay_and_get_result(LargeTransferAlerts(), spark, data_dir)


def stream_address_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the addresses that received payments at two or more block heights."""
    return _replay_and_get_result(AddressReuse(), spark, data_dir)


def stream_labelled_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every payment to an address with a known owner."""
    job = LabelledPayments(read_feed(spark, data_dir, "address_labels"))
    return _replay_and_get_result(job, spark, data_dir)


def stream_spend_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each streamed input to the streamed output that it spends."""
    return _replay_and_get_result(SpendMatches(), spark, data_dir)


def stream_question_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reply outcome and latency for each question, with a ten-minute timeout."""
    return _replay_and_get_result(QuestionReplies(), spark, data_dir)


def _replay_and_get_result(
    job: StreamJob, spark: SparkSession, data_dir: str
) -> DataFrame:
    return job.result(replay(job, Store.scratch(spark), data_dir))
