"""Streaming aggregations: hourly volume, address reuse and node fetch health."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, window

from chainframe.functions.amounts import list_sum
from chainframe.functions.times import (
    hour_start,
    format_timestamp,
    format_epoch_seconds,
)
from chainframe.plans.ingest.documents import IS_PRUNED_ERROR, IS_VALID, parse_fetches
from chainframe.sources.keyed_table import KeyedTable
from chainframe.sources.merged_table import MergedTable
from chainframe.sources.store import PendingCommit, Snapshot
from chainframe.streaming.job import StreamJob, deduplicate_across_batches


class HourlyVolume(StreamJob):
    """Aggregate blocks, transactions, fees and volume by block hour, deduplicating by height."""

    name = "hourly_volume"
    counted = KeyedTable("hourly_volume_heights", "height", "height bigint")
    hours = MergedTable.of_aggregates(
        name,
        "hour_start",
        block_count="sum",
        tx_count="sum",
        fee_sum="sum",
        value_sum="sum",
    )

    def prepare(self, fetches_df: DataFrame) -> DataFrame:
        blocks_df = parse_fetches(fetches_df, "transactions", "total_output").filter(
            IS_VALID
        )
        return blocks_df.selectExpr(
            "fetch_id",
            "height",
            f"{format_epoch_seconds(hour_start('timestamp'))} AS hour_start",
            "1L AS block_count",
            "coalesce(array_size(transactions), 0L) AS tx_count",
            f"{list_sum('transactions.fee')} AS fee_sum",
            f"{list_sum('total_output')} AS value_sum",
        )

    def update(self, pending: PendingCommit, batch_df: DataFrame) -> None:
        blocks_df = deduplicate_across_batches(
            pending, self.counted, batch_df, "fetch_id"
        )
        self.hours.merge(pending, blocks_df.drop("fetch_id", "height"))

    def result(self, snapshot: Snapshot) -> DataFrame:
        return self.hours.read(snapshot)


class AddressReuse(StreamJob):
    """Find addresses paid at more than one block height, deduplicating blocks by height."""

    name = "address_reuse"
    counted = KeyedTable("address_reuse_heights", "height", "height bigint")
    # Each height is processed in exactly one batch, so distinct height counts are additive.
    addresses = MergedTable.of_aggregates(
        name,
        "address",
        height_count="sum",
        first_height="min",
        last_height="max",
        output_count="sum",
        received="sum",
    )

    def prepare(self, fetches_df: DataFrame) -> DataFrame:
        blocks_df = parse_fetches(fetches_df, "payments").filter(IS_VALID)
        payments_expr = "flatten(array_compact(payments)) AS payments"
        return blocks_df.selectExpr("fetch_id", "height", payments_expr)

    def update(self, pending: PendingCommit, batch_df: DataFrame) -> None:
        blocks_df = deduplicate_across_batches(
            pending, self.counted, batch_df, "fetch_id"
        )
        address_totals_df = (
            blocks_df.selectExpr("height", "inline(payments)")
            .filter("address IS NOT NULL")
            .groupBy("address")
            .agg(
                expr("count(DISTINCT height) AS height_count"),
                expr("min(height) AS first_height"),
                expr("max(height) AS last_height"),
                expr("count(*) AS output_count"),
                expr("sum(value) AS received"),
            )
        )
        self.addresses.merge(pending, address_totals_df)

    def result(self, snapshot: Snapshot) -> DataFrame:
        return self.addresses.read(snapshot).filter("height_count > 1")


class FetchHealth(StreamJob):
    """Count attempts, pruned responses and failures in sliding windows over ``fetched_at``."""

    name = "fetch_health"
    counted = KeyedTable("fetch_health_ids", "fetch_id", "fetch_id bigint")
    windows = MergedTable.of_aggregates(
        name,
        "window_start",
        attempts="sum",
        pruned="sum",
        failed="sum",
        highest_height="max",
    )

    def __init__(
        self, window_duration: str = "1 hour", slide_duration: str = "15 minutes"
    ):
        self.length = window_duration
        self.slide = slide_duration

    def prepare(self, fetches_df: DataFrame) -> DataFrame:
        return fetches_df.drop("body")

    def update(self, pending: PendingCommit, batch_df: DataFrame) -> None:
        counts_df = (
            deduplicate_across_batches(pending, self.counted, batch_df, "fetched_at")
            .groupBy(window("fetched_at", self.length, self.slide))
            .agg(
                expr("count(*) AS attempts"),
                expr(f"count_if({IS_PRUNED_ERROR}) AS pruned"),
                expr(f"count_if(NOT {IS_PRUNED_ERROR}) AS failed"),
                expr("max(IF(error IS NULL, height, NULL)) AS highest_height"),
            )
            .selectExpr(
                f"{format_timestamp('window.start')} AS window_start",
                "* EXCEPT (window)",
            )
        )
        self.windows.merge(pending, counts_df)

    def result(self, snapshot: Snapshot) -> DataFrame:
        return self.windows.read(snapshot)
