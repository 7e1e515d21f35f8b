"""Metrics per block or height: fees, volume, address reuse and timing."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from chainframe.functions.amounts import decimal_sum
from chainframe.ledger import Ledger
from chainframe.operators.ordered import by_range, running_sums, add_trailing_aggregates

# Nodes validate a block's timestamp against the median of this many preceding blocks.
MEDIAN_TIME_BLOCKS = 11

MEAN_FEE = "try_divide(CAST(fee_sum AS DOUBLE), fee_count)"


def aggregate_block_fees(ledger: Ledger) -> DataFrame:
    """Aggregate ``tx_count`` and the count and sum of non-null fees per referenced ``block_id``."""
    return ledger.transactions.groupBy("block_id").agg(
        expr("count(*) AS tx_count"),
        expr("count(fee) AS fee_count"),
        expr(f"{decimal_sum('fee')} AS fee_sum"),
    )


def aggregate_global_fees(ledger: Ledger) -> DataFrame:
    """Return one row with the count, sum and mean of all non-null fees, in a block or not."""
    return ledger.transactions.selectExpr(
        "count(fee) AS fee_count", f"{decimal_sum('fee')} AS fee_sum"
    ).selectExpr("*", f"{MEAN_FEE} AS mean_fee")


def with_above_global_mean(fees: DataFrame, ledger: Ledger) -> DataFrame:
    """Add a flag for whether ``fee_sum / fee_count`` exceeds the global mean fee.

    The two fractions are cross-multiplied so that rounding errors cannot affect the comparison.
    """
    global_fees = aggregate_global_fees(ledger).selectExpr("struct(fee_sum, fee_count)")
    is_above_mean = "fee_sum * overall.fee_count > overall.fee_sum * fee_count"
    return fees.withColumn("overall", global_fees.scalar()).selectExpr(
        "* EXCEPT (overall)", f"coalesce({is_above_mean}, false) AS above_global_mean"
    )


def compute_fee_stats(ledger: Ledger) -> DataFrame:
    """Compute each block's transaction count and fees, compared with the global mean fee."""
    blocks = ledger.blocks.selectExpr("id AS block_id", "height")
    fees = blocks.join(aggregate_block_fees(ledger), "block_id", "left")
    return with_above_global_mean(fees, ledger).selectExpr(
        "block_id",
        "height",
        "coalesce(tx_count, 0) AS tx_count",
        "CAST(coalesce(fee_sum, 0) AS BIGINT) AS fee_sum",
        f"{MEAN_FEE} AS mean_fee",
        "above_global_mean",
    )


def compute_fee_rate_percentiles(
    ledger: Ledger, percentiles: tuple[int, ...] = (10, 50, 90)
) -> DataFrame:
    """Compute exact nearest-rank fee rate percentiles per block, in satoshis per vbyte.

    ``percentile_disc`` would hold all of a block's rates in one buffer. Instead, this counts each
    distinct rate and finds ranks with a range-partitioned running sum, so it scales to any block.
    """
    rate_counts = (
        ledger.transactions.filter("fee > 0 AND weight > 0")
        .groupBy("block_id", expr("4D * fee / weight AS rate"))
        .agg(expr("count(*) AS paying"))
    )
    cumulative_counts = running_sums(
        by_range(rate_counts, "block_id", "rate"), ["paying"], "rate", ["block_id"]
    )
    reaches_rank = "100 * (paying_before + paying) >= paying_overall"
    block_percentiles = cumulative_counts.groupBy("block_id").agg(
        expr("sum(paying) AS paying_count"),
        *(
            expr(f"min(rate) FILTER (WHERE {reaches_rank} * {p}) AS p{p}")
            for p in percentiles
        ),
    )
    return ledger.blocks.selectExpr("id AS block_id", "height").join(
        block_percentiles, "block_id"
    )


def count_outputs_by_address(outputs: DataFrame) -> DataFrame:
    """Count and sum outputs per ``height`` and ``address``; null addresses form their own group."""
    return outputs.groupBy("height", "address").agg(
        expr("count(*) AS address_count"), expr(f"{decimal_sum('value')} AS value_sum")
    )


def address_reuse(outputs: DataFrame) -> DataFrame:
    """Compute exact output counts and sums per ``height`` in a single pass.

    ``output_count`` and ``volume`` cover all outputs; the other columns exclude null addresses.
    ``repeated_count`` counts the outputs whose address is paid more than once at that height.
    """
    has_address = "address IS NOT NULL"
    is_reused = "address IS NOT NULL AND address_count > 1"
    return (
        count_outputs_by_address(outputs)
        .groupBy("height")
        .agg(
            expr("sum(address_count) AS output_count"),
            expr("sum(value_sum) AS volume"),
            expr("count(address) AS unique_addresses"),
            expr(f"sum(IF({has_address}, address_count, 0)) AS addressed_count"),
            expr(f"sum(IF({has_address}, value_sum, 0)) AS addressed_value"),
            expr(f"sum(IF({is_reused}, address_count, 0)) AS repeated_count"),
        )
    )


def compute_volume_and_reuse(ledger: Ledger) -> DataFrame:
    """Compute volume, distinct addresses and reuse rate per height, combining competing blocks."""
    return address_reuse(ledger.in_blocks(ledger.outputs)).selectExpr(
        "height",
        "output_count",
        "CAST(volume AS BIGINT) AS volume",
        "unique_addresses",
        "try_divide(CAST(addressed_value AS DOUBLE), addressed_count) AS mean_addressed_value",
        "try_divide(100 * repeated_count, addressed_count) AS percent_repeated",
    )


def compute_block_intervals(ledger: Ledger) -> DataFrame:
    """Compute seconds since the previous height and the median time of the preceding 11 heights.

    Each height uses its block with the lowest id. Missing heights shrink the window, and the
    upper median is used when the window has an even number of timestamps.
    """
    block_times = ledger.blocks.groupBy("height").agg(
        expr("min_by(timestamp, id) AS timestamp")
    )
    aggregates = {
        "previous": ("max(timestamp)", 1),
        "recent": ("collect_list(timestamp)", MEDIAN_TIME_BLOCKS),
    }
    return add_trailing_aggregates(block_times, "height", aggregates).selectExpr(
        "height",
        "timestamp - previous AS interval_seconds",
        "get(sort_array(recent), shiftright(size(recent), 1)) AS median_time_past",
    )
