"""The three main reports: high-fee blocks, high-value transactions and high-volume blocks.

Thresholds named ``*_above`` are exclusive, and those named ``min_*`` are inclusive. Amounts
are passed in satoshis and reported in BTC.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from chainframe.functions.amounts import (
    SATOSHIS_PER_BTC,
    mean_btc,
    percentage,
    to_btc,
    decimal_sum,
)
from chainframe.functions.times import format_epoch_seconds
from chainframe.ledger import Ledger
from chainframe.operators.joins import SemiJoinFilter, lookup_join
from chainframe.plans.analytics.blocks import (
    count_outputs_by_address,
    aggregate_block_fees,
    with_above_global_mean,
)
from chainframe.scratch import materialize_with_count

# Default reporting thresholds for transaction value and block volume.
HIGH_VALUE_THRESHOLD = 100 * SATOSHIS_PER_BTC
HIGH_VOLUME_THRESHOLD = 1_000 * SATOSHIS_PER_BTC


def high_fee_blocks(
    ledger: Ledger, transactions_above: int = 1_000, limit: int = 3
) -> DataFrame:
    """Return the latest blocks with many transactions and a mean fee above the global mean."""
    blocks = ledger.blocks.selectExpr("id AS block_id", "height", "timestamp")
    candidates = (
        aggregate_block_fees(ledger)
        .join(blocks, "block_id")
        .groupBy("height", "timestamp")
        .agg(
            *(
                expr(f"sum({name}) AS {name}")
                for name in ("tx_count", "fee_count", "fee_sum")
            )
        )
        .filter(f"tx_count > {transactions_above}")
    )
    high_fee_df = with_above_global_mean(candidates, ledger).filter("above_global_mean")
    return _limit_to_latest(high_fee_df, limit, "height", "timestamp").selectExpr(
        "height",
        f"{format_epoch_seconds('timestamp')} AS block_time",
        "tx_count",
        f"{mean_btc('fee_sum', 'fee_count')} AS avg_fee_per_block",
    )


def high_value_transactions(
    ledger: Ledger,
    once_per_input: bool = False,
    min_inputs: int = 3,
    min_outputs: int = 3,
    total_above: int = HIGH_VALUE_THRESHOLD,
    min_percentile: float = 0.9,
    limit: int = 3,
) -> DataFrame:
    """Return the largest transactions that meet the input, output, value and percentile thresholds.

    The percent rank is computed among the transactions that meet the other thresholds.
    With ``once_per_input``, the total reproduces the fan-out of joining inputs to outputs. It is
    computed as the actual total times the input count, so the pairs are never materialized.
    """
    output_totals = (
        ledger.outputs.groupBy("transaction_id")
        .agg(expr("count(*) AS output_count"), expr(f"{decimal_sum('value')} AS value"))
        .filter(f"output_count >= {min_outputs}")
    )
    input_totals = ledger.input_totals().filter(f"input_count >= {min_inputs}")
    total_expr = "value * input_count" if once_per_input else "value"
    candidates, candidate_count = materialize_with_count(
        output_totals.join(input_totals, "transaction_id")
        .filter(f"{total_expr} > {total_above}")
        .join(
            ledger.transactions.withColumnRenamed("id", "transaction_id"),
            "transaction_id",
        )
        .join(
            ledger.blocks.selectExpr("id AS block_id", "height", "timestamp"),
            "block_id",
        )
        .selectExpr("txid", f"{total_expr} AS total", "height", "timestamp")
    )
    # Only the top totals can be reported, so derive their ranks from a descending running
    # count. This avoids a global sort of the candidates.
    count_below = f"{candidate_count} - sum(count) OVER (ORDER BY total DESC)"
    top_totals = (
        candidates.groupBy("total")
        .count()
        .orderBy(desc("total"))
        .limit(limit)
        .selectExpr(
            "total", f"({count_below}) / {max(candidate_count - 1, 1)} AS percentile"
        )
        .filter(f"percentile >= {min_percentile}D")
    )
    return (
        candidates.join(top_totals, "total", "left_semi")
        .orderBy(desc("total"), "txid")
        .limit(limit)
        .selectExpr(
            "txid",
            f"{to_btc('total')} AS total_output_btc",
            "height",
            f"{format_epoch_seconds('timestamp')} AS block_time",
        )
    )


def high_volume_blocks(
    ledger: Ledger, volume_above: int = HIGH_VOLUME_THRESHOLD, limit: int | None = 3
) -> DataFrame:
    """Return the latest high-volume blocks (all if ``limit`` is None) with address reuse metrics.

    The volume covers all outputs. The other metrics cover outputs with a non-null address at that
    height, and heights with no such outputs are excluded. The average is per output, and the
    percentage is the share of outputs whose address is paid more than once at that height.

    The outputs are scanned once and aggregated by block time and by address in the same pass.
    """
    grouping_sets_expr = (
        "stack(2, timestamp, NULL, NULL, address) AS (timestamp, address)"
    )
    subtotals = (
        ledger.in_blocks(ledger.outputs)
        .selectExpr("height", "value", grouping_sets_expr)
        .filter("timestamp IS NOT NULL OR address IS NOT NULL")
        .groupBy("height", "timestamp", "address")
        .agg(expr("count(*) AS outputs"), expr(f"{decimal_sum('value')} AS value"))
    )
    # Each height's null-timestamp row holds its address totals; copy them to its other rows.
    address_metric = (
        "max(IF(timestamp IS NULL, {}, NULL)) OVER (PARTITION BY height) AS {}".format
    )
    high_volume_df = (
        subtotals.groupBy("height", "timestamp")
        .agg(
            expr("sum(value) AS value"),
            expr("count(*) AS cells"),
            expr("sum(outputs) AS outputs"),
            expr("sum(IF(outputs > 1, outputs, 0)) AS repeated"),
        )
        .selectExpr(
            "height",
            "timestamp",
            "value AS block_volume",
            address_metric("cells", "unique_addresses"),
            address_metric("value", "addressed_value"),
            address_metric("outputs", "addressed_count"),
            address_metric("repeated", "repeated_count"),
        )
        .filter(
            f"timestamp IS NOT NULL AND block_volume > {volume_above} AND addressed_count > 0"
        )
    )
    return _limit_to_latest(high_volume_df, limit, "height", "timestamp").selectExpr(
        "height",
        f"{format_epoch_seconds('timestamp')} AS block_time",
        f"{to_btc('block_volume')} AS total_volume_btc",
        "unique_addresses",
        f"{mean_btc('addressed_value', 'addressed_count')} AS avg_output_per_address_btc",
        f"{percentage('repeated_count', 'addressed_count')} AS percent_repeated_addresses",
    )


def reused_addresses(
    ledger: Ledger, volume_above: int = HIGH_VOLUME_THRESHOLD
) -> DataFrame:
    """Return the addresses paid more than once at each height with a high-volume block."""
    return (
        _get_high_volume_outputs(ledger, volume_above)
        .filter("address IS NOT NULL")
        .groupBy("height", "address")
        .agg(
            expr("count(*) AS address_count"),
            expr("count(DISTINCT transaction_id) AS tx_count"),
            expr("sum(value) AS value_sum"),
        )
        .filter("address_count > 1")
    )


def outputs_in_large_blocks(
    ledger: Ledger, volume_above: int = HIGH_VOLUME_THRESHOLD
) -> DataFrame:
    """Return the high-volume report's detail rows: outputs with an address at a reported height.

    ``address_count`` is the number of outputs paid to the same address at that height.
    """
    outputs = _get_high_volume_outputs(ledger, volume_above)
    return lookup_join(
        outputs, count_outputs_by_address(outputs), ["height", "address"], "inner"
    ).selectExpr("id AS output_id", "height", "address", "value", "address_count")


def _get_high_volume_outputs(ledger: Ledger, volume_above: int) -> DataFrame:
    """Return the outputs at heights with a high-volume block and at least one non-null address.

    Heights are selected from per-transaction aggregates, so the much larger address column is
    never shuffled for heights that are filtered out.
    """
    tx_totals = ledger.outputs.groupBy("transaction_id").agg(
        expr(f"{decimal_sum('value')} AS volume"), expr("count(address) AS addressed")
    )
    high_volume_heights = (
        ledger.in_blocks(tx_totals)
        .groupBy("height", "timestamp")
        .agg(expr("sum(volume) AS volume"), expr("sum(addressed) AS addressed"))
        .groupBy("height")
        .agg(expr(f"max(volume) > {volume_above} AND sum(addressed) > 0 AS is_large"))
        .filter("is_large")
    )
    tx_locations = lookup_join(
        ledger.places(), high_volume_heights, ["height"], "left_semi"
    )
    return SemiJoinFilter(tx_locations, "transaction_id").joined_to(ledger.outputs)


def _limit_to_latest(df: DataFrame, limit: int | None, *order_cols: str) -> DataFrame:
    return df if limit is None else df.orderBy(*map(desc, order_cols)).limit(limit)
