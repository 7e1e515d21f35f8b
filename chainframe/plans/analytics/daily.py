"""Daily time series, grouped by the block's UTC date. Rows that are not in a block are excluded."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from chainframe.functions.amounts import to_btc
from chainframe.functions.times import SECONDS_PER_DAY, utc_day
from chainframe.ledger import Ledger

DAY_EXPR = f"{utc_day('timestamp')} AS day"


def compute_daily_activity(ledger: Ledger) -> DataFrame:
    """Aggregate blocks, difficulty, transactions, fees, volume and distinct recipients per day."""
    daily_blocks = ledger.blocks.groupBy(expr(DAY_EXPR)).agg(
        expr("count(*) AS block_count"), expr("avg(difficulty) AS mean_difficulty")
    )
    daily_transactions = (
        ledger.transactions.groupBy(expr("block_id AS id"))
        .agg(expr("count(*) AS tx_count"), expr("sum(fee) AS fee_sum"))
        .join(ledger.blocks, "id")
        .groupBy(expr(DAY_EXPR))
        .agg(expr("sum(tx_count) AS tx_count"), expr("sum(fee_sum) AS fee_sum"))
    )
    daily_outputs = (
        ledger.in_blocks(ledger.outputs)
        .groupBy(expr(DAY_EXPR))
        .agg(
            expr("count(*) AS output_count"),
            expr("sum(value) AS volume"),
            expr("count(DISTINCT address) AS paid_addresses"),
        )
    )
    return (
        daily_blocks.join(daily_transactions, "day", "left")
        .join(daily_outputs, "day", "left")
        .fillna(0, ["tx_count", "fee_sum", "output_count", "volume", "paid_addresses"])
    )


def coin_days_destroyed(ledger: Ledger) -> DataFrame:
    """Compute daily coin days destroyed: the BTC spent, weighted by its age in days.

    Block timestamps are not monotonic, so negative ages are clamped to 0.
    """
    creation_times = ledger.transactions_with_blocks().selectExpr(
        "transaction_id AS source_transaction_id", "timestamp AS created"
    )
    satoshi_seconds = (
        "sum(CAST(value AS DECIMAL(20, 0)) * greatest(timestamp - created, 0))"
    )
    return (
        ledger.in_blocks(ledger.sources())
        .join(creation_times, "source_transaction_id")
        .groupBy(expr(DAY_EXPR))
        .agg(
            expr("count(*) AS input_count"),
            expr("sum(value) AS value_spent"),
            expr(f"{to_btc(satoshi_seconds)} / {SECONDS_PER_DAY} AS coin_days"),
        )
    )


def unspent_age_bands(
    ledger: Ledger, band_starts: tuple[int, ...] = (0, 1, 7, 30)
) -> DataFrame:
    """Bucket unspent outputs by age in days, as of each day that has a block.

    To avoid cross joining outputs with days, each output adds a positive delta when it enters a
    band and a negative one when it ages out or is spent. A running sum gives the daily totals.
    """
    cohorts = (
        ledger.output_lifetimes()
        .groupBy(
            expr(f"{utc_day('timestamp')} AS created"),
            expr(f"{utc_day('spent_timestamp')} AS spent"),
        )
        .agg(expr("count(*) AS outputs"), expr("sum(value) AS value"))
    )
    band_structs = ", ".join(
        f"struct({start} AS start, CAST({end} AS INT) AS end)"
        for start, end in zip(band_starts, [*band_starts[1:], "NULL"])
    )
    band_intervals = (
        cohorts.selectExpr("*", f"inline(array({band_structs}))")
        .selectExpr(
            "*", "created + start AS enters", "least(created + end, spent) AS leaves"
        )
        .filter("leaves IS NULL OR enters < leaves")
    )
    deltas = band_intervals.selectExpr(
        "start",
        "stack(2, enters, outputs, value, leaves, -outputs, -value) AS (day, outputs, value)",
        "false AS has_block",
    ).filter("day IS NOT NULL")
    block_days = (
        ledger.blocks.selectExpr(DAY_EXPR)
        .distinct()
        .selectExpr(f"explode(array({band_structs}).start)", "day", "0", "0", "true")
    )
    running_window = "OVER (PARTITION BY start ORDER BY day)"
    return (
        deltas.union(block_days)
        .groupBy("start", "day")
        .agg(
            expr("bool_or(has_block) AS has_block"),
            expr(f"sum(sum(outputs)) {running_window} AS output_count"),
            expr(f"sum(sum(value)) {running_window} AS value_held"),
        )
        .filter("has_block AND output_count > 0")
        .selectExpr(
            "day", "CAST(start AS BIGINT) AS band_from", "output_count", "value_held"
        )
    )
