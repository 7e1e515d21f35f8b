"""Address-level analytics: balances, statements, flows, cohorts and mining rewards.

Addresses are matched exactly, and outputs with a null address are excluded. The address key can
be heavily skewed, so rows are always pre-aggregated before they are shuffled by address.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from chainframe.functions.amounts import decimal_sum
from chainframe.functions.times import utc_week
from chainframe.ledger import IS_COINBASE, Ledger
from chainframe.operators.dedupe import first_per_key
from chainframe.operators.joins import (
    SemiJoinFilter,
    lookup_join,
    count_rows_per_side,
    tiled_join,
)
from chainframe.operators.ordered import by_value, running_sums
from chainframe.scratch import materialize

HAS_ADDRESS = "address IS NOT NULL"


def get_latest_labels(labels: DataFrame) -> DataFrame:
    """Return each address's latest non-null ``owner_kind`` label and its ``labelled_at``."""
    labels_with_owner = labels.filter("owner_kind IS NOT NULL")
    return first_per_key(
        labels_with_owner, ["address"], "labelled_at DESC, label_id DESC"
    ).drop("label_id")


def compute_balances(ledger: Ledger) -> DataFrame:
    """Compute the total received, total spent and current balance of each address."""
    return (
        ledger.outputs_with_spent()
        .filter(HAS_ADDRESS)
        .groupBy("address")
        .agg(
            expr("count(*) AS output_count"),
            expr("sum(value) AS received"),
            expr("sum(IF(is_spent, value, 0)) AS spent"),
            expr("count_if(NOT is_spent) AS unspent_count"),
            expr("sum(IF(is_spent, 0, value)) AS balance"),
        )
    )


def get_richest_addresses(ledger: Ledger, limit: int = 100) -> DataFrame:
    """Return the top addresses by balance, with their share of all positive balances."""
    positive_balances = (
        compute_balances(ledger).filter("balance > 0").selectExpr("address", "balance")
    )
    total_balance = positive_balances.selectExpr(
        f"CAST({decimal_sum('balance')} AS DOUBLE)"
    ).scalar()
    top_addresses = positive_balances.orderBy(desc("balance"), "address").limit(limit)
    rank_window = "OVER (ORDER BY balance DESC, address)"
    return top_addresses.withColumn("all_holdings", total_balance).selectExpr(
        f"count(*) {rank_window} AS place",
        "address",
        "balance",
        "balance / all_holdings AS share",
        f"{decimal_sum('balance')} {rank_window} / all_holdings AS cumulative_share",
    )


def build_statements(ledger: Ledger) -> DataFrame:
    """Compute credits, debits and the running balance per address and height.

    An output is credited at its own height and debited once, at the height of its first spend.
    """
    entries = (
        ledger.output_lifetimes()
        .filter(HAS_ADDRESS)
        .selectExpr(
            "address",
            "stack(2, height, value, 0L, spent_height, 0L, value) AS (height, credited, debited)",
        )
        .filter("height IS NOT NULL")
        .groupBy("address", "height")
        .agg(expr("sum(credited) AS credited"), expr("sum(debited) AS debited"))
        .selectExpr("*", "credited - debited AS change")
    )
    return running_sums(
        by_value(entries, "height"), ["change"], "height", ["address"]
    ).selectExpr(
        "address", "height", "credited", "debited", "change_before + change AS balance"
    )


def compute_flows(ledger: Ledger, tile_size: int = 1_000) -> DataFrame:
    """Compute address-to-address flows, attributing each output to senders pro rata by input value.

    Both sides are pre-aggregated to one row per transaction and address, so the join produces
    only the pairs needed for the result. A skewed transaction, with more than ``tile_size`` rows
    on either side, is split across several tasks. This does not affect the result.
    """
    sources = ledger.sources().select("transaction_id", "address", "value")
    outputs = ledger.outputs.filter(HAS_ADDRESS).select(*sources.columns)
    row_counts = count_rows_per_side(ledger.inputs, outputs, "transaction_id")
    skewed = SemiJoinFilter(
        row_counts.filter(f"greatest(lefts, rights) > {tile_size}"), "transaction_id"
    )
    if skewed.count:
        join_sides = materialize(sources), outputs
        unskewed = _compute_payments(
            ledger, *(skewed.others(df, "transaction_id") for df in join_sides)
        )
        payments = unskewed.unionByName(
            _compute_tiled_payments(
                ledger, *map(skewed.matching, join_sides), tile_size
            )
        )
    else:
        payments = _compute_payments(ledger, sources, outputs)
    return payments.groupBy("from_address", "to_address").agg(
        expr("count(*) AS tx_count"), expr("sum(paid * share) AS flow")
    )


def _compute_payments(
    ledger: Ledger, sources: DataFrame, outputs: DataFrame
) -> DataFrame:
    """Join senders to receivers, reusing one shuffle per side for all aggregations and joins."""
    # Pin the partition count, or AQE would coalesce by input size and ignore the join fan-out.
    num_partitions = int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total_expr = (
        "CAST(sum(stake) OVER (PARTITION BY transaction_id) AS DOUBLE) AS funds"
    )
    contributions = _sum_input_contributions(
        sources.repartition(num_partitions, "transaction_id")
    ).selectExpr("*", total_expr)
    receivers = _get_receivers(outputs.repartition(num_partitions, "transaction_id"))
    return _get_senders(ledger, contributions).join(receivers, "transaction_id")


def _compute_tiled_payments(
    ledger: Ledger, sources: DataFrame, outputs: DataFrame, tile_size: int
) -> DataFrame:
    """Like ``_compute_payments``, but split each transaction across tasks to handle skew."""
    contributions = materialize(_sum_input_contributions(sources))
    input_totals = contributions.groupBy("transaction_id").agg(
        expr("CAST(sum(stake) AS DOUBLE) AS funds")
    )
    senders = _get_senders(
        ledger, lookup_join(contributions, input_totals, ["transaction_id"], "inner")
    )
    return tiled_join(senders, _get_receivers(outputs), "transaction_id", tile_size)


def _sum_input_contributions(sources: DataFrame) -> DataFrame:
    return sources.groupBy("transaction_id", "address").agg(
        expr(f"{decimal_sum('value')} AS stake")
    )


def _get_senders(ledger: Ledger, contributions: DataFrame) -> DataFrame:
    return (
        contributions.filter(f"funds > 0 AND {HAS_ADDRESS}")
        .join(ledger.txids(), "transaction_id", "left_semi")
        .selectExpr(
            "transaction_id", "address AS from_address", "stake / funds AS share"
        )
    )


def _get_receivers(outputs: DataFrame) -> DataFrame:
    paid_col = expr(f"CAST({decimal_sum('value')} AS DOUBLE) AS paid")
    return outputs.groupBy("transaction_id", expr("address AS to_address")).agg(
        paid_col
    )


def compute_cohort_retention(ledger: Ledger) -> DataFrame:
    """Compute weekly retention for address cohorts, defined by the week of first payment."""
    # The set stays small: one date per calendar week, however often the address is paid.
    active_weeks = (
        ledger.in_blocks(ledger.outputs.filter(HAS_ADDRESS))
        .groupBy("address")
        .agg(expr(f"collect_set({utc_week('timestamp')}) AS weeks"))
    )
    cohorts = (
        active_weeks.selectExpr("array_min(weeks) AS cohort_week", "weeks")
        .selectExpr("cohort_week", "explode(weeks) AS week")
        .groupBy(
            "cohort_week", expr("datediff(week, cohort_week) div 7 AS weeks_later")
        )
        .agg(expr("count(*) AS addresses"))
    )
    cohort_size = "min_by(addresses, weeks_later) OVER (PARTITION BY cohort_week)"
    return cohorts.selectExpr("*", f"addresses / {cohort_size} AS retention")


def compute_miner_rewards(ledger: Ledger) -> DataFrame:
    """Aggregate coinbase rewards per address, with each address's share of all blocks."""
    coinbase_ids = ledger.inputs.filter(IS_COINBASE).select("transaction_id").distinct()
    coinbase_locations = ledger.places().join(
        coinbase_ids, "transaction_id", "left_semi"
    )
    return (
        SemiJoinFilter(coinbase_locations, "transaction_id")
        .joined_to(ledger.outputs.filter(HAS_ADDRESS))
        .groupBy("address")
        .agg(
            expr("count(DISTINCT block_id) AS block_count"),
            expr("sum(value) AS reward"),
            expr("min(height) AS first_height"),
            expr("max(height) AS last_height"),
        )
        .withColumn("all_blocks", ledger.blocks.selectExpr("count(*)").scalar())
        .selectExpr("* EXCEPT (all_blocks)", "block_count / all_blocks AS block_share")
    )
