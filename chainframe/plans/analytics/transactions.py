"""Transaction- and input-level analytics: totals, percent rank, shape and input resolution."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from chainframe.functions.amounts import to_btc
from chainframe.functions.times import format_epoch_seconds
from chainframe.ledger import IS_COINBASE, Ledger
from chainframe.operators.ordered import by_range, running_sums


def denormalize_transactions(ledger: Ledger) -> DataFrame:
    """Return transactions joined to their blocks, with formatted block times and fees in BTC."""
    return ledger.transactions_with_blocks().selectExpr(
        "txid",
        "height",
        f"{format_epoch_seconds('timestamp')} AS block_time",
        "size",
        "weight",
        f"{to_btc('fee')} AS fee_btc",
    )


def denormalize_outputs(ledger: Ledger) -> DataFrame:
    """Return outputs joined to their transactions and blocks, with values in BTC."""
    return ledger.outputs.join(
        ledger.transactions_with_blocks(), "transaction_id"
    ).selectExpr(
        "id AS output_id",
        "txid",
        "vout",
        "height",
        f"{format_epoch_seconds('timestamp')} AS block_time",
        "address",
        f"{to_btc('value')} AS value_btc",
    )


def compute_io_totals(ledger: Ledger) -> DataFrame:
    """Return each transaction's input and output counts, total output and largest output."""
    return ledger.transaction_totals().selectExpr(
        "txid", "input_count", "output_count", "total_output", "largest_output"
    )


def compute_output_totals(ledger: Ledger) -> DataFrame:
    """Return ``txid`` and ``total_output`` for every stored transaction that has outputs."""
    totals = ledger.txids().join(ledger.output_totals(), "transaction_id")
    return totals.selectExpr("txid", "total_output")


def compute_value_percent_rank(ledger: Ledger) -> DataFrame:
    """Compute the exact percent rank of each transaction by total output value.

    The built-in ``percent_rank`` would sort the whole ledger in a single task. Instead, a running
    count over the distinct totals gives the fraction of other transactions with a smaller total.
    """
    totals = compute_output_totals(ledger)
    value_counts = totals.groupBy("total_output").agg(expr("count(*) AS tied"))
    ranks = running_sums(
        by_range(value_counts, "total_output"), ["tied"], "total_output"
    ).selectExpr(
        "total_output",
        "tied_before / greatest(tied_overall - 1, 1) AS value_percentile",
    )
    return totals.join(ranks, "total_output").selectExpr(
        "txid", "total_output", "value_percentile"
    )


def classify_shapes(ledger: Ledger, min_count: int = 3) -> DataFrame:
    """Classify each transaction's shape by its input, output and equal-value output counts.

    ``equal_outputs`` is the largest number of outputs with the same positive value. A high count
    indicates a mixing transaction.
    """
    output_stats = (
        ledger.outputs.groupBy("transaction_id", "value")
        .count()
        .groupBy("transaction_id")
        .agg(
            expr("sum(count) AS output_count"),
            expr("max(IF(value > 0, count, 0)) AS equal_outputs"),
        )
    )
    return (
        ledger.txids()
        .join(ledger.input_totals(), "transaction_id", "left")
        .join(output_stats, "transaction_id", "left")
        .selectExpr(
            "txid",
            "coalesce(equal_outputs, 0) AS equal_outputs",
            f"""CASE WHEN is_coinbase THEN 'coinbase'
                     WHEN input_count IS NULL OR output_count IS NULL THEN 'incomplete'
                     WHEN input_count >= {min_count} AND equal_outputs >= {min_count} THEN 'mix'
                     WHEN input_count >= {min_count} AND output_count >= {min_count} THEN 'many_to_many'
                     WHEN input_count >= {min_count} THEN 'consolidation'
                     WHEN output_count >= {min_count} THEN 'batch'
                     ELSE 'simple' END AS shape""",
        )
    )


def classify_inputs(ledger: Ledger) -> DataFrame:
    """Classify each input as ``coinbase``, ``unknown`` or ``resolved`` (with its spent output)."""
    inputs = ledger.inputs.withColumnRenamed("id", "input_id")
    coinbase_inputs = inputs.filter(IS_COINBASE).selectExpr(
        "input_id", "transaction_id", "'coinbase' AS status"
    )
    non_coinbase_inputs = ledger.sources("left")
    return non_coinbase_inputs.selectExpr(
        "input_id",
        "transaction_id",
        "nvl2(output_id, 'resolved', 'unknown') AS status",
        "output_id",
        "value",
        "address",
    ).unionByName(coinbase_inputs, allowMissingColumns=True)
