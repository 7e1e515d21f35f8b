"""Audits of transactions, inputs and outputs."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from chainframe.functions.amounts import decimal_sum
from chainframe.ledger import IS_COINBASE, Ledger
from chainframe.schema import FOREIGN_KEYS, LEDGER_TABLES


def find_orphan_rows(ledger: Ledger) -> DataFrame:
    """Return rows whose direct parent is missing, for each declared foreign key."""

    def find_table_orphans(child_table: str) -> DataFrame:
        foreign_key, parent_table = FOREIGN_KEYS[child_table]
        parent_ids = ledger.table(parent_table).selectExpr(f"id AS {foreign_key}")
        return (
            ledger.table(child_table)
            .join(parent_ids, foreign_key, "left_anti")
            .selectExpr(
                f"'{child_table}' AS table_name", "id", f"{foreign_key} AS parent_id"
            )
        )

    return reduce(DataFrame.union, map(find_table_orphans, FOREIGN_KEYS))


def repeated_ids(ledger: Ledger) -> DataFrame:
    """Count the duplicated ids in each table; 0 means its primary key is unique."""

    def count_duplicate_ids(table: str) -> DataFrame:
        id_counts = ledger.table(table).groupBy("id").count()
        return id_counts.selectExpr(
            f"'{table}' AS table_name", "count_if(count > 1) AS repeated_ids"
        )

    return reduce(DataFrame.union, map(count_duplicate_ids, LEDGER_TABLES))


def find_incomplete_transactions(ledger: Ledger) -> DataFrame:
    """Return transactions with no inputs, no outputs, duplicate rows or gaps in ``vout``."""
    input_stats = ledger.inputs.groupBy("transaction_id").agg(
        expr("count(*) AS input_count"),
        expr(
            "count(*) - count(DISTINCT previous_txid, previous_vout) AS repeated_inputs"
        ),
    )
    output_stats = (
        ledger.outputs.groupBy("transaction_id", "vout")
        .count()
        .groupBy("transaction_id")
        .agg(
            expr("sum(count) AS output_count"),
            expr("sum(count - 1) AS repeated_outputs"),
            expr(
                "greatest(max(vout), -1) - count_if(vout >= 0) + 1 AS missing_outputs"
            ),
        )
    )
    error_cols = ["repeated_inputs", "repeated_outputs", "missing_outputs"]
    return (
        ledger.txids()
        .join(input_stats, "transaction_id", "left")
        .join(output_stats, "transaction_id", "left")
        .selectExpr("txid", "input_count", "output_count", *error_cols)
        .fillna(0)
        .filter(
            f"input_count = 0 OR output_count = 0 OR greatest({', '.join(error_cols)}) > 0"
        )
    )


def audit_fees(ledger: Ledger) -> DataFrame:
    """Reconcile each non-coinbase transaction's stored fee with its inputs minus its outputs.

    ``verdict`` is ``unknown`` unless the transaction has both inputs and outputs and every input
    resolves to a source output. Otherwise it is ``no_fee``, ``match`` or ``mismatch``.
    """
    input_sums = (
        ledger.sources()
        .groupBy("transaction_id")
        .agg(expr("count(*) AS source_count"), expr(f"{decimal_sum('value')} AS funds"))
    )
    output_sums = ledger.outputs.groupBy("transaction_id").agg(
        expr(f"{decimal_sum('value')} AS paid")
    )
    return (
        ledger.transactions.withColumnRenamed("id", "transaction_id")
        .join(ledger.input_totals(), "transaction_id", "left")
        .filter("is_coinbase IS NOT TRUE")
        .join(input_sums, "transaction_id", "left")
        .join(output_sums, "transaction_id", "left")
        .selectExpr(
            "txid",
            "fee AS stored_fee",
            "IF(source_count = input_count, CAST(funds - paid AS BIGINT), NULL) AS computed_fee",
            """CASE WHEN computed_fee IS NULL THEN 'unknown'
                    WHEN fee IS NULL THEN 'no_fee'
                    WHEN fee = computed_fee THEN 'match'
                    ELSE 'mismatch' END AS verdict""",
        )
    )


def find_double_spends(ledger: Ledger) -> DataFrame:
    """Return outputs spent by more than one transaction, even if the output is not stored."""
    return (
        ledger.inputs.filter(f"NOT {IS_COINBASE}")
        .groupBy("previous_txid", "previous_vout")
        .agg(
            expr("count(*) AS input_count"),
            expr("count(DISTINCT transaction_id) AS spender_count"),
            expr("min(transaction_id) AS first_spender_id"),
            expr("max(transaction_id) AS last_spender_id"),
        )
        .filter("spender_count > 1")
    )
