"""Ledger inspection: status, block statistics, column profiles and CSV export."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from chainframe.ledger import Ledger
from chainframe.schema import LEDGER_TABLES, Field, ledger_columns
from chainframe.sources.text_files import write_csv


def status(ledger: Ledger) -> DataFrame:
    """Return one row with the block and transaction counts and the maximum block height."""
    heights = ledger.blocks.select("height").union(
        ledger.transactions.selectExpr("NULL")
    )
    return heights.selectExpr(
        "count(height) AS block_count",
        "count(*) - count(height) AS transaction_count",
        "count(*) > 0 AS has_data",
        "max(height) AS last_synced_height",
    )


def compute_block_stats(ledger: Ledger) -> DataFrame:
    """Compute the stored row counts, total fees and total output value of each block."""
    block_stats = (
        ledger.transaction_totals()
        .groupBy(expr("block_id AS id"))
        .agg(
            expr("count(*) AS tx_count"),
            expr("sum(input_count) AS input_count"),
            expr("sum(output_count) AS output_count"),
            expr("sum(fee) AS fee_sum"),
            expr("sum(total_output) AS value_sum"),
        )
    )
    blocks = ledger.blocks.selectExpr("id", "height", "hash")
    return blocks.join(block_stats, "id", "left").drop("id").fillna(0)


def compute_block_stats_from_height(ledger: Ledger, min_height: int) -> DataFrame:
    """Run ``compute_block_stats`` at or above ``min_height``. Older files are pruned by id."""
    return compute_block_stats(
        ledger.of_blocks(ledger.blocks.filter(f"height >= {min_height}"))
    )


def count_added_rows(baseline: Ledger, **later_states: Ledger) -> DataFrame:
    """Return each table's row count change since ``baseline``, with one column per later state."""
    counts = (
        ledger.table(table).selectExpr(
            f"'{table}' table_name", f"'{state}' state", "count(*) n"
        )
        for state, ledger in {"": baseline, **later_states}.items()
        for table in LEDGER_TABLES
    )
    delta_exprs = (
        expr(f"sum(CASE state WHEN '{state}' THEN n WHEN '' THEN -n END) AS {state}")
        for state in later_states
    )
    return reduce(DataFrame.union, counts).groupBy("table_name").agg(*delta_exprs)


def columns(ledger: Ledger) -> DataFrame:
    """List the actual columns of the four ledger tables in order, with each table's row count."""

    def describe_table(table: str) -> DataFrame:
        df = ledger.table(table)
        column_structs = ", ".join(
            f"""struct('{name}' AS column_name, {position}L AS position,
                       '{data_type.removesuffix('_ntz')}' AS data_type, count(*) AS row_count)"""
            for position, (name, data_type) in enumerate(df.dtypes, start=1)
        )
        return _aggregate_and_inline(df, table, column_structs)

    return reduce(DataFrame.union, map(describe_table, LEDGER_TABLES))


def profile_ledger(ledger: Ledger) -> DataFrame:
    """Return each column's definition with its row and null counts, scanning each table once."""

    def build_profile_struct(field: Field) -> str:
        default = f"'{field.default}'" if field.default else "CAST(NULL AS STRING)"
        return f"""struct(
            '{field.name}' AS column_name, '{field.data_type}' AS data_type,
            {field.nullable} AS nullable, {default} AS default_value,
            {field.primary_key} AS primary_key,
            count(*) AS row_count, count(*) - count({field.name}) AS null_count)"""

    profiles = (
        _aggregate_and_inline(
            ledger.table(table), table, ", ".join(map(build_profile_struct, fields))
        )
        for table, fields in LEDGER_TABLES.items()
    )
    return reduce(DataFrame.union, profiles)


def _aggregate_and_inline(
    df: DataFrame, table: str, aggregated_structs: str
) -> DataFrame:
    return df.selectExpr(f"array({aggregated_structs}) AS entries").selectExpr(
        f"'{table}' AS table_name", "inline(entries)"
    )


def dump_table(ledger: Ledger, table: str, output_dir: str) -> None:
    """Export a ledger table to CSV files that round-trip losslessly through ``read_csv``."""
    write_csv(ledger.table(table).selectExpr(*ledger_columns(table)), output_dir)
