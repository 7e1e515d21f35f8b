"""Cascading block deletes that rewrite only the affected files."""

from pyspark.sql import DataFrame

from chainframe.ledger import Ledger
from chainframe.operators.joins import SemiJoinFilter
from chainframe.plans.ingest.numbering import get_reserved_ids
from chainframe.plans.upkeep.inspection import compute_block_stats
from chainframe.schema import LEDGER_TABLES
from chainframe.session import map_concurrently
from chainframe.sources.key_index import remove_from_indexes
from chainframe.sources.ledger_store import increment_rewrite_count
from chainframe.sources.store import PendingCommit


def delete_blocks(pending_commit: PendingCommit, blocks: DataFrame) -> Ledger:
    """Delete ``blocks`` and their transactions, inputs and outputs, and return the deleted rows.

    Their hashes and txids can be inserted again, but their ids are never reused.
    """
    original = Ledger.of(**{name: pending_commit.table(name) for name in LEDGER_TABLES})
    block_filter = SemiJoinFilter(blocks, "id")
    transactions = block_filter.matching(original.transactions, "block_id")
    transaction_filter = SemiJoinFilter(transactions, "id")
    filters_by_table = {
        "blocks": (block_filter, "id"),
        "transactions": (transaction_filter, "id"),
        "inputs": (transaction_filter, "transaction_id"),
        "outputs": (transaction_filter, "transaction_id"),
    }
    deleted = Ledger.of(
        blocks=block_filter.rows,
        transactions=transaction_filter.rows,
        inputs=transaction_filter.matching(original.inputs, "transaction_id"),
        outputs=transaction_filter.matching(original.outputs, "transaction_id"),
    )

    def rewrite_table(table: str) -> None:
        key_filter, join_key = filters_by_table[table]
        affected_file_rows = pending_commit.take_out_files(
            table, lambda df: key_filter.matching(df, join_key)
        )
        if affected_file_rows is not None:
            pending_commit.append(
                table, key_filter.others(affected_file_rows, join_key)
            )

    if block_filter.count:
        get_reserved_ids(pending_commit)
        map_concurrently(pending_commit.store.spark, rewrite_table, filters_by_table)
        remove_from_indexes(pending_commit, deleted)
        increment_rewrite_count(pending_commit)
    return deleted


def build_deletion_report(deleted: Ledger, *extra_columns: str) -> DataFrame:
    """Return each deleted block's hash, height, ``extra_columns`` and deleted child row counts."""
    blocks = deleted.blocks.selectExpr("hash", "height", *extra_columns)
    return blocks.join(compute_block_stats(deleted), ["hash", "height"]).selectExpr(
        *blocks.columns,
        "tx_count AS deleted_transactions",
        "input_count AS deleted_inputs",
        "output_count AS deleted_outputs",
    )
