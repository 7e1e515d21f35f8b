"""Assign consecutive row ids in chain order, without a counter or sorting inputs and outputs.

A row's id is the last id in use plus its position among the new rows. Positions are computed as
running sums over one summary row per block, then over the transactions within each block.
"""

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from chainframe.ledger import Ledger
from chainframe.operators.joins import lookup_join
from chainframe.operators.ordered import by_value, running_sums
from chainframe.plans.ingest.flatten import (
    deduplicate_transactions,
    explode_transactions,
)
from chainframe.schema import FOREIGN_KEYS, LEDGER_TABLES
from chainframe.scratch import materialize, materialize_measuring
from chainframe.sources.store import PendingCommit


@dataclass(frozen=True)
class IdAssignment:
    """The ids assigned to a batch of new blocks.

    ``blocks`` has ``height`` and ``block_id``. ``transactions`` has the deduplicated transactions
    with ``block_id``, ``transaction_id``, ``first_input_id`` and ``first_output_id``; an input's
    or output's id is the first id plus its position. ``added`` counts the new rows per table.
    """

    blocks: DataFrame
    transactions: DataFrame
    added: dict[str, int]


def get_reserved_ids(pending_commit: PendingCommit) -> dict[str, int]:
    """Return the last id allocated for each table, as tracked in the store's progress."""
    if "last_ids" not in pending_commit.progress:
        pending_commit.progress["last_ids"] = get_max_ids(Ledger(pending_commit.table))
    return pending_commit.progress["last_ids"]


def get_max_ids(ledger: Ledger) -> dict[str, int]:
    """Return the highest id in use for each table, or 0 if there is none.

    Ids referenced only by a dangling foreign key count as in use, so that a new row never
    becomes the parent of an orphaned row.
    """

    def select_id_columns(table: str) -> DataFrame:
        columns = [f"id AS {table}"]
        if table in FOREIGN_KEYS:
            foreign_key, parent_table = FOREIGN_KEYS[table]
            columns.append(f"{foreign_key} AS {parent_table}")
        return ledger.table(table).selectExpr(*columns)

    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    ids = reduce(union_by_name, map(select_id_columns, LEDGER_TABLES))
    return (
        ids.selectExpr(*(f"nvl(max({t}), 0) AS {t}" for t in LEDGER_TABLES))
        .first()
        .asDict()
    )


def assign_ids(
    blocks: DataFrame,
    stored_txids: DataFrame,
    last_ids: dict[str, int],
    keep: tuple[str, ...] = (),
) -> IdAssignment:
    """Assign ids to the rows that ``blocks`` add to a ledger; dropped transactions use no ids.

    ``blocks`` is a materialized table of parsed blocks with ``transactions``, one per height.
    ``stored_txids`` contains the txids from those blocks that already exist in the ledger.
    """
    candidates = explode_transactions(blocks, keep=keep)
    deduplicated_df = deduplicate_transactions(
        lookup_join(candidates, stored_txids, ["txid"], "left_anti")
    )
    # Each block arrived as a single row, so its window partition is known to fit in one task.
    window_spec = "PARTITION BY height ORDER BY position ROWS UNBOUNDED PRECEDING"
    transactions = materialize(
        deduplicated_df.selectExpr(
            "*",
            f"count(*) OVER ({window_spec}) - 1 AS transaction_offset",
            f"sum(input_count) OVER ({window_spec}) - input_count AS input_offset",
            f"sum(output_count) OVER ({window_spec}) - output_count AS output_offset",
        )
    )
    row_counts, totals = materialize_measuring(
        _count_rows_per_height(blocks, transactions),
        *(f"nvl(sum({t}), 0)" for t in LEDGER_TABLES),
    )
    first_ids = row_counts.selectExpr(
        "height",
        *(f"{last_ids[t] + 1} + {t}_before AS first_in_{t}" for t in LEDGER_TABLES),
    )
    return IdAssignment(
        blocks=first_ids.selectExpr("height", "first_in_blocks AS block_id"),
        transactions=transactions.join(first_ids, "height").selectExpr(
            *deduplicated_df.columns,
            "first_in_blocks AS block_id",
            "first_in_transactions + transaction_offset AS transaction_id",
            "first_in_inputs + input_offset AS first_input_id",
            "first_in_outputs + output_offset AS first_output_id",
        ),
        added=dict(zip(LEDGER_TABLES, totals)),
    )


def _count_rows_per_height(blocks: DataFrame, transactions: DataFrame) -> DataFrame:
    """Count the rows that each height adds to each table, with running sums."""
    partial_counts = blocks.selectExpr(
        "height", "1L AS blocks", "0L AS transactions", "0L AS inputs", "0L AS outputs"
    ).union(
        transactions.selectExpr("height", "0L", "1L", "input_count", "output_count")
    )
    row_counts = partial_counts.groupBy("height").agg(
        *(expr(f"sum({t}) AS {t}") for t in LEDGER_TABLES)
    )
    return running_sums(by_value(row_counts, "height"), list(LEDGER_TABLES), "height")


def list_assigned_ids(assignment: IdAssignment) -> DataFrame:
    """Return the id, parent id and chain position of every new row across all tables."""
    blocks = assignment.blocks.selectExpr(
        "'blocks' AS table_name",
        "block_id AS id",
        "CAST(NULL AS BIGINT) AS parent_id",
        "height",
        "CAST(NULL AS BIGINT) AS tx_position",
        "CAST(NULL AS BIGINT) AS item_position",
    )
    transactions = assignment.transactions.selectExpr(
        "'transactions'", "transaction_id", "block_id", "height", "position", "NULL"
    )

    def explode_item_ids(item_type: str) -> DataFrame:
        return (
            assignment.transactions.filter(f"{item_type}_count > 0")
            .selectExpr("*", f"explode(sequence(0, {item_type}_count - 1)) AS item")
            .selectExpr(
                f"'{item_type}s'",
                f"first_{item_type}_id + item",
                "transaction_id",
                "height",
                "position",
                "item",
            )
        )

    return (
        blocks.union(transactions)
        .union(explode_item_ids("input"))
        .union(explode_item_ids("output"))
    )
