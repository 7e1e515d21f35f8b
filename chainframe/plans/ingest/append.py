"""Append parsed blocks to the four tables of a store.

Scripts account for most of the data volume, so they are shuffled as little as possible. Documents
are parsed once into a staging table. Deduplication and id assignment for blocks and transactions
use only its narrow columns. Inputs and outputs then get their ids in a single join each.
"""

from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame

from chainframe.ledger import Ledger
from chainframe.plans.ingest.documents import (
    IS_VALID,
    parse_fetches,
    get_rejected_fetches,
)
from chainframe.plans.ingest.flatten import HEADER_COLUMNS, explode_items
from chainframe.plans.ingest.numbering import IdAssignment, assign_ids, get_reserved_ids
from chainframe.schema import ledger_columns
from chainframe.scratch import materialize
from chainframe.session import run_concurrently
from chainframe.sources.key_index import (
    UNIQUE_KEYS,
    ensure_index,
    add_to_indexes,
    index_key_expr,
    extract_key_values,
)
from chainframe.sources.store import PendingCommit

QUARANTINE_TABLE = "quarantine"

# Five numeric columns per transaction: about 30 MB as a broadcast hash table.
_MOST_IDS_TO_BROADCAST = 250_000


def parse_in_full(fetches: DataFrame) -> DataFrame:
    """Parse every persisted field of each fetch. Materialize the result to get a staging table.

    Only invalid fetches keep their raw body. The random ``copy`` column distinguishes duplicates.
    """
    parsed_df = parse_fetches(fetches, "transactions", "inputs", "outputs")
    return parsed_df.selectExpr(
        "* EXCEPT (body)",
        f"IF({IS_VALID}, NULL, body) AS body",
        "xxhash64(uuid()) AS copy",
    )


def get_new_quarantine_rows(
    pending_commit: PendingCommit, staged_df: DataFrame
) -> DataFrame:
    """Return the invalid fetches in ``staged_df`` that are not yet in the quarantine table."""
    rejected_df = get_rejected_fetches(staged_df)
    if QUARANTINE_TABLE not in pending_commit:
        return rejected_df
    # A corrupt input line has no fetch id, so fall back to a hash of its body as the key.
    key_expr = "coalesce(CAST(fetch_id AS STRING), sha2(body, 256)) AS identity"
    existing_keys = pending_commit.table(QUARANTINE_TABLE).selectExpr(key_expr)
    return (
        rejected_df.selectExpr("*", key_expr)
        .join(existing_keys, "identity", "left_anti")
        .drop("identity")
    )


@dataclass
class AppendBatch:
    """The rows to append and their row counts, keyed by ledger table name."""

    tables: dict[str, DataFrame] = field(default_factory=dict)
    sizes: dict[str, int] = field(default_factory=dict)

    def write(self, pending_commit: PendingCommit, staged_df: DataFrame) -> None:
        """Append the rows, update the indexes and quarantine invalid fetches concurrently."""
        tables = {
            **self.tables,
            QUARANTINE_TABLE: get_new_quarantine_rows(pending_commit, staged_df),
        }
        run_concurrently(
            pending_commit.store.spark,
            lambda: pending_commit.append_all(tables),
            lambda: add_to_indexes(pending_commit, Ledger.of(**tables), self.sizes),
        )


class CandidateBlocks:
    """Staged blocks, one per height, checked for duplicates against a store's hashes and txids.

    Lookups use the store's index, so the cost scales with the batch rather than the full history.
    ``first_repeat`` is the lowest height whose hash is already stored or appears at a lower height
    in the batch, or None if there is no such height.
    """

    def __init__(self, pending_commit: PendingCommit, selected_blocks: DataFrame):
        self._change = pending_commit
        spark = pending_commit.store.spark
        self.blocks, *_ = run_concurrently(
            spark,
            lambda: materialize(
                selected_blocks.selectExpr("copy", "transactions", *HEADER_COLUMNS)
            ),
            lambda: ensure_index(pending_commit, UNIQUE_KEYS),
            lambda: get_reserved_ids(pending_commit),
        )
        txids = self.blocks.selectExpr("explode(transactions.txid) AS txid")
        self._stored_txids, self.first_repeat = run_concurrently(
            spark,
            lambda: materialize(self._stored(txids, "txid")),
            lambda: self._claims_to_a_hash(place=2)
            .selectExpr("min(height)")
            .first()[0],
        )

    def without_repeats(self) -> DataFrame:
        """Return the blocks deduplicated by hash, excluding hashes that are already stored."""
        if self.first_repeat is None:
            return self.blocks
        return materialize(
            self.blocks.join(self._claims_to_a_hash(place=1), "height", "left_semi")
        )

    def additions(self, staged_df: DataFrame, blocks: DataFrame) -> AppendBatch:
        """Build the append batch for a subset of the blocks, reading scripts from ``staged_df``.

        The assigned ids are reserved in the pending commit's progress. A transaction whose txid is
        already stored, or appears earlier in the batch, is dropped with its inputs and outputs.
        """
        last_ids = get_reserved_ids(self._change)
        assignment = assign_ids(blocks, self._stored_txids, last_ids, keep=("copy",))
        for table, row_count in assignment.added.items():
            last_ids[table] += row_count

        tables = {
            "blocks": blocks.join(assignment.blocks, "height").withColumnRenamed(
                "block_id", "id"
            ),
            "transactions": assignment.transactions.withColumnRenamed(
                "transaction_id", "id"
            ),
            "inputs": _assign_item_ids(staged_df, assignment, "input"),
            "outputs": _assign_item_ids(staged_df, assignment, "output"),
        }
        created_at_expr = f"TIMESTAMP_NTZ '{datetime.now(timezone.utc):%Y-%m-%d %H:%M:%S.%f}' AS created_at"
        timestamped_tables = {
            name: df.selectExpr("*", created_at_expr).selectExpr(*ledger_columns(name))
            for name, df in tables.items()
        }
        return AppendBatch(timestamped_tables, assignment.added)

    def _stored(self, df: DataFrame, key_type: str) -> DataFrame:
        return extract_key_values(
            UNIQUE_KEYS.matching(self._change, df.selectExpr(index_key_expr(key_type))),
            key_type,
        )

    def _claims_to_a_hash(self, place: int) -> DataFrame:
        """Return the heights with rank ``place`` within their hash. Stored hashes rank first."""
        batch_hashes = self.blocks.select("hash", "height")
        all_hashes = batch_hashes.union(
            self._stored(batch_hashes, "block_hash").selectExpr("hash", "NULL")
        )
        rank_expr = (
            "row_number() OVER (PARTITION BY hash ORDER BY height NULLS FIRST) AS place"
        )
        return all_hashes.selectExpr("height", rank_expr).filter(f"place = {place}")


def _assign_item_ids(
    staged_df: DataFrame, assignment: IdAssignment, item_type: str
) -> DataFrame:
    item_arrays = staged_df.selectExpr(
        "height", "copy", f"posexplode({item_type}s) AS (position, items)"
    )
    ids = assignment.transactions.selectExpr(
        "height",
        "copy",
        "position",
        "transaction_id",
        f"first_{item_type}_id AS first_id",
    )
    # Spark badly underestimates the size of nested arrays and would broadcast the scripts
    # without a join hint.
    can_broadcast = assignment.added["transactions"] <= _MOST_IDS_TO_BROADCAST
    joined_df = item_arrays.join(
        ids.hint("broadcast" if can_broadcast else "merge"),
        ["height", "copy", "position"],
    )
    items = explode_items(joined_df, "items", "transaction_id", "first_id")
    return items.selectExpr("*", "first_id + position AS id")
