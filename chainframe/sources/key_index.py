"""Secondary indexes for lookups by block hash, txid, height or address without a full table scan.

An index has one entry per row and key: ``<kind>:<value>``, the row's ``id``, and its ``height`` if
it belongs to a block. Entries are written in the same commit as their rows. Hashes and txids are
always indexed, since every sync looks them up; heights and addresses require ``build_key_indexes``.
"""

from collections.abc import Container, Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame

from chainframe.ledger import Ledger
from chainframe.operators.joins import SemiJoinFilter
from chainframe.schema import LEDGER_TABLES
from chainframe.sources.keyed_table import KeyedTable
from chainframe.sources.store import PendingCommit, Snapshot, Store

_INDEX_ENTRY_SCHEMA = "key string, id bigint, height bigint"
UNIQUE_KEYS = KeyedTable("unique_keys", "key", _INDEX_ENTRY_SCHEMA)
SEARCH_KEYS = KeyedTable("search_keys", "key", _INDEX_ENTRY_SCHEMA)


class KeyKind(NamedTuple):
    """The source table and column for one kind of key, and the index that covers it."""

    table: str
    column: str
    index: KeyedTable


KEY_KINDS = {
    "block_hash": KeyKind("blocks", "hash", UNIQUE_KEYS),
    "txid": KeyKind("transactions", "txid", UNIQUE_KEYS),
    "height": KeyKind("blocks", "height", SEARCH_KEYS),
    "address": KeyKind("outputs", "address", SEARCH_KEYS),
}


def index_key_expr(kind: str) -> str:
    """Return an aliased SQL expression that builds the index key from this kind's column."""
    return f"concat('{kind}:', {KEY_KINDS[kind].column}) AS key"


def extract_key_values(entries: DataFrame, kind: str) -> DataFrame:
    """Extract the key values of one kind from index entries, aliased to the source column name."""
    value_expr = f"substr(key, {len(kind) + 2}) AS {KEY_KINDS[kind].column}"
    return entries.filter(f"startswith(key, '{kind}:')").selectExpr(value_expr)


def build_key_indexes(store: Store) -> Snapshot:
    """Index all four kinds of keys. Subsequent ledger writes keep the indexes up to date."""
    pending = store.begin()
    for index in (UNIQUE_KEYS, SEARCH_KEYS):
        ensure_index(pending, index)
    return pending.commit()


def ensure_index(pending: PendingCommit, index: KeyedTable) -> None:
    """Build an index from the full ledger if it does not already exist."""
    if index.name not in pending:
        index.add(pending, *_build_index_entries(Ledger(pending.table), index, None))


def add_to_indexes(
    pending: PendingCommit, added: Ledger, row_counts: Mapping[str, int]
) -> None:
    """Add new rows to the existing indexes. ``row_counts`` gives the new row count per table."""
    for index in (UNIQUE_KEYS, SEARCH_KEYS):
        if index.name in pending and _get_indexed_kinds(index, row_counts):
            index.add(pending, *_build_index_entries(added, index, row_counts))


def remove_from_indexes(pending: PendingCommit, deleted: Ledger) -> None:
    """Remove deleted rows from the existing indexes."""
    for index in (UNIQUE_KEYS, SEARCH_KEYS):
        if index.name in pending:
            index.remove(pending, *_build_index_entries(deleted, index, None))


class StoredLedger(Ledger):
    """A ledger backed by a store snapshot, which uses the store's indexes for key lookups."""

    def __init__(self, snapshot: Snapshot):
        super().__init__(snapshot.table)
        self._snapshot = snapshot
        self.revision = [
            snapshot.progress.get(name, 0) for name in ("generation", "rewrites")
        ]

    def having(self, table: str, column: str, keys: DataFrame) -> DataFrame:
        for kind, spec in KEY_KINDS.items():
            if (table, column) == spec[:2] and spec.index.name in self._snapshot:
                entries = spec.index.matching(
                    self._snapshot, keys.selectExpr(index_key_expr(kind))
                )
                return SemiJoinFilter(entries.select("id"), "id").matching(
                    self.table(table)
                )
        return super().having(table, column, keys)


def _get_indexed_kinds(index: KeyedTable, tables: Container[str]) -> dict[str, str]:
    """Map each key kind that ``index`` covers within ``tables`` to its source table."""
    specs = KEY_KINDS.items()
    return {
        kind: table
        for kind, (table, _, idx) in specs
        if idx == index and table in tables
    }


def _build_index_entries(
    ledger: Ledger, index: KeyedTable, row_counts: Mapping[str, int] | None
) -> tuple[DataFrame, int]:
    """Return a ledger's index entries and an upper bound on their count.

    Covers the tables in ``row_counts``, or all ledger tables if none are given.
    """
    kinds = _get_indexed_kinds(index, row_counts or LEDGER_TABLES)
    entry_dfs = (
        _with_height(ledger, table).selectExpr(index_key_expr(kind), "id", "height")
        for kind, table in kinds.items()
    )
    count = sum(
        row_counts[table] if row_counts else ledger.table(table).count()
        for table in kinds.values()
    )
    return reduce(DataFrame.union, entry_dfs).filter("key IS NOT NULL"), count


def _with_height(ledger: Ledger, table: str) -> DataFrame:
    if table == "blocks":
        return ledger.blocks
    transactions = ledger.transactions_with_blocks("left")
    if table == "transactions":
        return transactions.withColumnRenamed("transaction_id", "id")
    return ledger.outputs.join(
        transactions.select("transaction_id", "height"), "transaction_id", "left"
    )
