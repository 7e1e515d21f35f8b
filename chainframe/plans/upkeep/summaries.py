"""Summary tables that are built once from the ledger and then updated incrementally.

New blocks come either from a ledger that has since been synced, or directly from fetches as an
*increment*. A summary records the heights and txids it has processed in the same commit as the
update itself, so increments may be batched arbitrarily, arrive out of order and be replayed.

Contributions from stored and fetched transactions are kept in separate tables. A fetched
transaction is superseded if the same txid later arrives at a lower height or is stored in the
ledger; only the fetched part is then recomputed.
"""

from abc import ABC, abstractmethod
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from chainframe.functions.hashes import pack_id, unpack_id
from chainframe.ledger import IS_COINBASE, Ledger
from chainframe.operators.joins import materialize_keys
from chainframe.plans.ingest.documents import ARRAY_COLUMN_TYPES, parse_fetches
from chainframe.plans.ingest.flatten import (
    select_block_per_height,
    explode_items,
    deduplicate_transactions,
    explode_transactions,
)
from chainframe.scratch import (
    materialize,
    materialize_with_count,
    materialize_measuring,
    scratch_scope,
)
from chainframe.session import run_concurrently
from chainframe.sources.keyed_table import KeyedTable
from chainframe.sources.merged_table import MergedTable
from chainframe.sources.store import PendingCommit, Store


class SummaryTable(ABC):
    """Base class for store tables derived from the ledger."""

    table: MergedTable
    # The per-transaction array columns that an increment must include.
    lists: tuple[str, ...]

    def __init__(self, store: Store):
        self.store = store
        name = self.table.name
        array_ddl = ", ".join(
            f"{column} {ARRAY_COLUMN_TYPES[column]}" for column in self.lists
        )
        self._heights = f"{name}_heights"
        self._stored_txids = KeyedTable(f"{name}_txids", "txid", "txid string")
        self._fetched_part = replace(self.table, name=f"{name}_fetched")
        self._fetched = KeyedTable(
            f"{name}_transactions", "txid", f"txid string, height bigint, {array_ddl}"
        )

    def build(self, ledger: Ledger) -> None:
        """Build the summary from the full ledger, overwriting any existing one."""
        pending = self.store.begin()
        owned_tables = (
            self.table,
            self._stored_txids,
            self._fetched_part,
            self._fetched,
        )
        pending.drop(self._heights, *(table.name for table in owned_tables))
        with scratch_scope(self.store.spark):
            self._add_stored(pending, ledger, ledger.revision)
        pending.commit()

    def catch_up(self, ledger: Ledger) -> None:
        """Process the blocks added to the ledger since the last update.

        Falls back to a full rebuild if there is no summary, or stored rows were updated or deleted.
        """
        pending = self.store.begin()
        progress = pending.progress.get(self.table.name)
        if (
            not progress
            or progress["revision"] != ledger.revision
            or progress["block_id"] is None
        ):
            self.build(ledger)
            return
        new_blocks = ledger.blocks.filter(f"id > {progress['block_id']}")
        if new_blocks.isEmpty():
            return
        with scratch_scope(self.store.spark):
            ledger_delta = ledger.of_blocks(new_blocks)
            self._add_stored(pending, ledger_delta, ledger.revision)
            superseded = self._fetched.matching(pending, ledger_delta.transactions)
            superseded, count = materialize_with_count(superseded)
            if count:
                self._fetched.remove(pending, superseded, count)
                self._recompute_fetched_part(pending)
        pending.commit()

    def merge_fetches(self, fetches: DataFrame) -> None:
        """Merge one fetched block per height, for heights above the processed ledger tip."""
        tip_height = self.store.latest().progress[self.table.name]["height"]
        new_fetches = (
            fetches if tip_height is None else fetches.filter(f"height > {tip_height}")
        )
        blocks = select_block_per_height(
            parse_fetches(new_fetches, "transactions", *self.lists)
        )
        self.merge(explode_transactions(blocks, *self.lists))

    def merge(self, increment: DataFrame) -> None:
        """Merge the transaction rows of complete blocks, skipping heights already processed.

        Only rows with a duplicate or previously seen txid are shuffled for deduplication.
        """
        pending = self.store.begin()
        with scratch_scope(self.store.spark):
            incoming = increment.join(
                pending.table(self._heights), "height", "left_anti"
            )
            incoming, count = materialize_with_count(incoming)
            if not count:
                return
            stored, fetched, duplicates = run_concurrently(
                self.store.spark,
                lambda: self._stored_txids.rare_matches(pending, incoming, count),
                lambda: self._fetched.rare_matches(pending, incoming, count),
                lambda: materialize(
                    incoming.groupBy("txid").count().filter("count > 1")
                ),
            )
            seen_txids = stored.union(fetched.select("txid"))
            conflict_txids = materialize_keys(
                seen_txids.union(duplicates.select("txid"))
            )
            conflicts = incoming.join(conflict_txids, "txid", "left_semi")
            candidates = deduplicate_transactions(conflicts).join(
                stored, "txid", "left_anti"
            )
            fetched = fetched.selectExpr("txid", "struct(*) old")
            is_changed = " OR ".join(
                f"NOT {column} <=> old.{column}" for column in self.lists
            )
            upserts, (superseded_count, changed_count) = materialize_measuring(
                candidates.join(fetched, "txid", "left").filter(
                    "old IS NULL OR height < old.height"
                ),
                "count(old)",
                f"count_if(old IS NOT NULL AND ({is_changed}))",
            )
            superseded = upserts.filter("old IS NOT NULL").select("old.*")
            non_conflicting = incoming.join(conflict_txids, "txid", "left_anti")
            upserts = upserts.unionByName(non_conflicting, allowMissingColumns=True)
            self._fetched.remove(pending, superseded, superseded_count)
            self._fetched.add(pending, upserts, count)
            pending.append(self._heights, incoming.select("height").distinct())
            if changed_count:
                self._recompute_fetched_part(pending)
            else:
                self._fetched_part.merge(
                    pending, self._increment_rows(upserts.filter("old IS NULL"))
                )
        pending.commit()

    def read(self) -> DataFrame:
        """Return the current summary."""
        snapshot = self.store.latest()
        if self._fetched_part.name not in snapshot:
            return self.table.read(snapshot)
        stored = snapshot.table(self.table.name)
        fetched = snapshot.table(self._fetched_part.name)
        return self.table.combine(stored.unionByName(fetched))

    def _add_stored(
        self, pending: PendingCommit, rows: Ledger, revision: list[int] | None
    ) -> None:
        block_id, height = rows.blocks.selectExpr("max(id)", "max(height)").first()
        if self._heights in pending:
            height = max(height, pending.progress[self.table.name]["height"])
        pending.progress[self.table.name] = dict(
            revision=revision, block_id=block_id, height=height
        )
        run_concurrently(
            self.store.spark,
            lambda: self.table.merge(pending, self._ledger_rows(rows)),
            lambda: self._stored_txids.add(pending, rows.transactions),
            lambda: pending.append(
                self._heights, rows.blocks.select("height").distinct()
            ),
        )

    def _recompute_fetched_part(self, pending: PendingCommit) -> None:
        pending.drop(self._fetched_part.name)
        self._fetched_part.merge(
            pending, self._increment_rows(self._fetched.read(pending))
        )

    @abstractmethod
    def _ledger_rows(self, ledger: Ledger) -> DataFrame:
        """Return the rows that a ledger contributes to the table, before aggregation."""

    @abstractmethod
    def _increment_rows(self, increment: DataFrame) -> DataFrame:
        """Return the rows that new transactions contribute to the table, before aggregation."""


class AddressTotals(SummaryTable):
    """Output count, total received and largest output value per address."""

    table = MergedTable.of_aggregates(
        "address_totals",
        "address",
        output_count="sum",
        received="sum",
        largest_value="max",
    )
    lists = ("payments",)

    def _ledger_rows(self, ledger: Ledger) -> DataFrame:
        return self._rows(ledger.outputs)

    def _increment_rows(self, increment: DataFrame) -> DataFrame:
        return self._rows(explode_items(increment, "payments"))

    @staticmethod
    def _rows(outputs: DataFrame) -> DataFrame:
        return outputs.filter("address IS NOT NULL").selectExpr(
            "address",
            "1L AS output_count",
            "value AS received",
            "value AS largest_value",
        )


def _combine_outpoints(rows: DataFrame) -> DataFrame:
    return _unpack_txids(_remove_spent_outputs(_pack_txids(rows), "txid"))


def _pack_txids(rows: DataFrame) -> DataFrame:
    return rows.withColumn("txid", expr(pack_id("txid")))


def _unpack_txids(rows: DataFrame) -> DataFrame:
    return rows.withColumn("txid", expr(unpack_id("txid")))


def _remove_spent_outputs(rows: DataFrame, tx_column: str) -> DataFrame:
    """Drop matching output/spend pairs, retaining spends whose output has not arrived yet.

    Dropping both is safe because each txid is processed once, so the output cannot reappear.
    """
    return (
        rows.groupBy(tx_column, "vout")
        .agg(
            expr("min(copy) AS copy"),
            expr("min_by(value, copy) AS value"),
            expr("min_by(address, copy) AS address"),
            expr("bool_or(is_spend) AS is_spend"),
        )
        .filter("NOT is_spend OR copy IS NULL")
    )


class UnspentOutputs(SummaryTable):
    """Outputs that no input references, keyed by ``txid`` and ``vout``. Keeps the first duplicate."""

    table = MergedTable("unspent_outputs", _combine_outpoints)
    lists = ("payments", "spends")

    def read(self) -> DataFrame:
        return (
            super()
            .read()
            .filter("NOT is_spend")
            .selectExpr("txid", "vout", "value", "address")
        )

    def _ledger_rows(self, ledger: Ledger) -> DataFrame:
        """Match spends to outputs on ``transaction_id``; join the wider txid only to the remainder."""
        txids = _pack_txids(ledger.txids())
        spends = materialize(
            _pack_txids(self._spends(ledger.inputs))
            .join(txids, "txid", "left")
            .distinct()
            .withColumn("txid", expr("IF(transaction_id IS NULL, txid, NULL)"))
        )
        outputs = self._made(ledger.outputs, "transaction_id", "id")
        matched = spends.filter("transaction_id IS NOT NULL").drop("txid")
        # Repartition once so that the aggregation and the join share a shuffle.
        rows = outputs.unionByName(matched, allowMissingColumns=True).repartition(
            "transaction_id"
        )
        remaining = _remove_spent_outputs(rows, "transaction_id").join(
            txids, "transaction_id"
        )
        unmatched = spends.filter("transaction_id IS NULL")
        return _unpack_txids(
            remaining.unionByName(unmatched, allowMissingColumns=True).drop(
                "transaction_id"
            )
        )

    def _increment_rows(self, increment: DataFrame) -> DataFrame:
        outputs = self._made(
            explode_items(increment, "payments", "txid"), "txid", "position"
        )
        spends = self._spends(explode_items(increment, "spends"))
        return outputs.unionByName(spends, allowMissingColumns=True)

    @staticmethod
    def _made(outputs: DataFrame, tx_column: str, order_column: str) -> DataFrame:
        return outputs.selectExpr(
            tx_column,
            "vout",
            f"{order_column} AS copy",
            "value",
            "address",
            "false AS is_spend",
        )

    @staticmethod
    def _spends(inputs: DataFrame) -> DataFrame:
        return inputs.filter(f"NOT {IS_COINBASE}").selectExpr(
            "previous_txid AS txid", "previous_vout AS vout", "true AS is_spend"
        )
