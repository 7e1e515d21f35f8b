"""Streaming jobs that analyze individual transactions.

These jobs process every valid fetch, including competing blocks, and deduplicate by txid.
"""

from pyspark.sql import DataFrame

from chainframe.ledger import IS_COINBASE
from chainframe.operators.dedupe import first_per_key
from chainframe.operators.joins import lookup_join
from chainframe.plans.analytics.addresses import get_latest_labels
from chainframe.plans.analytics.reports import HIGH_VALUE_THRESHOLD
from chainframe.plans.ingest.documents import ARRAY_COLUMN_TYPES, parse_fetches
from chainframe.plans.ingest.flatten import explode_items, explode_transactions
from chainframe.scratch import materialize, materialize_with_count
from chainframe.session import run_concurrently
from chainframe.sources.keyed_table import KeyedTable
from chainframe.sources.store import PendingCommit, Snapshot
from chainframe.streaming.job import StreamJob, deduplicate_across_batches


def _parse_transactions(fetches_df: DataFrame, *array_cols: str) -> DataFrame:
    parsed_df = parse_fetches(fetches_df, "transactions", *array_cols)
    return explode_transactions(parsed_df, *array_cols, keep=("fetch_id",))


def _filter_new_transactions(
    pending: PendingCommit, seen: KeyedTable, batch_df: DataFrame
) -> DataFrame:
    return deduplicate_across_batches(
        pending, seen, batch_df, "fetch_id, position"
    ).drop("position")


class LargeTransferAlerts(StreamJob):
    """Emit one alert per high-value transaction with many inputs and outputs."""

    name = "large_transfer_alerts"
    seen = KeyedTable("large_transfer_alerts_txids", "txid", "txid string")

    def __init__(
        self,
        min_inputs: int = 3,
        min_outputs: int = 3,
        total_above: int = HIGH_VALUE_THRESHOLD,
    ):
        self.is_large = (
            f"input_count >= {min_inputs} AND output_count >= {min_outputs}"
            f" AND total_output > {total_above}"
        )

    def prepare(self, fetches_df: DataFrame) -> DataFrame:
        large_transfers_df = _parse_transactions(fetches_df, "total_output").filter(
            self.is_large
        )
        return large_transfers_df.selectExpr(
            "txid",
            "fetch_id",
            "position",
            "height",
            "input_count",
            "output_count",
            "total_output",
        )

    def update(self, pending: PendingCommit, batch_df: DataFrame) -> None:
        pending.append(
            self.name, _filter_new_transactions(pending, self.seen, batch_df)
        )

    def result(self, snapshot: Snapshot) -> DataFrame:
        return snapshot.table(self.name)


class LabelledPayments(StreamJob):
    """Join streamed outputs to a static label table to find payments to known owners."""

    name = "labelled_payments"
    seen = KeyedTable("labelled_payments_txids", "txid", "txid string")

    def __init__(self, labels: DataFrame):
        self.owners = materialize(
            get_latest_labels(labels).select("address", "owner_kind")
        )

    def prepare(self, fetches_df: DataFrame) -> DataFrame:
        transactions_df = _parse_transactions(fetches_df, "payments")
        return transactions_df.selectExpr(
            "txid", "fetch_id", "position", "height", "payments"
        )

    def update(self, pending: PendingCommit, batch_df: DataFrame) -> None:
        transactions_df = _filter_new_transactions(pending, self.seen, batch_df)
        payments_df = (
            explode_items(transactions_df, "payments", "txid", "height")
            .join(self.owners, "address")
            .selectExpr("txid", "position", "height", "address", "owner_kind", "value")
        )
        pending.append(self.name, payments_df)

    def result(self, snapshot: Snapshot) -> DataFrame:
        return snapshot.table(self.name)


class SpendMatches(StreamJob):
    """Join each input to the output it spends, emitting the match once both have arrived.

    The outputs of all transactions are kept as state. An input is buffered only until its parent
    transaction arrives. Transactions are deduplicated, so an input cannot match twice.
    """

    name = "spend_matches"
    seen = KeyedTable(
        "spend_matches_transactions",
        "txid",
        f"txid string, height bigint, payments {ARRAY_COLUMN_TYPES['payments']}",
    )
    waiting = KeyedTable(
        "spend_matches_waiting",
        "previous_txid",
        "txid string, height bigint, position bigint, previous_txid string, previous_vout bigint",
    )
    _outpoint = ["previous_txid", "previous_vout"]

    def prepare(self, fetches_df: DataFrame) -> DataFrame:
        return _parse_transactions(fetches_df, "spends", "payments").selectExpr(
            "txid", "fetch_id", "position", "height", "spends", "payments"
        )

    def update(self, pending: PendingCommit, batch_df: DataFrame) -> None:
        new_txs_df = _filter_new_transactions(pending, self.seen, batch_df)
        inputs_df = explode_items(new_txs_df, "spends", "txid", "height").filter(
            f"NOT {IS_COINBASE}"
        )
        parent_txids_df = inputs_df.selectExpr("previous_txid AS txid")
        new_txids_df = new_txs_df.selectExpr("txid AS previous_txid")
        parent_txs_df, (buffered_df, buffered_count) = run_concurrently(
            pending.store.spark,
            lambda: materialize(self.seen.matching(pending, parent_txids_df)),
            lambda: materialize_with_count(
                self.waiting.matching(pending, new_txids_df)
            ),
        )

        immediate_matches_df = lookup_join(
            inputs_df, self._outputs(parent_txs_df), self._outpoint, "inner"
        )
        deferred_matches_df = lookup_join(
            buffered_df, self._outputs(new_txs_df), self._outpoint, "inner"
        )
        matches_df = immediate_matches_df.unionByName(deferred_matches_df).selectExpr(
            "txid",
            "position",
            *self._outpoint,
            "value",
            "height - made_at AS blocks_held",
        )

        def update_input_buffer() -> None:
            self.waiting.remove(pending, buffered_df, buffered_count)
            known_txids_df = parent_txs_df.selectExpr("txid AS previous_txid")
            self.waiting.add(
                pending,
                lookup_join(inputs_df, known_txids_df, ["previous_txid"], "left_anti"),
            )

        run_concurrently(
            pending.store.spark,
            lambda: pending.append(self.name, matches_df),
            update_input_buffer,
        )

    def result(self, snapshot: Snapshot) -> DataFrame:
        return snapshot.table(self.name)

    @staticmethod
    def _outputs(transactions_df: DataFrame) -> DataFrame:
        outputs_df = explode_items(transactions_df, "payments", "txid", "height")
        return first_per_key(outputs_df, ["txid", "vout"], "position").selectExpr(
            "txid AS previous_txid",
            "vout AS previous_vout",
            "value",
            "height AS made_at",
        )
