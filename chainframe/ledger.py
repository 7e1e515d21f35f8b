"""The four ledger tables and the joins between them.

Foreign keys are not enforced, so each join documents how it handles orphaned rows. These terms
are used throughout the library:

- A *coinbase* input mints coins; its ``previous_txid`` is empty.
- Any other input *references* the outputs that match its previous txid and vout. An output that
  was loaded twice has duplicate rows; the one with the lowest id is the input's *source*.
- An output is *spent* if any input references it.
- A row is *in a block* if its transaction and that transaction's block are stored.
"""

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from chainframe.functions.hashes import pack_id
from chainframe.operators.dedupe import first_per_key
from chainframe.operators.joins import (
    SemiJoinFilter,
    find_hot_hashes,
    lookup_join,
    semi_join_with_pushdown,
)
from chainframe.schema import ledger_fields
from chainframe.scratch import materialize

IS_COINBASE = "previous_txid = ''"


class Ledger:
    """Blocks, transactions, inputs and outputs, each loaded lazily through ``read_table``."""

    # Changes whenever stored rows are updated or deleted. Only tracked for store-backed ledgers.
    revision: list[int] | None = None

    def __init__(self, read_table: Callable[[str], DataFrame]):
        self._read = cache(read_table)

    @classmethod
    def of(cls, **tables: DataFrame) -> "Ledger":
        """Create a ledger from existing DataFrames, passed by table name."""
        return cls(tables.__getitem__)

    @classmethod
    def empty(cls, spark: SparkSession) -> "Ledger":
        """Create a ledger of four empty tables with the ledger schemas."""

        def create_empty_table(table: str) -> DataFrame:
            columns = (
                f"CAST(NULL AS {f.spark_type}) AS {f.name}"
                for f in ledger_fields(table)
            )
            return spark.range(0).selectExpr(*columns)

        return cls(create_empty_table)

    def table(self, name: str) -> DataFrame:
        """Return a table by name, raising ``ValueError`` if it is not a ledger table."""
        ledger_fields(name)
        return self._read(name)

    @property
    def blocks(self) -> DataFrame:
        return self.table("blocks")

    @property
    def transactions(self) -> DataFrame:
        return self.table("transactions")

    @property
    def inputs(self) -> DataFrame:
        return self.table("inputs")

    @property
    def outputs(self) -> DataFrame:
        return self.table("outputs")

    def having(self, table: str, column: str, keys_df: DataFrame) -> DataFrame:
        """Semi-join a table with ``keys_df`` on ``column``. Small key sets skip most files."""
        return semi_join_with_pushdown(self.table(table), keys_df, column)

    def highest_height(self) -> int | None:
        """Return the maximum block height, or ``None`` if there are no blocks. Runs a Spark job."""
        return self.blocks.selectExpr("max(height)").first()[0]

    def next_height(self) -> int:
        """Return the next block height, or 0 if there are no blocks. Runs a Spark job."""
        max_height = self.highest_height()
        return 0 if max_height is None else max_height + 1

    def of_blocks(self, blocks_df: DataFrame) -> "Ledger":
        """Filter the ledger to the given blocks and their transactions, inputs and outputs."""
        block_ids_df = blocks_df.selectExpr("id AS block_id")
        subset = self.of_transactions(
            self.transactions.join(block_ids_df, "block_id", "left_semi")
        )
        return Ledger(
            lambda name: blocks_df if name == "blocks" else subset.table(name)
        )

    def of_transactions(self, transactions_df: DataFrame) -> "Ledger":
        """Filter to the given transactions and their inputs and outputs, keeping all blocks."""
        tx_filter = SemiJoinFilter(
            transactions_df.withColumnRenamed("id", "transaction_id"), "transaction_id"
        )

        def read_table(name: str) -> DataFrame:
            if name == "transactions":
                return tx_filter.rows.withColumnRenamed("transaction_id", "id")
            return (
                self.blocks
                if name == "blocks"
                else tx_filter.matching(self.table(name))
            )

        return Ledger(read_table)

    def txids(self) -> DataFrame:
        """Return the ``transaction_id`` and ``txid`` of every stored transaction."""
        return self.transactions.selectExpr("id AS transaction_id", "txid")

    def transactions_with_blocks(self, how: str = "inner") -> DataFrame:
        """Return transactions, keyed by ``transaction_id``, with block height and timestamp."""
        blocks_df = self.blocks.selectExpr("id AS block_id", "height", "timestamp")
        transactions_df = self.transactions.withColumnRenamed("id", "transaction_id")
        return transactions_df.join(blocks_df, "block_id", how)

    def places(self) -> DataFrame:
        """Map each ``transaction_id`` in a block to ``block_id``, ``height`` and ``timestamp``."""
        return self.transactions_with_blocks().selectExpr(
            "transaction_id", "block_id", "height", "timestamp"
        )

    def in_blocks(self, df: DataFrame) -> DataFrame:
        """Keep rows whose ``transaction_id`` is in a block, adding the ``places`` columns."""
        return df.join(self.places(), "transaction_id")

    def input_totals(self) -> DataFrame:
        """Aggregate inputs into ``input_count`` and ``is_coinbase`` per ``transaction_id``."""
        return self.inputs.groupBy("transaction_id").agg(
            expr("count(*) AS input_count"),
            expr(f"bool_or({IS_COINBASE}) AS is_coinbase"),
        )

    def output_totals(self) -> DataFrame:
        """Aggregate outputs into a count, total value and maximum value per ``transaction_id``."""
        return self.outputs.groupBy("transaction_id").agg(
            expr("count(*) AS output_count"),
            expr("sum(value) AS total_output"),
            expr("max(value) AS largest_output"),
        )

    def transaction_totals(self) -> DataFrame:
        """Return every transaction with its input and output totals, which default to 0.

        Each side is aggregated before the join to avoid fan-out between inputs and outputs.
        """
        return (
            self.transactions.withColumnRenamed("id", "transaction_id")
            .join(self.input_totals(), "transaction_id", "left")
            .join(self.output_totals(), "transaction_id", "left")
            .fillna(
                {
                    "input_count": 0,
                    "is_coinbase": False,
                    "output_count": 0,
                    "total_output": 0,
                }
            )
        )

    def spends(self) -> DataFrame:
        """Return inputs that reference a stored transaction, replacing the long txid with its id.

        Columns: ``input_id``, ``transaction_id``, ``source_transaction_id``, ``vout``.
        """
        return self._with_named_transaction(self._outpoints(), "inner").drop(
            "txid", "packed"
        )

    def spendable_outputs(self) -> DataFrame:
        """Deduplicate outputs by ``source_transaction_id`` and ``vout``, keeping the lowest id."""
        outputs_df = self.outputs.selectExpr(
            "transaction_id AS source_transaction_id",
            "vout",
            "id AS output_id",
            "value",
            "address",
        )
        return first_per_key(outputs_df, ["source_transaction_id", "vout"], "output_id")

    def sources(self, how: str = "inner") -> DataFrame:
        """Join ``spends`` to their source output's ``output_id``, ``value`` and ``address``.

        With ``how="left"``, all non-coinbase inputs are kept. Deduplicating and joining the outputs
        share one shuffle, so Spark cannot split skewed partitions there. An initial job therefore
        finds the few hot outpoints that very many inputs reference, and those use a broadcast join.
        """
        inputs_df = self._outpoints()
        key_hash = "xxhash64(txid, vout)"
        hot_hashes = find_hot_hashes(inputs_df, key_hash)
        if not hot_hashes:
            return self._with_source(inputs_df, how).drop("txid")
        is_hot = f"{key_hash} IN ({', '.join(map(str, hot_hashes))})"
        hot_keys_df = materialize(
            inputs_df.filter(is_hot).select("txid", "vout").distinct()
        )
        source_ledger = self.of_transactions(
            self.having("transactions", "txid", hot_keys_df)
        )
        hot_sources_df = broadcast(source_ledger._with_source(hot_keys_df, "inner"))
        skewed_df = inputs_df.filter(is_hot).join(hot_sources_df, ["txid", "vout"], how)
        non_skewed_df = self._with_source(inputs_df.filter(f"NOT {is_hot}"), how)
        return non_skewed_df.unionByName(skewed_df).drop("txid")

    def _outpoints(self) -> DataFrame:
        return self.inputs.filter(f"NOT {IS_COINBASE}").selectExpr(
            "id AS input_id",
            "transaction_id",
            "previous_txid AS txid",
            "previous_vout AS vout",
        )

    def _with_named_transaction(self, outpoints_df: DataFrame, how: str) -> DataFrame:
        # ``explode`` stops Catalyst from inlining the key expression into the join's null check.
        join_key = f"explode(array({pack_id('txid')})) AS packed"
        transactions_df = self.transactions.selectExpr(
            join_key, "id AS source_transaction_id"
        )
        return outpoints_df.selectExpr("*", join_key).join(
            transactions_df, "packed", how
        )

    def _with_source(self, outpoints_df: DataFrame, how: str) -> DataFrame:
        outputs_df = self.spendable_outputs().toDF(
            "maker", "place", "output_id", "value", "address"
        )
        # In a pruned ledger, many inputs reference no stored transaction. They cannot match on any
        # vout, so salt their join key with a hash to spread them across shuffle partitions.
        salted_vout = (
            "nvl2(source_transaction_id, vout, xxhash64(packed, vout)) AS named_place"
        )
        join_condition = expr("source_transaction_id = maker AND named_place = place")
        spends_df = self._with_named_transaction(outpoints_df, how).selectExpr(
            "* EXCEPT (packed)", salted_vout
        )
        return spends_df.join(outputs_df, join_condition, how).drop(
            "maker", "place", "named_place"
        )

    def outputs_with_spent(self) -> DataFrame:
        """Return every output row with a boolean ``is_spent`` column."""
        spent_keys_df = self.spends().selectExpr(
            "source_transaction_id AS transaction_id", "vout"
        )
        flags_df = spent_keys_df.distinct().selectExpr("*", "true AS is_spent")
        return lookup_join(self.outputs, flags_df, ["transaction_id", "vout"]).fillna(
            {"is_spent": False}
        )

    def output_lifetimes(self) -> DataFrame:
        """Return the outputs in a block with the height and time at which they were first spent.

        ``spent_height`` and ``spent_timestamp`` are the minimums over the spending inputs that are
        in a block, or null if there are none.
        """
        first_spends_df = (
            self.in_blocks(self.spends())
            .groupBy(expr("source_transaction_id AS transaction_id"), "vout")
            .agg(
                expr("min(height) AS spent_height"),
                expr("min(timestamp) AS spent_timestamp"),
            )
        )
        return lookup_join(
            self.in_blocks(self.outputs), first_spends_df, ["transaction_id", "vout"]
        )
