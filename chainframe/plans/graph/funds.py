"""Transaction graph analyses: fund tracing, taint, in-block spend depth and peel chains."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from chainframe.functions.amounts import decimal_sum
from chainframe.ledger import Ledger
from chainframe.operators.diffusion import diffuse
from chainframe.operators.forests import Forest
from chainframe.operators.joins import lookup_join, lookup_join_nullable
from chainframe.operators.paths import shortest_path_lengths, longest_path_lengths
from chainframe.scratch import materialize


def trace_watched_funds(
    ledger: Ledger, labels: DataFrame, owner_kind: str = "betting"
) -> DataFrame:
    """Return every transaction reachable from a watched address, with its minimum hop count.

    An address is watched if any of its labels has ``owner_kind``. Spending from it is one hop.
    """
    edges = materialize(
        _flag_watched_sources(ledger, labels, owner_kind).selectExpr(
            "source_transaction_id AS source", "transaction_id AS target", "watched"
        )
    )
    start_nodes = edges.filter("watched").selectExpr("target AS node")
    distances = shortest_path_lengths(edges.drop("watched"), start_nodes)
    return _with_txid(distances, ledger).selectExpr("txid", "hops + 1 AS hops")


def compute_taint_shares(
    ledger: Ledger, labels: DataFrame, owner_kind: str = "betting", max_hops: int = 10
) -> DataFrame:
    """Compute the share of each transaction's funds within ``max_hops`` hops of a watched address.

    The share is a value-weighted mean over the transaction's source outputs. A source with a
    watched address counts as 1; any other takes its own transaction's share from the previous
    iteration.
    """
    # Group watched sources under a null ``source``; their contribution is constant per iteration.
    edge_amounts = materialize(
        _flag_watched_sources(ledger, labels, owner_kind)
        .groupBy(
            expr("IF(watched, NULL, source_transaction_id) AS source"),
            expr("transaction_id AS target"),
        )
        .agg(expr(f"{decimal_sum('value')} AS stake"))
    )
    input_sums = edge_amounts.groupBy("target").agg(
        expr("CAST(sum(stake) AS DOUBLE) AS funds")
    )
    edges = materialize(
        lookup_join(
            edge_amounts, input_sums.filter("funds > 0"), ["target"], "inner"
        ).selectExpr("source", "target", "stake / funds AS weight")
    )
    direct_shares = edges.filter("source IS NULL").selectExpr(
        "target AS node", "weight AS value"
    )
    shares = diffuse(
        edges.filter("source IS NOT NULL"), direct_shares, direct_shares, max_hops - 1
    )
    tainted = _with_txid(shares.filter("value > 0"), ledger)
    return tainted.selectExpr("txid", "value AS tainted_share")


def compute_in_block_depths(ledger: Ledger) -> DataFrame:
    """Compute per-block statistics on the dependency depth of its transactions.

    A transaction's depth is the length of the longest chain of spends that leads to it through
    earlier transactions in the same block.
    """

    def select_transactions(id_alias: str) -> DataFrame:
        return ledger.transactions.selectExpr(f"id AS {id_alias}", "block_id")

    edges = (
        ledger.spends()
        .selectExpr("source_transaction_id AS source", "transaction_id AS target")
        .filter("source < target")
        .join(select_transactions("source"), "source")
        .join(select_transactions("target"), ["target", "block_id"])
    )
    block_stats = (
        select_transactions("node")
        .join(longest_path_lengths(edges, within=("block_id",)), "node", "left")
        .fillna({"hops": 0})
        .groupBy("block_id")
        .agg(
            expr("count(*) AS tx_count"),
            expr("count_if(hops > 0) AS dependent_count"),
            expr("max(hops) AS max_depth"),
            expr("sum(hops) AS depth_sum"),
        )
    )
    return ledger.blocks.selectExpr("id AS block_id", "height").join(
        block_stats, "block_id"
    )


def peel_chains(ledger: Ledger, min_length: int = 5) -> DataFrame:
    """Find chains of transactions that each make a small payment and forward the larger change.

    A *peel* has one input and two outputs. Its parent is the earlier peel whose larger output it
    spends. Double spends can make a chain branch; all branches are reported under the first peel.
    """
    single_input_txs = ledger.input_totals().filter(
        "input_count = 1 AND NOT is_coinbase"
    )
    spent_outputs = (
        ledger.sources()
        .groupBy("transaction_id")
        .agg(expr("min(output_id) AS spent_id"))
    )
    peels = materialize(
        ledger.outputs.groupBy("transaction_id")
        .agg(
            expr("count(*) AS output_count"),
            expr("min(value) AS peeled"),
            expr("IF(min(value) = max(value), min(id), max_by(id, value)) AS rest_id"),
        )
        .filter("output_count = 2")
        .join(single_input_txs, "transaction_id", "left_semi")
        .join(ledger.txids(), "transaction_id")
        .join(spent_outputs, "transaction_id", "left")
        .selectExpr("transaction_id AS node", "txid", "peeled", "rest_id", "spent_id")
    )
    parent_edges = (
        peels.join(
            peels.selectExpr("rest_id AS spent_id", "node AS parent"), "spent_id"
        )
        .filter("parent < node")
        .select("node", "parent")
    )
    chains = (
        Forest(peels.select("node").join(parent_edges, "node", "left"))
        .roots()
        .join(peels, "node")
        .groupBy(expr("root AS node"))
        .agg(
            expr("max(depth) + 1 AS longest_run"),
            expr("count(*) AS tx_count"),
            expr("sum(peeled) AS peeled_value"),
        )
        .filter(f"longest_run >= {min_length}")
    )
    return (
        peels.selectExpr("node", "txid AS start_txid").join(chains, "node").drop("node")
    )


def _flag_watched_sources(
    ledger: Ledger, labels: DataFrame, owner_kind: str
) -> DataFrame:
    watched = labels.filter(col("owner_kind") == owner_kind).selectExpr(
        "address", "true AS watched"
    )
    return lookup_join_nullable(
        ledger.sources(), watched.distinct(), "address", spread_by="input_id"
    )


def _with_txid(nodes: DataFrame, ledger: Ledger) -> DataFrame:
    return nodes.join(ledger.transactions.selectExpr("id AS node", "txid"), "node")
