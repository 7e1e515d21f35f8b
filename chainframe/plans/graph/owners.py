"""Address graph analyses: common-input-ownership clustering and PageRank."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from chainframe.ledger import Ledger
from chainframe.operators.components import connected_components
from chainframe.operators.joins import lookup_join, lookup_join_nullable
from chainframe.operators.pagerank import pagerank
from chainframe.scratch import materialize
from chainframe.session import map_concurrently


def cluster_addresses(ledger: Ledger) -> DataFrame:
    """Transitively cluster addresses that are spent together in a transaction.

    A cluster is identified by its minimum address. Each input address is linked only to the
    minimum one in its transaction, which gives the same connected components as linking all pairs.
    """
    senders = materialize(_distinct_transaction_addresses(ledger.sources()))
    min_addresses = senders.groupBy("transaction_id").agg(expr("min(address) AS b"))
    edges = lookup_join(senders, min_addresses, ["transaction_id"], "inner").selectExpr(
        "address AS a", "b"
    )
    components = connected_components(edges).selectExpr(
        "node AS address", "component AS cluster"
    )
    cluster_sizes = components.groupBy("cluster").agg(expr("count(*) AS cluster_size"))
    members = lookup_join(components, cluster_sizes, ["cluster"])
    return (
        _distinct_addresses(ledger)
        .join(members, "address", "left")
        .selectExpr(
            "address",
            "coalesce(cluster, address) AS cluster",
            "coalesce(cluster_size, 1) AS cluster_size",
        )
    )


def compute_address_pagerank(
    ledger: Ledger, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank ``score`` of every address in the payment graph.

    An address that funds a stored transaction has an edge to every other address that it pays.
    Addresses are first encoded as integer ids, which makes later shuffles several times smaller.
    Edges are unweighted, so amounts are dropped.
    """
    address_ids = materialize(
        _distinct_addresses(ledger).selectExpr(
            "address", "monotonically_increasing_id() AS node"
        )
    )
    outputs = materialize(
        lookup_join_nullable(
            ledger.outputs, address_ids, "address", spread_by="id"
        ).selectExpr("id", "transaction_id", "vout", "node AS address")
    ).withColumn("value", expr("CAST(NULL AS BIGINT)"))
    encoded_ledger = Ledger.of(
        transactions=ledger.transactions, inputs=ledger.inputs, outputs=outputs
    )
    senders = _distinct_transaction_addresses(encoded_ledger.sources()).join(
        ledger.txids(), "transaction_id", "left_semi"
    )
    receivers = _distinct_transaction_addresses(outputs)
    endpoints = [senders.toDF("event", "source"), receivers.toDF("event", "target")]
    scores = pagerank(
        *map_concurrently(outputs.sparkSession, materialize, endpoints),
        iterations,
        damping
    )
    return address_ids.join(scores, "node").drop("node")


def _distinct_addresses(ledger: Ledger) -> DataFrame:
    return ledger.outputs.filter("address IS NOT NULL").select("address").distinct()


def _distinct_transaction_addresses(df: DataFrame) -> DataFrame:
    return (
        df.filter("address IS NOT NULL").select("transaction_id", "address").distinct()
    )
