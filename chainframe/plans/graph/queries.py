"""Query entry points that run the graph analyses against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from chainframe.plans.graph import funds, owners
from chainframe.plans.graph.branches import assign_branches
from chainframe.sources.tables import read_feed, read_ledger


def address_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each address to a cluster of addresses that likely share an owner."""
    return owners.cluster_addresses(read_ledger(spark, data_dir))


def address_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PageRank score of each address in the payment graph."""
    return owners.compute_address_pagerank(read_ledger(spark, data_dir))


def trace_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions reachable from betting addresses, with their minimum hop counts."""
    labels = read_feed(spark, data_dir, "address_labels")
    return funds.trace_watched_funds(read_ledger(spark, data_dir), labels)


def taint_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each transaction's funds traced to a betting address within ten hops."""
    labels = read_feed(spark, data_dir, "address_labels")
    return funds.compute_taint_shares(read_ledger(spark, data_dir), labels)


def in_block_spend_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return depth statistics for the spend chains within each block."""
    return funds.compute_in_block_depths(read_ledger(spark, data_dir))


def peel_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chains of five or more transactions that each pay a little and forward the change."""
    return funds.peel_chains(read_ledger(spark, data_dir))


def chain_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each block's root, its depth and whether it is on the longest branch or stale."""
    return assign_branches(read_ledger(spark, data_dir))
