"""Entry points for approximate queries on a data directory. Sketches go to a scratch store."""

from pyspark.sql import DataFrame, SparkSession

from chainframe.plans.sketches import estimates
from chainframe.sources.store import Store
from chainframe.sources.tables import read_feed, read_ledger


def approx_active_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct output addresses per day and per trailing week."""
    snapshot = estimates.write_address_sketches(
        read_ledger(spark, data_dir), Store.scratch(spark)
    )
    return estimates.estimate_active_addresses(snapshot)


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of total output value per transaction."""
    return estimates.estimate_value_quantiles(read_ledger(spark, data_dir))


def approx_heavy_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the addresses with at least 0.1% of outputs, with their estimated counts."""
    return estimates.find_frequent_addresses(read_ledger(spark, data_dir))


def approx_known_txids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use a bloom filter to check whether each fetched txid may already be stored."""
    snapshot = estimates.write_txid_filter(
        read_ledger(spark, data_dir), Store.scratch(spark)
    )
    return estimates.probe_txid_filter(
        read_feed(spark, data_dir, "block_fetches"), snapshot
    )
