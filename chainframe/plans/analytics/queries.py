"""Entry points that run the reports, statistics and lookups against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from chainframe.plans.analytics import (
    addresses,
    blocks,
    daily,
    lookups,
    reports,
    scripts,
    transactions,
)
from chainframe.sources.tables import read_feed, read_ledger


def high_fee_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest three blocks with over 1000 transactions and an above-average mean fee."""
    return reports.high_fee_blocks(read_ledger(spark, data_dir))


def high_value_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three largest top-decile transactions, counting each output once per input."""
    return reports.high_value_transactions(
        read_ledger(spark, data_dir), once_per_input=True
    )


def high_value_transactions_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three largest top-decile transactions, counting each output exactly once."""
    return reports.high_value_transactions(read_ledger(spark, data_dir))


def high_volume_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest three blocks with volume above 1000 BTC, with address reuse metrics."""
    return reports.high_volume_blocks(read_ledger(spark, data_dir))


def reused_addresses_in_large_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the addresses paid more than once in each block with volume above 1000 BTC."""
    return reports.reused_addresses(read_ledger(spark, data_dir))


def outputs_in_large_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the high-volume report's outputs that have an address, with per-address counts."""
    return reports.outputs_in_large_blocks(read_ledger(spark, data_dir))


def block_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every transaction in a block, with its block height, block time and fee in BTC."""
    return transactions.denormalize_transactions(read_ledger(spark, data_dir))


def block_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every output in a block, with its txid, block height, block time and value in BTC."""
    return transactions.denormalize_outputs(read_ledger(spark, data_dir))


def address_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outputs per height and address."""
    ledger = read_ledger(spark, data_dir)
    return blocks.count_outputs_by_address(ledger.in_blocks(ledger.outputs)).drop(
        "value_sum"
    )


def global_average_fee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count of non-null fees and their mean in satoshis, the baseline for block fees."""
    return blocks.aggregate_global_fees(read_ledger(spark, data_dir)).drop("fee_sum")


def block_fee_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each block's fee statistics, compared with the global mean fee."""
    return blocks.compute_fee_stats(read_ledger(spark, data_dir))


def block_fee_rate_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 10th, 50th and 90th percentile fee rates of each block."""
    return blocks.compute_fee_rate_percentiles(read_ledger(spark, data_dir))


def block_volume_and_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume, distinct addresses and address reuse per height."""
    return blocks.compute_volume_and_reuse(read_ledger(spark, data_dir))


def block_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time between consecutive blocks and the median time of the preceding 11."""
    return blocks.compute_block_intervals(read_ledger(spark, data_dir))


def transaction_io_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each transaction's input count, output count and total output value."""
    return transactions.compute_io_totals(read_ledger(spark, data_dir))


def value_percent_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each transaction's exact percent rank by value transferred."""
    return transactions.compute_value_percent_rank(read_ledger(spark, data_dir))


def transaction_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each transaction as coinbase, mixing, consolidation, batch or simple payment."""
    return transactions.classify_shapes(read_ledger(spark, data_dir))


def resolve_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every input with the value and address of the output it spends."""
    return transactions.classify_inputs(read_ledger(spark, data_dir))


def address_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total received, total spent and current balance of each address."""
    return addresses.compute_balances(read_ledger(spark, data_dir))


def richest_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 addresses by balance, with their share of all positive balances."""
    return addresses.get_richest_addresses(read_ledger(spark, data_dir))


def address_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute credits, debits and the running balance per address and height."""
    return addresses.build_statements(read_ledger(spark, data_dir))


def address_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the value transferred for each pair of sender and receiver addresses."""
    return addresses.compute_flows(read_ledger(spark, data_dir))


def address_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for address cohorts, defined by the week of first payment."""
    return addresses.compute_cohort_retention(read_ledger(spark, data_dir))


def miner_rewards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate coinbase rewards per address, with each address's share of all blocks."""
    return addresses.compute_miner_rewards(read_ledger(spark, data_dir))


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate blocks, transactions, fees, volume and distinct recipients per day."""
    return daily.compute_daily_activity(read_ledger(spark, data_dir))


def coin_days_destroyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily coin days destroyed: the BTC spent, weighted by its age in days."""
    return daily.coin_days_destroyed(read_ledger(spark, data_dir))


def unspent_age_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily distribution of unspent value by age band."""
    return daily.unspent_age_bands(read_ledger(spark, data_dir))


def script_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily distribution of output script types."""
    return scripts.compute_type_mix(read_ledger(spark, data_dir))


def data_carrier_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize ``OP_RETURN`` outputs by the payload prefix that identifies their application."""
    return scripts.summarize_data_carrier_tags(read_ledger(spark, data_dir))


def input_feature_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count replaceable and witness-only transactions per day."""
    return scripts.summarize_input_features(read_ledger(spark, data_dir))


def lookup_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the requested blocks by hash or height."""
    requests = read_feed(spark, data_dir, "lookup_requests")
    return lookups.blocks(requests, read_ledger(spark, data_dir))


def lookup_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the requested transactions by txid, with their inputs and outputs."""
    requests = read_feed(spark, data_dir, "lookup_requests")
    return lookups.transactions(requests, read_ledger(spark, data_dir))


def lookup_address_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up all outputs paid to the requested addresses."""
    requests = read_feed(spark, data_dir, "lookup_requests")
    return lookups.address_outputs(requests, read_ledger(spark, data_dir))
