"""Query entry points that run the audits against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from chainframe.plans.audits import chain, rows
from chainframe.sources.tables import read_ledger


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose foreign key references a missing parent."""
    return rows.find_orphan_rows(read_ledger(spark, data_dir))


def incomplete_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions with missing or duplicate rows from a failed or repeated load."""
    return rows.find_incomplete_transactions(read_ledger(spark, data_dir))


def fee_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each stored fee with the transaction's input value minus its output value."""
    return rows.audit_fees(read_ledger(spark, data_dir))


def double_spends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outputs spent by more than one transaction."""
    return rows.find_double_spends(read_ledger(spark, data_dir))


def chain_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each block's parent link status, preceding height gap and competing block count."""
    return chain.links(read_ledger(spark, data_dir))


def merkle_root_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each block's stored merkle root with the root computed from its transactions."""
    return chain.verify_merkle_roots(read_ledger(spark, data_dir))
