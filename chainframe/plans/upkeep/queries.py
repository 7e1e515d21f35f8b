"""Entry points for maintenance jobs on a data directory. All writes go to scratch storage."""

from pyspark.sql import DataFrame, SparkSession

from chainframe.functions.times import format_timestamp
from chainframe.plans.upkeep import inspection, layout, repairs
from chainframe.schema import ledger_schema
from chainframe.scratch import new_scratch_path
from chainframe.sources.ledger_store import (
    create_ledger,
    import_ledger,
    create_scratch_ledger_store,
    get_stored_ledger,
)
from chainframe.sources.store import Store
from chainframe.sources.tables import read_ledger
from chainframe.sources.text_files import read_csv


def create_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the ledger into a store, overwrite it with an empty ledger, and list its columns."""
    store = Store.scratch(spark)
    import_ledger(store, read_ledger(spark, data_dir))
    create_ledger(store)
    return inspection.columns(get_stored_ledger(store.latest()))


def store_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the ledger has data, its block and transaction counts, and its tip height."""
    return inspection.status(read_ledger(spark, data_dir))


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's definition with its row and null counts."""
    return inspection.profile_ledger(read_ledger(spark, data_dir))


def dump_table(spark: SparkSession, data_dir: str, table: str = "outputs") -> DataFrame:
    """Export a table to CSV and read it back."""
    output_dir = new_scratch_path(spark, "dump")
    inspection.dump_table(read_ledger(spark, data_dir), table, output_dir)
    return read_csv(spark, output_dir, ledger_schema(table)).selectExpr(
        "* EXCEPT (created_at)", f"{format_timestamp('created_at')} AS created_at"
    )


def cluster_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the tables by their access keys and report the resulting file layout."""
    return layout.describe_file_layout(
        layout.cluster(create_scratch_ledger_store(spark, data_dir))
    )


def fill_next_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing ``next_hash`` values and return the value for every block."""
    return repairs.fill_next_hash(
        create_scratch_ledger_store(spark, data_dir, ["blocks"])
    )


def repair_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing addresses from the scripts and return the address of every output."""
    return repairs.repair_addresses(
        create_scratch_ledger_store(spark, data_dir, ["outputs"])
    )


def remove_rival_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the ledger to one block per height and report the deleted blocks."""
    return repairs.remove_rival_blocks(create_scratch_ledger_store(spark, data_dir))
