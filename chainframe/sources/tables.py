"""Read a data directory with one Parquet file or directory per table, named ``<table>.parquet``.

Ledger tables are prefixed with ``chain_`` to distinguish them from feeds. A store location is
also a valid data directory, in which case the ledger is read from its latest version.
"""

from pyspark.sql import DataFrame, SparkSession

from chainframe.ledger import Ledger
from chainframe.schema import FEED_SCHEMAS, LEDGER_TABLES, ledger_schema
from chainframe.session import enable_skew_join_optimization
from chainframe.sources.key_index import StoredLedger
from chainframe.sources.store import Store


def read_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in ``FEED_SCHEMAS``, such as ``block_fetches``."""
    enable_skew_join_optimization(spark)
    return spark.read.schema(FEED_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_feed(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Stream a feed's Parquet files as they arrive in ``input_dir``."""
    return spark.readStream.schema(FEED_SCHEMAS[name]).parquet(input_dir)


def get_ledger_locations(spark: SparkSession, data_dir: str) -> dict[str, list[str]]:
    """Return the Parquet paths of each ledger table in a data directory."""
    snapshot = Store(spark, data_dir).latest()
    if snapshot.version:
        return {table: snapshot.locations(table) for table in LEDGER_TABLES}
    return {table: [_table_path(data_dir, table)] for table in LEDGER_TABLES}


def read_ledger(spark: SparkSession, data_dir: str) -> Ledger:
    """Read the four ledger tables from a data directory."""
    snapshot = Store(spark, data_dir).latest()
    if snapshot.version:
        return StoredLedger(snapshot)
    return Ledger(
        lambda t: spark.read.schema(ledger_schema(t)).parquet(_table_path(data_dir, t))
    )


def _table_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/chain_{table}.parquet"
