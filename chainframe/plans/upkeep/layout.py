"""Compact and cluster the ledger tables, the Parquet equivalent of indexing them.

When files cover disjoint ranges of a table's access key, lookups can skip nearly all of them using
min/max statistics. Hashes and addresses have no useful sort order, so they get bloom filters.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from chainframe.session import map_concurrently, compute_task_count
from chainframe.sources.store import Snapshot, Store

ACCESS_KEYS = {
    "blocks": "height",
    "transactions": "block_id",
    "inputs": "transaction_id",
    "outputs": "transaction_id",
}
BLOOM_FILTER_COLUMNS = {
    "blocks": "hash",
    "transactions": "txid",
    "inputs": "previous_txid",
    "outputs": "address",
}

# Tables too small for one full-size file per core are split into smaller files, down to this size.
_MIN_FILE_BYTES = 1 << 20


def cluster(store: Store, file_bytes: int = 128 << 20) -> Snapshot:
    """Rewrite the four tables to new directories, sorted by access key, in one atomic commit."""
    pending_commit = store.begin()

    def rewrite_table(table: str) -> None:
        table_bytes = sum(pending_commit.tables[table].parts.values())
        num_files = compute_task_count(
            store.spark, table_bytes, _MIN_FILE_BYTES, file_bytes
        )
        # Using id as a secondary key lets a very large block or transaction span several files.
        sort_keys = [ACCESS_KEYS[table], "id"]
        clustered = (
            pending_commit.table(table)
            .repartitionByRange(num_files, *sort_keys)
            .sortWithinPartitions(*sort_keys)
        )
        options = {
            f"parquet.bloom.filter.enabled#{BLOOM_FILTER_COLUMNS[table]}": "true",
            "parquet.bloom.filter.adaptive.enabled": "true",
            "parquet.bloom.filter.max.bytes": str(8 << 20),
        }
        pending_commit.replace(table, clustered, **options)

    map_concurrently(store.spark, rewrite_table, ACCESS_KEYS)
    return pending_commit.commit()


def describe_file_layout(snapshot: Snapshot) -> DataFrame:
    """Report row, key and file counts per table, and how many files start in another's range."""
    layouts = (
        _describe_table_layout(snapshot.table(table), table) for table in ACCESS_KEYS
    )
    return reduce(DataFrame.union, layouts)


def _describe_table_layout(df: DataFrame, table: str) -> DataFrame:
    key = ACCESS_KEYS[table]
    file_ranges = df.groupBy("_metadata.file_path").agg(
        expr(f"min({key}) AS lowest"), expr(f"max({key}) AS highest")
    )
    # The unpartitioned window is safe because it has only one row per file.
    preceding_max = "max(highest) OVER (ORDER BY lowest RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    file_stats = file_ranges.selectExpr(
        f"{preceding_max} > lowest AS overlaps"
    ).selectExpr(
        "struct(count(*) AS file_count, count_if(overlaps) AS overlapping_files)"
    )
    key_stats = df.selectExpr(
        f"'{table}' AS table_name",
        "count(*) AS row_count",
        f"count(DISTINCT {key}) AS distinct_keys",
        f"min({key}) AS lowest_key",
        f"max({key}) AS highest_key",
    )
    return key_stats.withColumn("files", file_stats.scalar()).selectExpr(
        "* EXCEPT (files)", "files.*"
    )
