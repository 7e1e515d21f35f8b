"""Read and write bucketed, sorted Parquet folders that Spark can join without a shuffle.

Spark stores bucketing metadata in its catalog. A table is registered only long enough to write the
files or resolve a DataFrame. The table is external, so dropping it does not delete the files.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from chainframe.sources.filesystem import to_qualified_uri


def write_sorted_run(
    df: DataFrame, folder: str, keys: Sequence[str], num_buckets: int
) -> None:
    """Write sorted files to a new folder, one per bucket if ``df`` is partitioned the same way."""
    spark = df.sparkSession
    writer = df.write.bucketBy(num_buckets, *keys).sortBy(*keys)
    with _temporary_table(spark) as table_name:
        writer.saveAsTable(
            table_name, format="parquet", path=to_qualified_uri(spark, folder)
        )


def read_sorted_run(
    spark: SparkSession, folder: str, schema: str, keys: Sequence[str], num_buckets: int
) -> DataFrame:
    """Read a folder written by ``write_sorted_run`` with the same keys and bucket count."""
    columns = ", ".join(keys)
    location = to_qualified_uri(spark, folder).replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_table(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) USING parquet CLUSTERED BY ({columns})"
            f" SORTED BY ({columns}) INTO {num_buckets} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table_name)


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"sorted_run_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
