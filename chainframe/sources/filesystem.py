"""File utilities for any Hadoop-compatible file system (HDFS, object storage, local disk)."""

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``location``."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def to_qualified_uri(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a fully qualified URI."""
    filesystem, path = resolve_hadoop_path(spark, location)
    return filesystem.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    filesystem, path = resolve_hadoop_path(spark, location)
    return filesystem.exists(path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    filesystem, path = resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in filesystem.globStatus(path)]


def size_in_bytes(spark: SparkSession, location: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    filesystem, path = resolve_hadoop_path(spark, location)
    return filesystem.getContentSummary(path).getLength()


def write_parquet(rows: DataFrame, folder: str, **options: str) -> None:
    """Write ``rows`` as Parquet to a directory that must not already exist."""
    # By default Parquet first checks the page size after 100 rows, too late for multi-MB rows.
    rows.write.option("parquet.page.size.row.check.min", 4).options(**options).parquet(
        folder
    )


def read_text(spark: SparkSession, location: str) -> str:
    """Read the contents of a small UTF-8 file."""
    filesystem, path = resolve_hadoop_path(spark, location)
    stream = filesystem.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, location: str, text: str) -> None:
    """Atomically create a small file, raising ``FileExistsError`` rather than overwriting."""
    filesystem, path = resolve_hadoop_path(spark, location)
    temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = filesystem.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if filesystem.exists(path) or not filesystem.rename(temp_path, path):
        raise FileExistsError(location)
