"""Intermediate tables in the cluster's shared folder, ``spark.checkpoint.dir``.

A written table survives the loss of any executor and cuts lineage. Unlike a cached frame it is
also read column by column, and its true size is what Spark checks before it broadcasts it.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from chainframe.sources.filesystem import resolve_hadoop_path, write_parquet

_scoped_scratch_folders: ContextVar[list[str]] = ContextVar("scratch_folders")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="chainframe-"))
    return spark.sparkContext.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new unique path under the shared directory."""
    folder = (
        f"{get_shared_folder(spark).rstrip('/')}/chainframe/{prefix}-{uuid.uuid4().hex}"
    )
    _scoped_scratch_folders.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the paths that ``new_scratch_path`` allocated within this scope.

    Write or collect results before exiting: DataFrames backed by those paths become unreadable.
    """
    scratch_folders: list[str] = []
    token = _scoped_scratch_folders.set(scratch_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in scratch_folders:
            filesystem, path = resolve_hadoop_path(spark, folder)
            filesystem.delete(path, True)


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, by default in the same session."""
    spark = spark or rows.sparkSession
    folder = new_scratch_path(spark, "table")
    write_parquet(rows, folder)
    return spark.read.schema(rows.schema).parquet(folder)


def materialize_measuring(rows: DataFrame, *aggregates: str) -> tuple[DataFrame, list]:
    """Materialize ``rows`` and collect SQL aggregates as observed metrics in the same job."""
    observation = Observation()
    names = [f"measure{i}" for i in range(len(aggregates))]
    metric_exprs = (
        expr(f"{aggregate} AS {name}") for aggregate, name in zip(aggregates, names)
    )
    materialized = materialize(rows.observe(observation, *metric_exprs))
    metrics = observation.get
    return materialized, [metrics[name] for name in names]


def materialize_with_count(
    rows: DataFrame, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count those matching ``condition`` in the same job."""
    materialized, (count,) = materialize_measuring(rows, f"count_if({condition})")
    return materialized, count
