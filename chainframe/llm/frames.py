"""Shared helpers for corpus operators: materializing results and joining them to documents."""

import json
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, from_json, inline, lit

from chainframe.scratch import materialize, materialize_measuring
from chainframe.session import enable_skew_join_optimization

# Composite document key, mapping each key column name to its SQL expression.
DOCUMENT_KEY = {"doc_id": "CAST(doc_id AS BIGINT)", "variant": "xxhash64(text)"}

BROADCAST_BYTES = 32 << 20

_DROP_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def key_columns(keys: Mapping[str, str] = DOCUMENT_KEY) -> list[str]:
    """Return the keys as aliased SQL expressions for ``selectExpr``."""
    return [f"{expr} AS {name}" for name, expr in keys.items()]


def settle(rows: DataFrame) -> DataFrame:
    """Materialize rows to shared storage so that they survive executor loss."""
    return materialize_with_metrics(rows)[0]


def materialize_with_metrics(
    rows: DataFrame, *aggregates: str
) -> tuple[DataFrame, list]:
    """Materialize rows and evaluate SQL aggregates in the same job. Null metrics become 0.

    The job's shuffle files are cleaned up as soon as the table is written, so an operator's peak
    disk usage is that of its largest step rather than the sum of all its steps.
    """
    spark = rows.sparkSession
    enable_skew_join_optimization(spark)
    previous_setting = spark.conf.get(_DROP_SHUFFLE_FILES, "false")
    spark.conf.set(_DROP_SHUFFLE_FILES, "true")
    try:
        if not aggregates:
            return materialize(rows), []
        materialized_df, metrics = materialize_measuring(rows, *aggregates)
        return materialized_df, [metric or 0 for metric in metrics]
    finally:
        spark.conf.set(_DROP_SHUFFLE_FILES, previous_setting)


def attach(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Mapping[str, str] = DOCUMENT_KEY,
    how: str = "left",
    extra_bytes: str = "0",
) -> DataFrame:
    """Join a narrow ``lookup_df`` (one row per key) to wide ``rows`` using null-safe equality.

    ``keys`` maps each join key in ``lookup_df`` to its SQL expression over ``rows``. The other
    lookup columns are added, replacing any with the same name. The lookup table is materialized and
    its size estimated, with ``extra_bytes`` as the per-row size of strings and arrays. It is
    broadcast if it fits in ``BROADCAST_BYTES``, which avoids shuffling the text; otherwise both
    sides are shuffled.
    """
    row_bytes = f"{8 * (len(lookup_df.columns) + 2 * len(keys) + 2)}L + {extra_bytes}"
    materialized_df, (size_bytes,) = materialize_with_metrics(
        lookup_df, f"sum({row_bytes})"
    )
    tag = uuid.uuid4().hex[:8]
    left_aliases = {name: f"key_{tag}_{name}" for name in keys}
    right_aliases = {name: f"fact_{tag}_{name}" for name in lookup_df.columns}
    right_df = materialized_df.toDF(*right_aliases.values())
    joined_df = rows.withColumns(
        {left_aliases[name]: F.expr(expr) for name, expr in keys.items()}
    ).join(
        broadcast(right_df) if size_bytes <= BROADCAST_BYTES else right_df,
        F.expr(
            " AND ".join(
                f"{left_aliases[name]} <=> {right_aliases[name]}" for name in keys
            )
        ),
        how,
    )
    added_cols = {
        name: col(right_aliases[name]) for name in lookup_df.columns if name not in keys
    }
    return joined_df.withColumns(added_cols).drop(
        *left_aliases.values(), *right_aliases.values()
    )


def deduplicate_repeated_keys(
    rows: DataFrame, duplicate_keys_df: DataFrame, keys: Mapping[str, str]
) -> DataFrame:
    """Keep one row for each key in ``duplicate_keys_df``. Other rows bypass the aggregation."""
    if duplicate_keys_df.isEmpty():
        return rows
    duplicate_keys_df = duplicate_keys_df.select(*keys)
    deduplicated_df = (
        attach(rows, duplicate_keys_df, keys, "left_semi")
        .selectExpr(*key_columns(keys), "struct(*) AS row")
        .groupBy(*keys)
        .agg(F.expr("min_by(row, xxhash64(to_json(row))) AS row"))
    )
    return attach(rows, duplicate_keys_df, keys, "left_anti").union(
        deduplicated_df.select("row.*")
    )


def distinct_documents(documents: DataFrame) -> tuple[DataFrame, int]:
    """Return one row per document key and a conservative byte estimate for their IDs and texts."""
    counts_df, (size_bytes,) = materialize_with_metrics(
        documents.selectExpr(
            *key_columns(), "coalesce(octet_length(text), 0) + 64L AS bytes"
        )
        .groupBy(*DOCUMENT_KEY, "bytes")
        .count(),
        "sum(bytes)",
    )
    return (
        deduplicate_repeated_keys(
            documents, counts_df.filter("count > 1"), DOCUMENT_KEY
        ),
        size_bytes,
    )


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping], schema: str
) -> DataFrame:
    """Embed a few rows in the query plan so executors can read them without a Python worker."""
    parsed = from_json(lit(json.dumps(list(rows))), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(inline(parsed))
