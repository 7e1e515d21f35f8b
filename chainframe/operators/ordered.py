"""Running totals, trailing windows and gap detection without moving all rows to one task.

A plain window function processes a whole window partition in one task. Here the ordering is split
into range buckets of bounded size, identified by the ``stretch`` column. Each bucket is its own
window partition, and only one summary row per bucket is carried over to the next.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from chainframe.scratch import materialize, materialize_with_count
from chainframe.session import compute_task_count

RANGE_BUCKET_BITS = 16
ROWS_PER_PARTITION = 1_000_000

_MIN_ROWS_PER_PARTITION = 40_000


def by_value(df: DataFrame, order_col: str, bits: int = RANGE_BUCKET_BITS) -> DataFrame:
    """Add a ``stretch`` bucket column for an ordering by unique integers, such as heights or IDs."""
    return df.selectExpr("*", f"shiftright({order_col}, {bits}) AS stretch")


def by_range(df: DataFrame, *order_cols: str) -> DataFrame:
    """Add a ``stretch`` bucket column for any ordering, using range partitioning.

    Range boundaries are sampled, so the result is materialized to keep all reads consistent.
    """
    partitioned = df.repartitionByRange(*order_cols)
    return materialize(partitioned.selectExpr("*", "spark_partition_id() AS stretch"))


def partition_by_range(
    df: DataFrame, order_cols: Sequence[str], most: int = ROWS_PER_PARTITION
) -> tuple[DataFrame, int]:
    """Range-partition already distinct rows and materialize them with a ``piece`` partition ID.

    Each partition holds up to about ``most`` rows. Also returns the number of partitions.
    """
    df, row_count = materialize_with_count(df)
    num_partitions = compute_task_count(
        df.sparkSession, row_count, _MIN_ROWS_PER_PARTITION, most
    )
    partitioned = (
        df.repartitionByRange(num_partitions, *order_cols)
        if num_partitions > 1
        else df.coalesce(1)
    )
    return (
        materialize(partitioned.selectExpr("*", "spark_partition_id() AS piece")),
        num_partitions,
    )


def running_sums(
    df: DataFrame, columns: Sequence[str], order_by: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``<column>_before`` and ``<column>_overall``: sums over the preceding and over all rows.

    ``df`` needs a ``stretch`` column that is non-decreasing along ``order_by``, and is read twice.
    Sums restart at 0 for each group in ``group_cols``, which must not be null.
    """
    return _add_running_aggregates(
        df, columns, order_by, group_cols, "sum", "coalesce({}, 0) + coalesce({}, 0)"
    )


def running_maxima(
    df: DataFrame, columns: Sequence[str], order_by: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add running maxima, like ``running_sums``; ``<column>_before`` is null in the first row."""
    return _add_running_aggregates(
        df, columns, order_by, group_cols, "max", "greatest({}, {})"
    )


def _add_running_aggregates(
    df: DataFrame,
    columns: Sequence[str],
    order_by: str,
    group_cols: Sequence[str],
    agg_func: str,
    merge_template: str,
) -> DataFrame:
    bucket_keys = [*group_cols, "stretch"]
    preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    group_window = f"PARTITION BY {', '.join(group_cols)}" if group_cols else ""
    cross_bucket_window = f"{group_window} ORDER BY stretch {preceding_frame}"
    bucket_window = (
        f"PARTITION BY {', '.join(bucket_keys)} ORDER BY {order_by} {preceding_frame}"
    )

    bucket_summaries = df.groupBy(*bucket_keys).agg(
        *(expr(f"{agg_func}({c}) AS {c}") for c in columns)
    )
    bucket_offsets = bucket_summaries.selectExpr(
        *bucket_keys,
        *(
            f"{agg_func}({c}) OVER ({cross_bucket_window}) AS {c}_carried"
            for c in columns
        ),
        *(f"{agg_func}({c}) OVER ({group_window}) AS {c}_overall" for c in columns),
    )
    running_exprs = {
        c: merge_template.format(
            f"{c}_carried", f"{agg_func}({c}) OVER ({bucket_window})"
        )
        for c in columns
    }
    # Every row has a match, but an inner join would push a null check into one of the two reads
    # of ``df``, which would stop them from reusing the same shuffle.
    return df.join(bucket_offsets, bucket_keys, "left").selectExpr(
        *(name for name in df.columns if name != "stretch"),
        *(f"{running_exprs[c]} AS {c}_before" for c in columns),
        *(f"{c}_overall" for c in columns),
    )


def add_trailing_aggregates(
    df: DataFrame,
    order_col: str,
    aggregates: dict[str, tuple[str, int]],
    bits: int = RANGE_BUCKET_BITS,
) -> DataFrame:
    """Add aggregates over a trailing window, ordered by the unique integer column ``order_col``.

    ``aggregates`` maps each new column to an aggregate expression and its lookback r: the window
    for value n covers n - r to n - 1. The last rows of each bucket are replicated into the next.
    """
    max_lookback = max(lookback for _, lookback in aggregates.values())
    buckets_expr = f"sequence(shiftright({order_col}, {bits}), shiftright({order_col} + {max_lookback}, {bits}))"
    window_exprs = (
        f"{aggregate} OVER (PARTITION BY stretch ORDER BY {order_col}"
        f" RANGE BETWEEN {lookback} PRECEDING AND 1 PRECEDING) AS {name}"
        for name, (aggregate, lookback) in aggregates.items()
    )
    return (
        df.selectExpr("*", f"explode({buckets_expr}) AS stretch")
        .selectExpr("*", *window_exprs)
        .filter(f"stretch = shiftright({order_col}, {bits})")
        .drop("stretch")
    )


def find_first_missing(df: DataFrame, column: str, start: int) -> int:
    """Return the smallest integer >= ``start`` not in ``column``, without enumerating a range."""
    # The first missing value is either ``start`` or the successor of an existing value.
    candidates = df.filter(f"{column} >= {start}").selectExpr(
        f"stack(2, {column}, true, {column} + 1, false) AS (candidate, present)"
    )
    min_value, first_gap = (
        candidates.groupBy("candidate")
        .agg(expr("bool_or(present) AS present"))
        .selectExpr("min(candidate)", "min(candidate) FILTER (WHERE NOT present)")
        .first()
    )
    return first_gap if min_value == start else start
