"""Skew-tolerant joins, and selective joins that use broadcasts and predicate pushdown."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from chainframe.scratch import materialize_with_count, materialize_measuring

# Maximum keys pushed down as a scan filter, where Parquet checks them against bloom filters.
_MAX_PUSHDOWN_KEYS = 500
# Maximum keys turned into equality predicates, which also let Parquet skip pages by min/max.
_MAX_EQUALITY_PREDICATES = 100
# Maximum key count at which a broadcast is forced, regardless of Spark's size estimate.
_MAX_BROADCAST_KEYS = 100_000


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a ``lookup_df`` that has few rows per key, such as an aggregate by the key.

    Adaptive execution splits a skewed key only if both sides of the join read directly from a
    shuffle, which a table that was just grouped by the join key does not. Joining on a computed
    copy of the key forces that shuffle. A lookup table that turns out small is still broadcast.
    """
    join_keys = [f"_{key}" for key in keys]
    key_exprs = [f"greatest({key}, {key}) AS _{key}" for key in keys]
    keyed_lookup = lookup_df.selectExpr(*key_exprs, f"* EXCEPT ({', '.join(keys)})")
    return (
        rows.selectExpr(*key_exprs, "*")
        .join(keyed_lookup, join_keys, how)
        .drop(*join_keys)
    )


def semi_join(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key appears in ``keys_df``. The key may be skewed on either side."""
    return lookup_join(rows, keys_df.select(key).distinct(), [key], "left_semi")


def materialize_keys(keys_df: DataFrame) -> DataFrame:
    """Materialize short keys. If there are few, broadcast them to avoid a shuffle in joins."""
    materialized, key_count = materialize_with_count(keys_df)
    return broadcast(materialized) if key_count <= _MAX_BROADCAST_KEYS else materialized


def lookup_join_nullable(
    rows: DataFrame, lookup_df: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Perform a left ``lookup_join`` on a string key that is often null.

    Null keys never match, so they are salted with ``spread_by`` to spread them across tasks.
    """
    salted_key = f"coalesce({key}, CAST({spread_by} AS STRING))"
    keyed_lookup = lookup_df.selectExpr(
        f"greatest({key}, {key}) AS _key", f"* EXCEPT ({key})"
    )
    join_condition = expr(f"{salted_key} = _key AND {key} IS NOT NULL")
    return rows.join(keyed_lookup, join_condition, "left").drop("_key")


def semi_join_with_pushdown(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Semi-join on a string or integer key, pushing a small key set down as a scan filter."""
    literal_expr = f"concat({key}, 'L')"
    if dict(keys_df.dtypes)[key] == "string":
        quoted = f"""concat("'", {key}, "'")"""
        hex_encoded = f"""concat("string(X'", hex({key}), "')")"""
        literal_expr = rf"IF({key} RLIKE r'^\w*\z', {quoted}, {hex_encoded})"
    key_literals = (
        keys_df.filter(f"{key} IS NOT NULL")
        .selectExpr(literal_expr)
        .take(_MAX_PUSHDOWN_KEYS + 1)
    )
    if len(key_literals) > _MAX_PUSHDOWN_KEYS:
        return semi_join(rows, keys_df, key)
    return rows.filter(
        f"{key} IN ({', '.join({literal for (literal,) in key_literals}) or 'NULL'})"
    )


def find_hot_hashes(
    rows: DataFrame, hash_expr: str, min_rows: int = 10_000
) -> list[int]:
    """Return the hash values that occur in at least 0.1% of the rows and ``min_rows`` rows.

    Frequencies are estimated from a sample with a fixed-size sketch. Returns at most 1,000 values.
    """
    sample_fraction = 0.05
    top_k_expr = f"approx_top_k({hash_expr}, 1000, 10000)"
    sample_size, top_k = (
        rows.sample(sample_fraction, seed=0).selectExpr("count(*)", top_k_expr).first()
    )
    return [
        value
        for value, frequency in top_k
        if frequency >= max(sample_size / 1000, min_rows * sample_fraction)
    ]


class SemiJoinFilter:
    """A materialized selection of rows whose integer ``key`` is used to filter much larger tables.

    Spark cannot predict that a filter or join leaves few rows, and would shuffle the large table
    before finding out. Once the rows are materialized, it knows their size and broadcasts them if
    they fit. Their keys, or the key range, also let the scan skip files that have no matches.
    """

    def __init__(self, rows: DataFrame, key: str):
        aggregates = "count(*)", f"min({key})", f"max({key})"
        self.rows, (self.count, *self._range) = materialize_measuring(rows, *aggregates)
        self._key, self._few = key, None
        if self.count <= _MAX_EQUALITY_PREDICATES:
            self._few = {value for (value,) in self.rows.select(key).dropna().collect()}

    def matching(self, large_df: DataFrame, key: str | None = None) -> DataFrame:
        """Return the rows of ``large_df`` whose ``key`` (default: the filter's key) is selected."""
        key = key or self._key
        return semi_join(self._near(large_df, key), self._keys_as(key), key)

    def others(self, large_df: DataFrame, key: str) -> DataFrame:
        """Return the rows of ``large_df`` whose ``key`` is not selected."""
        return lookup_join(large_df, self._keys_as(key).distinct(), [key], "left_anti")

    def joined_to(self, large_df: DataFrame) -> DataFrame:
        """Inner-join ``large_df`` with the selected rows."""
        return self._near(large_df, self._key).join(self.rows, self._key)

    def _keys_as(self, alias: str) -> DataFrame:
        return self.rows.selectExpr(f"{self._key} AS {alias}")

    def _near(self, large_df: DataFrame, key: str) -> DataFrame:
        min_key, max_key = self._range
        if min_key is None:
            return large_df.filter("false")
        in_range = large_df.filter(f"{key} BETWEEN {min_key} AND {max_key}")
        if not self._few:
            return in_range
        return in_range.filter(
            " OR ".join(f"{key} = {value}" for value in sorted(self._few))
        )


def count_rows_per_side(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Count the rows per key on each side of a join, as ``lefts`` and ``rights``."""
    tagged_keys = left.selectExpr(key, "true AS is_left").union(
        right.selectExpr(key, "false")
    )
    return tagged_keys.groupBy(key).agg(
        expr("count_if(is_left) AS lefts"), expr("count_if(NOT is_left) AS rights")
    )


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, tile: int = 1_000
) -> DataFrame:
    """Perform a many-to-many inner join, salting skewed keys to spread them across tasks.

    A key with m left and n right rows has a small input but m * n output rows, which adaptive
    execution cannot predict. Such a key is split into a grid of cells of about ``tile`` rows per
    side, and the cells are joined in different tasks. Both sides are read twice.
    """
    grid_sizes = (
        count_rows_per_side(left, right, key)
        .selectExpr(
            key, f"ceil(lefts / {tile}) AS _lefts", f"ceil(rights / {tile}) AS _rights"
        )
        .filter("_lefts * _rights > 1")
    )
    # Fix the partition count, or adaptive execution would coalesce the cells for their small input.
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    join_keys = [key, "_left", "_right"]

    def add_salt(rows: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        salted = lookup_join(rows, grid_sizes, [key]).selectExpr(
            *rows.columns,
            f"pmod(xxhash64({', '.join(rows.columns)}), coalesce({salt_col}s, 1)) AS {salt_col}",
            f"explode(sequence(0, coalesce({replica_col}s, 1) - 1)) AS {replica_col}",
        )
        return salted.repartition(num_partitions, *join_keys)

    joined = add_salt(left, "_left", "_right").join(
        add_salt(right, "_right", "_left"), join_keys
    )
    return joined.drop("_left", "_right")
