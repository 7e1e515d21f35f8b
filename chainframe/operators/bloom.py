"""A distributed Bloom filter, stored as a table so it never has to fit on a single machine.

This is a blocked Bloom filter (Putze, Sanders and Singler, 2007). Each key hashes to one row of
eight 64-bit words and sets one bit in each. Building is a group-by, and probing is an equi-join.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

_WORD_INDEXES = range(8)

# Sixteen bits per key, for a false positive rate of about 0.1%.
KEYS_PER_ROW = 32


def build_bloom_filter(df: DataFrame, key_col: str) -> DataFrame:
    """Build a Bloom filter from a column of distinct keys. Each row also stores the filter size."""
    num_slots = math.ceil(df.count() / KEYS_PER_ROW) or 1
    # Shuffle before aggregating: keys within a task rarely share a slot, and their hashes are much
    # smaller than partially aggregated filter rows.
    return (
        _add_hash_columns(df, key_col, num_slots)
        .select("slot", "_bits")
        .repartition("slot")
        .groupBy("slot")
        .agg(
            expr(f"{num_slots}L AS size"),
            *(expr(f"bit_or({_bit_mask(w)}) AS word{w}") for w in _WORD_INDEXES),
        )
    )


def probe_bloom_filter(
    df: DataFrame, key_col: str, bloom_df: DataFrame, output_col: str
) -> DataFrame:
    """Add the boolean column ``output_col``, which is false only if the key is definitely absent."""
    (num_slots,) = bloom_df.select("size").first() or (1,)
    all_bits_set = " AND ".join(
        f"(word{w} & {_bit_mask(w)}) <> 0" for w in _WORD_INDEXES
    )
    joined_df = _add_hash_columns(df, key_col, num_slots).join(bloom_df, "slot", "left")
    return joined_df.selectExpr(
        *df.columns, f"coalesce({all_bits_set}, false) AS {output_col}"
    )


def _add_hash_columns(df: DataFrame, key_col: str, num_slots: int) -> DataFrame:
    return df.selectExpr(
        "*",
        f"pmod(xxhash64({key_col}), {num_slots}) AS slot",
        f"xxhash64('bits', {key_col}) AS _bits",
    )


def _bit_mask(word_idx: int) -> str:
    return f"shiftleft(1L, CAST(shiftright(_bits, {6 * word_idx}) & 63 AS INT))"
