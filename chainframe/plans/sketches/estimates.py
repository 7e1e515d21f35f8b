"""Sketch-based estimates of distinct counts, quantiles, frequent addresses and txid membership."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from chainframe.ledger import Ledger
from chainframe.operators.bloom import build_bloom_filter, probe_bloom_filter
from chainframe.plans.analytics.daily import DAY_EXPR
from chainframe.plans.analytics.transactions import compute_output_totals
from chainframe.plans.ingest.documents import parse_fetches
from chainframe.sources.store import Snapshot, Store

ADDRESS_SKETCHES_TABLE = "daily_address_sketches"
TXID_FILTER_TABLE = "txid_filter"

# HyperLogLog with 2 ** 14 registers: at most 16 KB a day, and a standard error below 1 percent.
_REGISTER_BITS = 14

# Pre-aggregate map-side sketches into this many groups so that no single task merges them all.
_MERGE_GROUPS = 512


def write_address_sketches(ledger: Ledger, store: Store) -> Snapshot:
    """Write one mergeable HyperLogLog sketch of output addresses per day."""
    sketches = (
        ledger.in_blocks(ledger.outputs.filter("address IS NOT NULL"))
        .groupBy(expr(DAY_EXPR))
        .agg(
            expr("count(*) AS output_count"),
            # Hash the address first because the sketch ignores empty strings.
            expr(f"hll_sketch_agg(xxhash64(address), {_REGISTER_BITS}) AS sketch"),
        )
    )
    return store.write(ADDRESS_SKETCHES_TABLE, sketches)


def estimate_active_addresses(snapshot: Snapshot, window_days: int = 7) -> DataFrame:
    """Estimate distinct addresses per day and per trailing window, using only the sketches."""
    return (
        snapshot.table(ADDRESS_SKETCHES_TABLE)
        .selectExpr("*", f"explode(sequence(0, {window_days - 1})) AS age")
        .groupBy(expr("day + age AS day"))
        .agg(
            expr("sum(output_count) FILTER (WHERE age = 0) AS output_count"),
            expr(
                "max(hll_sketch_estimate(sketch)) FILTER (WHERE age = 0) AS day_addresses"
            ),
            expr("hll_sketch_estimate(hll_union_agg(sketch)) AS week_addresses"),
        )
        .filter("output_count IS NOT NULL")
    )


def estimate_value_quantiles(
    ledger: Ledger,
    percentiles: tuple[int, ...] = (1, 10, 25, 50, 75, 90, 99),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate transaction value percentiles with a relative rank error within ``rank_error``."""
    fractions = ", ".join(str(p / 100) for p in percentiles)
    estimates = compute_output_totals(ledger).selectExpr(
        "count(*) AS tx_count",
        f"array({', '.join(f'{p}L' for p in percentiles)}) AS percentile",
        f"percentile_approx(total_output, array({fractions}), {math.ceil(1 / rank_error)})"
        " AS total_output",
    )
    return (
        estimates.filter("tx_count > 0")
        .selectExpr("tx_count", "inline(arrays_zip(percentile, total_output))")
        .select("percentile", "tx_count", "total_output")
    )


def find_frequent_addresses(ledger: Ledger, min_share: float = 0.001) -> DataFrame:
    """Find the addresses that receive at least ``min_share`` of the outputs with an address.

    The result may include less frequent addresses, but none at or below half of ``min_share``.
    A single pass with one frequent-items sketch per task avoids shuffling all addresses. The
    sketch is sized for an error below a quarter of ``min_share``, so a threshold at three
    quarters satisfies both bounds.
    """
    max_items_tracked = math.ceil(12 / min_share)
    top_k = math.ceil(2 / min_share)
    partial_sketches = (
        ledger.outputs.filter("address IS NOT NULL")
        .selectExpr("address", f"spark_partition_id() % {_MERGE_GROUPS} AS merge_group")
        .groupBy("merge_group")
        .agg(
            expr("count(*) AS outputs"),
            expr(f"approx_top_k_accumulate(address, {max_items_tracked}) AS sketch"),
        )
    )
    # Combining zero sketches fails, so group by a constant: empty input then yields no groups.
    merged_sketch = partial_sketches.groupBy(expr("'all'")).agg(
        expr("sum(outputs) AS outputs"),
        expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
    )
    return (
        merged_sketch.selectExpr(
            "outputs", f"inline(approx_top_k_estimate(sketch, {top_k}))"
        )
        .filter(f"count >= {0.75 * min_share}D * outputs")
        .selectExpr("item AS address", "count AS estimated_outputs")
    )


def write_txid_filter(ledger: Ledger, store: Store) -> Snapshot:
    """Write a bloom filter of all stored txids, using about two bytes per txid."""
    return store.write(
        TXID_FILTER_TABLE, build_bloom_filter(ledger.transactions, "txid")
    )


def probe_txid_filter(fetches: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Flag each txid in the valid fetches that may be stored, using only the bloom filter."""
    txids = parse_fetches(fetches, "transactions").selectExpr(
        "explode(transactions.txid) AS txid"
    )
    return probe_bloom_filter(
        txids.distinct(), "txid", snapshot.table(TXID_FILTER_TABLE), "maybe_stored"
    )
