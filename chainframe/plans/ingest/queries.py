"""Ingest jobs that run against a data directory. Jobs that write use a scratch store."""

from pyspark.sql import DataFrame, SparkSession

from chainframe.functions.json_text import get_json_field
from chainframe.plans.analytics import lookups, reports
from chainframe.plans.ingest import flatten, monitoring, numbering, reorg, screening
from chainframe.plans.ingest.append import QUARANTINE_TABLE
from chainframe.plans.ingest.documents import parse_fetches
from chainframe.plans.ingest.sync import load, sync_from_folder
from chainframe.plans.upkeep.inspection import compute_block_stats_from_height
from chainframe.scratch import materialize
from chainframe.sources.key_index import build_key_indexes
from chainframe.sources.ledger_store import (
    create_scratch_ledger_store,
    get_stored_ledger,
)
from chainframe.sources.store import Store
from chainframe.sources.tables import read_feed, read_ledger


def flatten_block_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the block header from the first valid document at each height."""
    return flatten.extract_block_headers(read_feed(spark, data_dir, "block_fetches"))


def flatten_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per fetched txid, with its chain position and its fee in satoshis."""
    transactions = flatten.extract_transactions(
        read_feed(spark, data_dir, "block_fetches")
    )
    return transactions.selectExpr(
        "txid",
        "height",
        "hash AS block_hash",
        "position",
        "version",
        "size",
        "weight",
        "fee",
    )


def flatten_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inputs of the fetched transactions, including coinbase inputs."""
    inputs = flatten.extract_items(
        read_feed(spark, data_dir, "block_fetches"), "inputs"
    )
    return inputs.selectExpr(
        "txid",
        "position",
        "height",
        "previous_txid",
        "previous_vout",
        "sequence",
        "script_sig",
        f"{get_json_field('script_sig', 'hex')} AS script_hex",
    )


def flatten_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outputs of the fetched transactions, with exact values and their addresses."""
    outputs = flatten.extract_items(
        read_feed(spark, data_dir, "block_fetches"), "outputs"
    )
    return outputs.selectExpr(
        "txid",
        "position",
        "height",
        "vout",
        "value",
        "address",
        "script_pubkey",
        f"{get_json_field('script_pubkey', 'type')} AS script_type",
    )


def assign_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign ids to the rows of the new blocks, continuing each table's id sequence."""
    ledger = read_ledger(spark, data_dir)
    fetches = flatten.filter_above_stored_height(
        read_feed(spark, data_dir, "block_fetches"), ledger
    )
    selected_blocks = flatten.select_block_per_height(
        parse_fetches(fetches, "transactions")
    )
    blocks = materialize(selected_blocks.selectExpr("height", "transactions"))
    stored_txids = ledger.having(
        "transactions", "txid", flatten.explode_transactions(blocks)
    )
    return numbering.list_assigned_ids(
        numbering.assign_ids(blocks, stored_txids, numbering.get_max_ids(ledger))
    )


def reject_invalid_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and invalid fetches to separate tables and return the rejections with reasons."""
    fetches = read_feed(spark, data_dir, "block_fetches")
    snapshot = screening.split_fetches(fetches, Store.scratch(spark))
    return snapshot.table(QUARANTINE_TABLE).selectExpr("fetch_id", "height", "reason")


def repeated_and_rival_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each valid document as a new, duplicate or competing block at its height."""
    fetches = read_feed(spark, data_dir, "block_fetches")
    return screening.classify_fetched_blocks(fetches, read_ledger(spark, data_dir))


def repeated_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions in new blocks that are dropped for having a duplicate txid."""
    fetches = read_feed(spark, data_dir, "block_fetches")
    return screening.find_duplicate_transactions(fetches, read_ledger(spark, data_dir))


def reconcile_fetched_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile refetched blocks against their stored copies."""
    fetches = read_feed(spark, data_dir, "block_fetches")
    return screening.reconcile_blocks(fetches, read_ledger(spark, data_dir))


def sync_height_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the action a sync would take for each pending height."""
    return monitoring.compute_height_status(
        read_feed(spark, data_dir, "block_fetches"),
        read_feed(spark, data_dir, "node_polls"),
        read_ledger(spark, data_dir),
    )


def sync_lag_by_poll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how far the sync lagged behind the node at each poll."""
    return monitoring.compute_lag_by_poll(
        read_feed(spark, data_dir, "block_fetches"),
        read_feed(spark, data_dir, "node_polls"),
        read_ledger(spark, data_dir),
    )


def sync_new_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one sync and return statistics for each added block, read back from the store."""
    store = create_scratch_ledger_store(spark, data_dir)
    sync_result = sync_from_folder(store, data_dir)
    return compute_block_stats_from_height(
        get_stored_ledger(store.latest()), sync_result.first_height
    )


def sync_then_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one sync, then report all high-volume blocks in the store, both existing and new."""
    store = create_scratch_ledger_store(spark, data_dir)
    sync_from_folder(store, data_dir)
    return reports.high_volume_blocks(get_stored_ledger(store.latest()), limit=None)


def maintain_key_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the ledger, append the new blocks in two batches, and count matches per request."""
    store = create_scratch_ledger_store(spark, data_dir)
    ledger = get_stored_ledger(build_key_indexes(store))
    fetches = flatten.filter_above_stored_height(
        read_feed(spark, data_dir, "block_fetches"), ledger
    )
    for batch in flatten.split_at_median_height(fetches):
        load(store, batch)
    return lookups.count_matches(
        read_feed(spark, data_dir, "lookup_requests"), store.latest()
    )


def rewind_to_fork(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete and return the blocks above the last stored block that matches the node's chain."""
    fetches = read_feed(spark, data_dir, "reorg_fetches")
    return reorg.rewind_store(create_scratch_ledger_store(spark, data_dir), fetches)


def recover_from_reorg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Switch the ledger to the node's new branch and return each transaction's outcome."""
    fetches = read_feed(spark, data_dir, "reorg_fetches")
    return reorg.apply_reorg(create_scratch_ledger_store(spark, data_dir), fetches)
