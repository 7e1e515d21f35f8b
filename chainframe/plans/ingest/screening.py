"""Validate fetches, detect duplicate hashes and txids, and reconcile blocks with the ledger."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from chainframe.functions.amounts import list_sum
from chainframe.ledger import Ledger
from chainframe.operators.joins import lookup_join, semi_join
from chainframe.plans.ingest.append import QUARANTINE_TABLE
from chainframe.plans.ingest.documents import (
    IS_VALID,
    parse_fetches,
    get_rejected_fetches,
)
from chainframe.plans.ingest.flatten import (
    filter_above_stored_height,
    select_block_per_height,
    deduplicate_transactions,
    explode_transactions,
)
from chainframe.plans.upkeep.inspection import compute_block_stats
from chainframe.scratch import materialize, scratch_scope
from chainframe.sources.store import Snapshot, Store

VALID_FETCHES_TABLE = "valid_fetches"


def split_fetches(fetches: DataFrame, store: Store) -> Snapshot:
    """Write each distinct fetch to ``valid_fetches`` or, with its reason, to ``quarantine``."""
    pending_commit = store.begin()
    with scratch_scope(store.spark):
        validated_df = materialize(
            parse_fetches(fetches).selectExpr(*fetches.columns, "reason")
        )
        valid_df = (
            validated_df.filter(IS_VALID).drop("reason").dropDuplicates(["fetch_id"])
        )
        pending_commit.replace_all(
            {
                QUARANTINE_TABLE: get_rejected_fetches(validated_df),
                VALID_FETCHES_TABLE: valid_df,
            }
        )
    return pending_commit.commit()


def classify_fetched_blocks(fetches: DataFrame, ledger: Ledger) -> DataFrame:
    """Classify each valid fetch against the stored blocks and earlier fetches.

    The verdict is ``stored`` if its hash is stored, or ``rival_of_stored`` if only its height is.
    Otherwise the first valid fetch at a height is ``new``, and a later one is a ``repeat`` if it
    has the same hash or a ``rival`` if it does not.
    """
    valid_df = materialize(
        parse_fetches(fetches)
        .filter(IS_VALID)
        .selectExpr("fetch_id", "height", "hash")
        .distinct()
    )
    stored_heights = ledger.blocks.selectExpr(
        "height", "true AS height_is_stored"
    ).distinct()
    first_fetch_per_height = (
        valid_df.groupBy("height")
        .agg(
            expr("min(fetch_id) AS first_fetch_id"),
            expr("min_by(hash, fetch_id) AS first_hash"),
        )
        .join(stored_heights, "height", "left")
    )
    stored_hashes = ledger.blocks.selectExpr("hash", "true AS hash_is_stored")
    return (
        lookup_join(valid_df, first_fetch_per_height, ["height"])
        .join(stored_hashes, "hash", "left")
        .selectExpr(
            "fetch_id",
            "height",
            "hash",
            """CASE WHEN hash_is_stored THEN 'stored'
                    WHEN height_is_stored THEN 'rival_of_stored'
                    WHEN fetch_id = first_fetch_id THEN 'new'
                    WHEN hash = first_hash THEN 'repeat'
                    ELSE 'rival' END AS verdict""",
        )
    )


def find_duplicate_transactions(fetches: DataFrame, ledger: Ledger) -> DataFrame:
    """Return the transactions in new blocks that duplicate a ``stored`` or ``earlier`` txid.

    ``first_height`` is the height of the retained row, or null if it is stored without its block.
    """
    blocks = select_block_per_height(
        parse_fetches(filter_above_stored_height(fetches, ledger), "transactions")
    )
    transactions = materialize(
        explode_transactions(blocks).selectExpr(
            "height", "position", "txid", "input_count", "output_count"
        )
    )
    first_occurrences = deduplicate_transactions(transactions).selectExpr(
        "txid", "height AS kept_height", "position AS kept_position"
    )
    stored_txids = semi_join(
        ledger.transactions_with_blocks("left"), transactions, "txid"
    ).selectExpr("txid", "true AS is_stored", "height AS stored_height")
    return (
        lookup_join(
            transactions, first_occurrences.join(stored_txids, "txid", "left"), ["txid"]
        )
        .filter("is_stored OR height <> kept_height OR position <> kept_position")
        .selectExpr(
            "height",
            "position",
            "txid",
            "IF(is_stored, 'stored', 'earlier') AS reason",
            "IF(is_stored, stored_height, kept_height) AS first_height",
            "input_count AS dropped_inputs",
            "output_count AS dropped_outputs",
        )
    )


def reconcile_blocks(fetches: DataFrame, ledger: Ledger) -> DataFrame:
    """Compare the selected blocks at or below the highest stored height with their stored copies.

    A block stored under the same hash has status ``same``, or ``differs`` after a corrupt load;
    differences are stored minus fetched. Otherwise the status is ``replaced`` if a reorganisation
    changed the block at that height, or ``not_stored`` if the height is missing from the ledger.
    """
    max_height = ledger.highest_height()
    refetched_df = fetches.filter(
        "false" if max_height is None else f"height <= {max_height}"
    )
    summaries = parse_fetches(refetched_df, "transactions", "total_output").selectExpr(
        "fetch_id",
        "reason",
        "height",
        "hash",
        "coalesce(array_size(transactions), 0) AS sent_transactions",
        f"{list_sum('transactions.input_count')} AS sent_inputs",
        f"{list_sum('transactions.output_count')} AS sent_outputs",
        f"{list_sum('total_output')} AS sent_value",
    )
    fetched_blocks = materialize(select_block_per_height(summaries))
    matched_ledger = ledger.of_blocks(semi_join(ledger.blocks, fetched_blocks, "hash"))
    stored_heights = ledger.blocks.selectExpr(
        "height", "true AS height_is_stored"
    ).distinct()
    differences = (
        fetched_blocks.join(
            compute_block_stats(matched_ledger).drop("height"), "hash", "left"
        )
        .join(stored_heights, "height", "left")
        .selectExpr(
            "*",
            "tx_count - sent_transactions AS tx_diff",
            "input_count - sent_inputs AS input_diff",
            "output_count - sent_outputs AS output_diff",
            "value_sum - sent_value AS value_diff",
        )
    )
    return differences.selectExpr(
        "height",
        "hash",
        """CASE WHEN tx_diff IS NULL THEN IF(height_is_stored, 'replaced', 'not_stored')
                WHEN tx_diff = 0 AND input_diff = 0 AND output_diff = 0 AND value_diff = 0
                THEN 'same' ELSE 'differs' END AS status""",
        "tx_diff",
        "input_diff",
        "output_diff",
        "value_diff",
    )
