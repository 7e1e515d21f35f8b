"""Block-level audits: parent links and merkle roots."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from chainframe.functions.hashes import hash_hex_to_bytes, hash_bytes_to_hex
from chainframe.ledger import Ledger
from chainframe.operators.merkle import compute_merkle_roots
from chainframe.operators.ordered import by_value, running_maxima, running_sums


def links(ledger: Ledger) -> DataFrame:
    """Return each block's parent link status, preceding height gap and competing block count.

    ``link`` is ``none`` if the previous hash is null, ``linked`` if the parent is stored one height
    lower, ``broken`` if only other blocks are stored at that height, and ``gap`` if none are.
    """
    heights = (
        ledger.blocks.groupBy("height")
        .agg(expr("count(*) - 1 AS rivals"))
        .selectExpr("*", "height AS stored")
    )
    height_gaps = running_maxima(
        by_value(heights, "height"), ["stored"], "height"
    ).selectExpr("height", "height - stored_before - 1 AS missing_below", "rivals")
    parents = ledger.blocks.selectExpr(
        "hash AS previous_hash", "height AS parent_height"
    )
    return (
        ledger.blocks.join(parents, "previous_hash", "left")
        .join(height_gaps, "height")
        .selectExpr(
            "hash",
            "height",
            """CASE WHEN previous_hash IS NULL THEN 'none'
                    WHEN parent_height = height - 1 THEN 'linked'
                    WHEN missing_below = 0 THEN 'broken'
                    ELSE 'gap' END AS link""",
            "missing_below",
            "rivals",
        )
    )


def verify_merkle_roots(ledger: Ledger) -> DataFrame:
    """Recompute each block's merkle root from its transactions in id order.

    A match proves that all of the block's transactions are stored in the correct order. The
    computed root is null if the block has no transactions or any txid is not a valid hash.
    """
    transactions = ledger.transactions.selectExpr("block_id", "id", "txid", "1 AS one")
    leaves = running_sums(
        by_value(transactions, "id"), ["one"], "id", ["block_id"]
    ).selectExpr(
        "block_id AS tree",
        "one_before AS position",
        "one_overall AS width",
        f"{hash_hex_to_bytes('txid')} AS node",
    )
    roots = compute_merkle_roots(leaves).selectExpr(
        "tree AS id", f"{hash_bytes_to_hex('node')} AS computed_root"
    )
    return ledger.blocks.join(roots, "id", "left").selectExpr(
        "hash",
        "height",
        "computed_root",
        "computed_root <=> lower(merkle_root) AS matches",
    )
