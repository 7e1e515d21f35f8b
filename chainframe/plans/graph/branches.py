"""Branch analysis of the stored block tree."""

from pyspark.sql import DataFrame

from chainframe.ledger import Ledger
from chainframe.operators.dedupe import first_per_key
from chainframe.operators.forests import Forest


def assign_branches(ledger: Ledger) -> DataFrame:
    """Return each block's root, its depth and whether it is on that root's longest branch.

    A block's parent matches its previous hash and is exactly one height lower; a block with no
    parent is a root. Ties between equally deep tips are broken by lowest id.
    """
    blocks = ledger.blocks.selectExpr("id AS node", "hash", "height", "previous_hash")
    parents = blocks.selectExpr(
        "hash AS previous_hash", "height + 1 AS height", "node AS parent"
    )
    blocks_with_parents = blocks.join(parents, ["previous_hash", "height"], "left")
    forest = Forest(blocks_with_parents.select("node", "parent"))
    tips = first_per_key(forest.roots(), ["root"], "depth DESC, node").select("node")
    longest_branches = forest.lineages(tips).selectExpr(
        "node", "true AS on_longest_branch"
    )
    return (
        blocks.join(forest.roots(), "node")
        .join(longest_branches, "node", "left")
        .join(blocks.selectExpr("node AS root", "hash AS root_hash"), "root")
        .selectExpr("hash", "height", "root_hash", "depth", "on_longest_branch")
        .fillna({"on_longest_branch": False})
    )
