"""Compute the Merkle roots of many trees of any size."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from chainframe.functions.hashes import double_sha256
from chainframe.scratch import materialize_with_count


def compute_merkle_roots(leaves: DataFrame, levels_per_pass: int = 12) -> DataFrame:
    """Reduce leaves (``tree``, ``position``, ``width``, ``node``) to one ``node`` per tree.

    ``position`` ranges from 0 to ``width - 1``. Adjacent nodes are hashed in pairs, an unpaired
    last node is hashed with itself, and a null leaf makes the root null. Each pass reduces aligned
    chunks of at most ``2 ** levels_per_pass`` nodes, so group size is bounded regardless of tree
    size, and only trees wider than one chunk need another pass.
    """
    nodes, roots = leaves, None
    while True:
        nodes, pending_count = materialize_with_count(
            _reduce_levels(nodes, levels_per_pass), "width > 1"
        )
        new_roots = nodes.filter("width = 1").selectExpr("tree", "node")
        roots = new_roots if roots is None else roots.union(new_roots)
        if not pending_count:
            return roots
        nodes = nodes.filter("width > 1")


def _reduce_levels(nodes: DataFrame, num_levels: int) -> DataFrame:
    chunks = nodes.groupBy(
        "tree",
        expr(f"shiftright(position, {num_levels}) AS position"),
        expr(f"shiftright(width - 1, {num_levels}) + 1 AS width"),
    ).agg(expr("sort_array(collect_list(struct(position, node))).node AS run"))
    parent_hash = double_sha256(
        "concat(level[i], level[least(i + 1, size(level) - 1)])"
    )
    # A single node is the root only if its chunk is the whole tree. In a wider tree, a partial last
    # chunk keeps being hashed with itself until it reaches the same level as the full chunks.
    next_level = f"""IF(size(level) = 1 AND width = 1, level,
                        transform(sequence(0, size(level) - 1, 2), i -> {parent_hash}))"""
    return chunks.selectExpr(
        "* EXCEPT (run)",
        f"aggregate(sequence(1, {num_levels}), run, (level, step) -> {next_level})[0] AS node",
    )
