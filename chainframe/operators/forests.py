"""Compute roots, depths and ancestors in a forest of any depth, using pointer jumping."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from chainframe.operators.ordered import ROWS_PER_PARTITION, partition_by_range
from chainframe.operators.paths import shortest_path_lengths
from chainframe.scratch import materialize_with_count

_POINTER_SCHEMA = "node long, ancestor long, depth long, at_root boolean"


class Forest:
    """A set of trees, given as one row per integer ``node`` with its ``parent`` (null for a root).

    Each task first compresses the paths within its own partition. Every later pass points each
    node at its ancestor's ancestor, so the number of passes is logarithmic in the number of
    partitions that a path crosses.
    """

    def __init__(self, nodes: DataFrame, nodes_per_task: int = ROWS_PER_PARTITION):
        self._nodes, _ = partition_by_range(nodes, ["node"], nodes_per_task)
        self._nodes_per_task = nodes_per_task
        self._jumps: list[DataFrame] = []
        pointers = self._nodes.groupBy("piece").applyInArrow(
            _compress_local_paths, _POINTER_SCHEMA
        )
        while True:
            self._pointers, unresolved_count = materialize_with_count(
                pointers, "NOT at_root"
            )
            if not unresolved_count:
                break
            self._jumps.append(self._pointers.filter("NOT at_root"))
            pointers = _jump_pointers(self._pointers)

    def roots(self) -> DataFrame:
        """Return every ``node`` with its ``root`` and ``depth``."""
        return self._pointers.selectExpr("node", "ancestor AS root", "depth")

    def lineages(self, tips: DataFrame) -> DataFrame:
        """Return the given nodes and all their ancestors, with one row per ``node``."""
        # The recorded jumps cross 1, 2, 4, ... partitions, so together they reach every node at
        # which a lineage enters a partition. Only short traversals from those nodes remain.
        entry_nodes = tips
        for jump in self._jumps:
            entry_nodes = entry_nodes.join(jump, "node", "left").selectExpr(
                "explode(array_compact(array(node, ancestor))) AS node"
            )
        parent_edges = self._nodes.filter("parent IS NOT NULL").selectExpr(
            "node source", "parent target"
        )
        return shortest_path_lengths(
            parent_edges, entry_nodes, self._nodes_per_task
        ).select("node")


def _jump_pointers(pointers: DataFrame) -> DataFrame:
    unresolved = pointers.filter("NOT at_root").selectExpr(
        "node", "ancestor AS via", "depth AS so_far"
    )
    advanced = unresolved.join(pointers.withColumnRenamed("node", "via"), "via")
    return pointers.filter("at_root").union(
        advanced.selectExpr("node", "ancestor", "so_far + depth", "at_root")
    )


def _compress_local_paths(piece: pa.Table) -> pa.Table:
    """Point each node at its first ancestor outside the partition, or at its root if none is."""
    nodes, parents = piece["node"], piece["parent"]
    node_idx = np.arange(len(piece))
    ancestor_idx = pc.coalesce(
        pc.index_in(parents, nodes), pa.array(node_idx)
    ).to_numpy()
    depth = (ancestor_idx != node_idx).astype(np.int64)
    while (ancestor_idx != ancestor_idx[ancestor_idx]).any():
        depth = depth + depth[ancestor_idx]
        ancestor_idx = ancestor_idx[ancestor_idx]
    external_ancestors = parents.take(ancestor_idx)
    return pa.table(
        {
            "node": nodes,
            "ancestor": pc.coalesce(external_ancestors, nodes.take(ancestor_idx)),
            "depth": depth + external_ancestors.is_valid().to_numpy(),
            "at_root": external_ancestors.is_null(),
        }
    )
