"""Shortest and longest paths of any length in a graph with integer node IDs.

Running one Spark job per hop would take ten thousand jobs for a chain of ten thousand edges. Node
IDs are assigned in creation order, however, so most edges connect nodes of similar rank. The edges
are range-partitioned into partitions of bounded size (the ``piece`` column), each task traverses
its partition locally, and only a hop between partitions needs another pass. The result is exact
for any ID assignment, and gaps between IDs add no cost.
"""

import itertools
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from chainframe.operators.joins import semi_join
from chainframe.operators.ordered import ROWS_PER_PARTITION, partition_by_range
from chainframe.scratch import materialize, materialize_with_count

_PASSES_PER_MERGE = 6
_UNREACHED = 1 << 62


def shortest_path_lengths(
    edges: DataFrame, start_nodes: DataFrame, edges_per_task: int = ROWS_PER_PARTITION
) -> DataFrame:
    """Return the ``hops`` from the nearest start ``node`` to every reachable node.

    Edges have a ``source`` and a ``target``, and may form cycles. Start nodes have 0 hops.
    """
    edges = edges.select("source", "target")
    costs = _compute_min_path_costs(
        edges, start_nodes, _GraphPartition.breadth_first, edges_per_task
    )
    return costs.selectExpr("node", "cost AS hops")


def longest_path_lengths(
    edges: DataFrame,
    within: tuple[str, ...] = (),
    edges_per_task: int = ROWS_PER_PARTITION,
) -> DataFrame:
    """Return the ``hops`` of the longest path ending at each node; edges must point to higher IDs.

    ``within`` lists columns that are constant along any path, so partitions can be split on them.
    """
    edges = edges.select(*within, "source", "target")
    costs = _compute_min_path_costs(
        edges, None, _GraphPartition.deepest_last, edges_per_task
    )
    return costs.selectExpr("node", "-cost AS hops")


class _GraphPartition:
    """The edges of one partition as adjacency arrays, with a path cost for each node."""

    def __init__(self, seeds: pa.Table, edges: pa.Table):
        edges = edges.sort_by("source")
        endpoints = np.concatenate(
            [edges["source"].to_numpy(), edges["target"].to_numpy()]
        )
        self.nodes, node_idx = np.unique(endpoints, return_inverse=True)
        sources, self.targets = np.split(node_idx, 2)
        self.degrees = np.bincount(sources, minlength=len(self.nodes))
        self.ends = np.cumsum(self.degrees)
        self.costs = np.full(len(self.nodes), _UNREACHED)
        self.costs[np.searchsorted(self.nodes, seeds["node"].to_numpy())] = seeds[
            "cost"
        ]

    def breadth_first(self) -> None:
        """Run BFS with edge cost 1. A seed joins the frontier when the level reaches its cost."""
        seeds = np.flatnonzero(self.costs < _UNREACHED)
        seeds = seeds[np.argsort(self.costs[seeds])]
        levels, level_offsets = np.unique(self.costs[seeds], return_index=True)
        frontier = seeds[:0]
        for level, next_seed_level, level_seeds in zip(
            levels, [*levels[1:], _UNREACHED], np.split(seeds, level_offsets[1:])
        ):
            frontier = np.concatenate(
                [frontier, level_seeds[self.costs[level_seeds] == level]]
            )
            while len(frontier) and level < next_seed_level:
                level += 1
                successors = self._successors(frontier)
                frontier = np.unique(successors[self.costs[successors] > level])
                self.costs[frontier] = level

    def deepest_last(self) -> None:
        """Relax edges in topological order with edge cost -1, which finds the longest paths."""
        in_degrees = np.bincount(self.targets, minlength=len(self.nodes))
        frontier = np.flatnonzero(in_degrees == 0)
        while len(frontier):
            successors = self._successors(frontier)
            candidate_costs = np.repeat(
                self.costs[frontier] - 1, self.degrees[frontier]
            )
            np.minimum.at(self.costs, successors, candidate_costs)
            np.subtract.at(in_degrees, successors, 1)
            frontier = np.unique(successors[in_degrees[successors] == 0])

    def _successors(self, frontier: np.ndarray) -> np.ndarray:
        degrees = self.degrees[frontier]
        offsets = (self.ends[frontier] - degrees.cumsum()).repeat(degrees)
        return self.targets[offsets + np.arange(len(offsets))]


def _compute_min_path_costs(
    edges: DataFrame,
    start_nodes: DataFrame | None,
    search: Callable[[_GraphPartition], None],
    edges_per_task: int,
) -> DataFrame:
    """Return each node's minimum path cost under ``search``, from ``start_nodes`` or any node."""
    edges, num_partitions = partition_by_range(
        edges.distinct(), edges.columns, edges_per_task
    )

    def search_partition(seeds: pa.Table, partition_edges: pa.Table) -> pa.Table:
        partition = _GraphPartition(seeds, partition_edges)
        search(partition)
        is_reached = partition.costs < _UNREACHED // 2
        partition_ids = pa.repeat(partition_edges["piece"][0], is_reached.sum())
        return pa.table(
            {
                "node": partition.nodes[is_reached],
                "cost": partition.costs[is_reached],
                "by": partition_ids,
            }
        )

    # A high-degree node's edges can span several partitions, and each of them receives its cost.
    node_partitions = edges.selectExpr("source AS node", "piece").distinct()
    node_partitions = (
        materialize(node_partitions) if num_partitions > 1 else node_partitions
    )
    known_costs = (
        (node_partitions if start_nodes is None else start_nodes)
        .selectExpr("node", "0L AS cost")
        .distinct()
    )
    seeds = known_costs.join(node_partitions, "node")

    # Each pass shuffles only the partitions that have seeds, and writes only the improved costs.
    for pass_number in itertools.count(1):
        active_edges = semi_join(edges, seeds, "piece") if pass_number > 1 else edges
        reached = (
            seeds.toDF(*seeds.columns)
            .groupBy("piece")
            .cogroup(active_edges.toDF(*active_edges.columns).groupBy("piece"))
            .applyInArrow(search_partition, "node long, cost long, by int")
        )
        if num_partitions == 1:
            return _min_cost_per_node(known_costs.union(reached.drop("by")))
        candidates = reached.union(known_costs.selectExpr("*", "NULL"))
        improved = materialize(
            candidates.groupBy("node")
            .agg(
                expr("min(cost) AS cost"),
                expr("min_by(by, cost) AS by"),
                expr("min(IF(by IS NULL, cost, NULL)) AS known"),
            )
            .filter("known IS NULL OR cost < known")
        )
        known_costs = known_costs.union(improved.select("node", "cost"))
        next_seeds = (
            improved.join(node_partitions, "node")
            .filter("piece <> by")
            .select("node", "cost", "piece")
        )
        seeds, seed_count = materialize_with_count(next_seeds)
        if not seed_count:
            return _min_cost_per_node(known_costs)
        if pass_number % _PASSES_PER_MERGE == 0:
            known_costs = materialize(_min_cost_per_node(known_costs))


def _min_cost_per_node(costs: DataFrame) -> DataFrame:
    return costs.groupBy("node").agg(expr("min(cost) AS cost"))
