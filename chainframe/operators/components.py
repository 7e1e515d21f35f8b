"""Connected components by iterative graph contraction."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from chainframe.operators.joins import lookup_join
from chainframe.scratch import materialize, materialize_with_count
from chainframe.session import compute_task_count

_MIN_EDGES_PER_TASK = 8_000


def connected_components(edges: DataFrame, edges_per_task: int = 500_000) -> DataFrame:
    """Label each ``node`` on an edge (``a``, ``b``) with the smallest node of its ``component``.

    The edges are split into partitions of bounded size, and each task contracts the local
    components of its partition to single nodes. Local components that share a node are connected
    by an edge in the next, smaller graph. Edges are partitioned by the endpoint with the lower
    hash, so even a long path shrinks by a constant factor per level. Self-loops are ignored.
    """
    levels = []
    while True:
        edges, edge_count = materialize_with_count(edges.filter("a <> b").distinct())
        num_partitions = compute_task_count(
            edges.sparkSession, edge_count, _MIN_EDGES_PER_TASK, edges_per_task
        )
        local_components = materialize(
            _contract_edges(edges, num_partitions, seed=len(levels))
        )
        if num_partitions == 1:
            break
        representatives = materialize(
            local_components.groupBy("node").agg(expr("min(component) AS part"))
        )
        levels.append(representatives)
        edges = local_components.join(representatives, "node").selectExpr(
            "component AS a", "part AS b"
        )

    labels = local_components
    for representatives in reversed(levels):
        parent_labels = labels.withColumnRenamed("node", "part")
        labels = lookup_join(representatives, parent_labels, ["part"]).selectExpr(
            "node", "coalesce(component, part) AS component"
        )
    return labels


def _contract_edges(edges: DataFrame, num_partitions: int, seed: int) -> DataFrame:
    # Range-partition on both endpoints as well as the hash, so a hub can span many partitions.
    min_endpoint_hash = expr(f"least(xxhash64(a, {seed}), xxhash64(b, {seed}))")
    node_type = edges.schema["a"].dataType.simpleString()
    if num_partitions == 1:
        partitioned = edges.coalesce(1)
    else:
        partitioned = edges.repartitionByRange(
            num_partitions, min_endpoint_hash, "a", "b"
        )
    return partitioned.mapInArrow(
        _find_partition_components, f"node {node_type}, component {node_type}"
    )


def _find_partition_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edge_batches = list(batches)
    if not edge_batches:
        return
    endpoints = pa.chunked_array(
        [batch[column] for column in ("a", "b") for batch in edge_batches]
    )
    nodes = pc.unique(endpoints).sort()
    a, b = np.split(pc.index_in(endpoints, nodes).to_numpy(), 2)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    yield pa.record_batch({"node": nodes, "component": nodes.take(root)})
