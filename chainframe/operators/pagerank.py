"""PageRank over a graph defined by events, each of which links its senders to its receivers.

A *relay* is a virtual node that represents all links from its members to its targets. It holds the
sum of its members' per-link contributions and forwards it to each target, so an event with m
senders and n receivers needs m + n edges instead of m * n. Every contribution to a member is also
sent directly to its relay, so relays add no extra iteration.

*Dangling nodes*, which have no outgoing links, distribute their score evenly over all nodes. This
takes one scalar per iteration, whose partial sums the graph blocks attach to their messages. Each
iteration therefore shuffles only those messages, and no edges or node IDs.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from chainframe.operators.graph_blocks import Block, partition_into_blocks
from chainframe.operators.joins import lookup_join, count_rows_per_side, tiled_join
from chainframe.scratch import (
    materialize,
    materialize_with_count,
    materialize_measuring,
)
from chainframe.session import compute_task_count

_MIN_EDGES_PER_TASK = 50_000
_MOST_EDGES_PER_TASK = 4_000_000
_ITERATIONS_PER_PLAN = 7

_MESSAGE_SCHEMA = "block int, peer int, alive double, channels binary"


@dataclass(frozen=True)
class _PageRankIteration:
    """The per-block PageRank update for a graph of ``count`` nodes."""

    count: int
    damping: float

    def pass_on(self, block_table: pa.Table, inbox: pa.Table) -> pa.Table:
        """Build the next messages, each with the total score of the block's non-dangling nodes."""
        if not len(block_table):
            return inbox.slice(0, 0)
        block, scores = self._scores(block_table, inbox)
        has_out_links = (block.nodes >= 0) & (block.tallies > 0)
        link_weights = self.damping / np.maximum(block.tallies, 1)
        messages = block.send(np.where(has_out_links, scores * link_weights, scores))
        return pa.table(
            {
                "block": np.arange(len(messages), dtype=np.int32),
                "peer": pa.repeat(block_table["block"][0], len(messages)),
                "alive": np.full(len(messages), scores[has_out_links].sum()),
                "channels": messages,
            }
        )

    def report(self, block_table: pa.Table, inbox: pa.Table) -> pa.Table:
        """Return the ``score`` of each ``node`` in the block, excluding relays."""
        if not len(block_table):
            return pa.table({"node": np.empty(0, np.int64), "score": np.empty(0)})
        block, scores = self._scores(block_table, inbox)
        return pa.table({"node": block.nodes, "score": scores}).filter(block.nodes >= 0)

    def _scores(
        self, block_table: pa.Table, inbox: pa.Table
    ) -> tuple[Block, np.ndarray]:
        block = Block(block_table["arrays"][0].as_py())
        inbox = inbox.sort_by("peer")
        base_score = (1 - self.damping * sum(inbox["alive"].to_pylist())) / self.count
        scores = base_score * np.where(block.nodes >= 0, 1, block.tallies)
        if len(inbox):
            scores += block.receive(inbox["channels"].to_pylist())
        return block, scores


def pagerank(
    senders: DataFrame,
    receivers: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    wide_above: int = 64,
) -> DataFrame:
    """Compute the PageRank ``score`` of every linked ``node``; the scores sum to 1.

    ``senders`` (``event``, ``source``) and ``receivers`` (``event``, ``target``) must be
    materialized and distinct. Links are deduplicated across events, and self-loops are dropped.
    An event uses a relay if both its sides exceed ``wide_above`` rows; scores are unaffected.
    """
    spark = senders.sparkSession
    edges, max_links = _build_edges(senders, receivers, damping, wide_above)
    # Use at least two partitions, as Spark would reshuffle a single one in every iteration.
    num_partitions = max(
        compute_task_count(spark, max_links, _MIN_EDGES_PER_TASK, _MOST_EDGES_PER_TASK),
        2,
    )
    blocks, node_count = partition_into_blocks(edges, num_partitions)
    iteration = _PageRankIteration(node_count, damping)

    # Shuffle the blocks once and cache them. If an executor is lost, its partitions are reread.
    cached_blocks = blocks.repartition(num_partitions, "block").persist()

    def cogroup_with_blocks(messages: DataFrame):
        return cached_blocks.groupBy("block").cogroup(
            messages.repartition(num_partitions, "block").groupBy("block")
        )

    try:
        # Spark only knows the partitioning of a cache once it is populated.
        cached_blocks.count()
        messages = spark.createDataFrame([], _MESSAGE_SCHEMA).limit(0)
        for step in range(1, iterations + 1):
            messages = cogroup_with_blocks(messages).applyInArrow(
                lambda block_table, inbox: iteration.pass_on(block_table, inbox),
                _MESSAGE_SCHEMA,
            )
            if step % _ITERATIONS_PER_PLAN == 0 and step < iterations:
                messages = materialize(messages)
        scores = cogroup_with_blocks(messages).applyInArrow(
            lambda block_table, inbox: iteration.report(block_table, inbox),
            "node long, score double",
        )
        return materialize(scores)
    finally:
        cached_blocks.unpersist()


def _build_edges(
    senders: DataFrame, receivers: DataFrame, damping: float, wide_above: int
) -> tuple[DataFrame, int]:
    """Return the edges into nodes and relays, and an upper bound on direct links plus relay targets.

    A node's tally is its out-degree. A relay's tally is its multiple of the per-node base score.
    """
    # With at least two receivers, every sender and receiver of an event is on some link.
    is_wide = f"rights > 1 AND least(lefts, rights) > {wide_above}"
    event_sizes, (wide_event_count, pair_count) = materialize_measuring(
        count_rows_per_side(senders, receivers, "event"),
        f"count_if({is_wide})",
        f"nvl(sum(IF({is_wide}, 0, lefts * rights)), 0)",
    )
    if not wide_event_count:
        return _links_to_edges(_build_direct_links(senders, receivers)), pair_count

    wide_events = materialize(event_sizes.filter(is_wide))
    links = _build_direct_links(
        senders.join(wide_events, "event", "left_anti"), receivers
    )
    # Senders in the same set of wide events reach the same receivers, so they can share a relay.
    wide_senders = senders.join(wide_events, "event", "left_semi")
    fingerprint = (
        "struct(bit_xor(xxhash64(1, event)), bit_xor(xxhash64(2, event))) AS events"
    )
    sender_fingerprints = wide_senders.groupBy("source").agg(expr(fingerprint))
    # Node IDs are non-negative, so relays use negative IDs.
    relays = sender_fingerprints.groupBy("events").agg(
        expr("-1 - min(source) AS relay")
    )
    members = materialize(
        lookup_join(sender_fingerprints, relays, ["events"]).drop("events")
    )
    relayed_events = (
        wide_senders.join(members, "source").select("event", "relay").distinct()
    )
    relay_targets = tiled_join(relayed_events, receivers, "event").select(
        "relay", "target"
    )
    relay_targets, relay_target_count = materialize_with_count(relay_targets.distinct())
    direct_links = links.join(members, "source", "left").join(
        relay_targets, ["relay", "target"], "left_anti"
    )
    direct_links = materialize(direct_links.select("source", "target"))
    return (
        _add_relay_edges(direct_links, members, relay_targets, damping),
        pair_count + relay_target_count,
    )


def _build_direct_links(senders: DataFrame, receivers: DataFrame) -> DataFrame:
    """Return the distinct links of events in which one side is small enough for a lookup join."""
    pairs = lookup_join(senders, receivers, ["event"], "inner")
    return pairs.filter("source <> target").select("source", "target").distinct()


def _links_to_edges(links: DataFrame) -> DataFrame:
    return links.selectExpr("source", "target", "1D AS factor", "1D AS tally")


def _add_relay_edges(
    direct_links: DataFrame,
    members: DataFrame,
    relay_targets: DataFrame,
    damping: float,
) -> DataFrame:
    """Return all edges, given ``members`` (source, relay) and ``relay_targets`` (relay, target)."""
    relay_degrees = relay_targets.groupBy("relay").agg(expr("count(*) AS fan_size"))
    self_loops = relay_targets.selectExpr("relay", "target AS source", "1 AS loops")
    direct_degrees = (
        direct_links.join(members, "source", "left_semi").groupBy("source").count()
    )
    members = materialize(
        lookup_join(members, relay_degrees, ["relay"])
        .join(self_loops, ["relay", "source"], "left")
        .join(direct_degrees, "source", "left")
        .fillna({"loops": 0, "count": 0})
        .selectExpr("*", f"{damping}D / (count + fan_size - loops) AS per_link")
    )
    # A member that is also a target of its relay would receive its own contribution. The self-edge
    # that cancels this also adds the relayed links to the member's out-degree.
    self_edges = members.selectExpr(
        "source", "source AS target", "-loops", "fan_size - loops"
    )
    edges = (
        _links_to_edges(direct_links)
        .union(relay_targets.selectExpr("relay", "target", "1D", "0D"))
        .union(self_edges)
    )
    member_weights = members.selectExpr("source AS target", "relay", "per_link")
    return edges.union(
        lookup_join(edges, member_weights, ["target"], "inner")
        .selectExpr("source", "relay", "factor * per_link AS factor", "0D AS tally")
        .union(members.selectExpr("relay AS source", "relay", "0D", "per_link"))
        .groupBy("source", "relay")
        .sum("factor", "tally")
    )
