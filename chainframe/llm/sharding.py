"""Partition rows into equal-size shards, colocating linked rows by balanced label propagation.

Rows are initially assigned to equal-size shards in random order. In each pass, a row proposes a
move to the shard containing most of its neighbours. Moves are accepted in descending order of
gain, subject to quotas that keep every shard within capacity.

Propagation first runs on individual rows, with the other members of a group as neighbours. A group
stays in the shard it converges to unless that shard is too full. A group left split by the quotas
is then moved whole to a shard with spare capacity. After that, each intact group is one placement
*unit*, and every other row is its own unit. If links are given, propagation runs again on units.
Rows without neighbours are assigned last, by water-filling, to balance the shards.

Quotas are stored in a DataFrame with one row per pair of shards that has proposed moves. The driver
holds only each shard's load and its large groups (up to 50 per shard at the default slack), so this
scales to tens of thousands of shards.
"""

import heapq
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from chainframe.llm.frames import attach, settle, materialize_with_metrics
from chainframe.operators.joins import lookup_join
from chainframe.operators.ordered import by_range, running_sums

_ORDER = ("draw", "node")
# Rows in a group share a `turn` sort key, so a group that must be split is assigned contiguously.
_POURING_ORDER = ("turn", *_ORDER)
_FIRST_TURN = -(2**63)

# Groups below this fraction of a shard are water-filled, not bin-packed, regardless of the slack.
_LEAST_PACKED_SHARE = 0.001
# Number of least-loaded shards that an overloaded shard considers when swapping groups.
_EXCHANGE_PARTNERS = 32


def assign_shards(
    rows: DataFrame,
    shards: int,
    size: Column,
    group: Column | None = None,
    links: DataFrame | None = None,
    slack: float = 0.02,
    passes: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Add a zero-based ``shard`` and a ``slot``, the row's contiguous index in its shuffled shard.

    Rows with the same ``group`` value are colocated first, followed by rows whose ``doc_id`` values
    form a pair (``a``, ``b``) in ``links``. Each phase runs at most ``passes`` iterations. A
    shard's total ``size`` exceeds the mean by at most ``slack`` plus one row per shard. A group is
    split only if it is larger than a shard or no shard has enough remaining capacity.

    Every row is assigned, including duplicates and rows with a null ID. Rows with a null group are
    ungrouped, sizes that are null or below 1 count as 1, and links to unknown IDs are ignored.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    indexed_rows, (total,) = materialize_with_metrics(
        rows.select(
            struct("*").alias("row"),
            "doc_id",
            greatest(size.cast("long"), lit(1)).alias("size"),
            (lit(None).cast("long") if group is None else group).alias("kin"),
            monotonically_increasing_id().alias("node"),
        ),
        "sum(size)",
    )
    hashed = indexed_rows.drop("row").withColumn(
        "draw", xxhash64(lit(seed), "doc_id", "kin", "size")
    )
    nodes = by_range(hashed, *_ORDER)
    capacity = (1 + slack) * total / shards
    groups = _colocate_groups(nodes, shards, capacity, passes)
    members = settle(
        _assign_placement_units(nodes, groups, shards, total / shards, slack)
    )
    units = by_range(_build_unit_nodes(members), *_POURING_ORDER)

    preassigned = units.filter("home IS NOT NULL").selectExpr(
        "* EXCEPT (stretch)", "home AS shard"
    )
    filled = _fill_shards(
        units.filter("home IS NULL"), _collect_shard_loads(preassigned, shards), total
    )
    initial_state = preassigned.union(filled.select(*preassigned.columns))
    if links is None:
        linked = settle(initial_state.filter("grouped"))
    else:
        edges = settle(_build_unit_edges(members, links))
        degrees = edges.groupBy("node").agg(count("*").alias("degree"))
        linked = lookup_join(initial_state, degrees, ["node"]).filter(
            "grouped OR degree > 0"
        )
        linked = settle(linked.select(*_ORDER, "size", "bulky", "degree", "shard"))
        linked = _propagate_labels(
            linked, partial(_propose_link_moves, edges), capacity, passes
        )

    unlinked = lookup_join(units, linked.select("node"), ["node"], "left_anti")
    assigned = _fill_shards(
        unlinked, _collect_shard_loads(linked, shards), total
    ).select("node", "shard")
    assigned = assigned.union(linked.select("node", "shard")).toDF("unit", "shard")
    assigned = settle(
        lookup_join(members.select(*_ORDER, "stretch", "unit"), assigned, ["unit"])
    )
    slots = running_sums(
        assigned.withColumn("n", lit(1)), ["n"], ", ".join(_ORDER), ["shard"]
    )
    result = attach(
        indexed_rows,
        slots.selectExpr("node", "shard", "n_before AS slot"),
        {"node": "node"},
    )
    input_columns = [
        name for name in rows.columns if name.lower() not in ("shard", "slot")
    ]
    return result.select(
        *(col("row")[name].alias(name) for name in input_columns), "shard", "slot"
    )


def write_shards(assigned: DataFrame, folder: str) -> None:
    """Write rows to a new folder as Parquet, partitioned by ``shard`` and sorted by ``slot``."""
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.parquet(folder, partitionBy="shard")


def _colocate_groups(
    nodes: DataFrame, shards: int, capacity: float, passes: int
) -> DataFrame:
    """Propagate labels within groups and return each group's ``shard``, or null if still split."""
    grouped_nodes = nodes.filter("kin IS NOT NULL")
    multi_row_groups = grouped_nodes.groupBy("kin").count().filter("count > 1")
    rows, (total,) = materialize_with_metrics(
        lookup_join(grouped_nodes, multi_row_groups, ["kin"], "left_semi"), "sum(size)"
    )
    initial_state = _fill_shards(
        rows.withColumn("turn", col("draw")), np.zeros(shards), total
    )
    state = settle(
        initial_state.selectExpr(*_ORDER, "kin", "size", "false AS bulky", "shard")
    )
    return settle(
        _propagate_labels(state, _propose_group_moves, capacity, passes)
        .groupBy("kin")
        .agg(
            expr("min(node) AS head"),
            # Rehash: the minimum of many hashes skews low and would send large groups to shard 0.
            expr("xxhash64(min(draw)) AS turn"),
            expr("sum(size) AS size"),
            expr("if(min(shard) = max(shard), min(shard), NULL) AS shard"),
        )
    )


def _assign_placement_units(
    nodes: DataFrame, groups: DataFrame, shards: int, mean_load: float, slack: float
) -> DataFrame:
    """Add each row's ``unit`` and its group's assigned shard (``home``) or fill order (``turn``).

    An unassigned group is water-filled as one unit if it fits within the slack, else row by row.
    """
    is_large = col("size") > max(slack, _LEAST_PACKED_SHARE) * mean_load
    large_groups = _place_large_groups(
        groups.filter(is_large), shards, mean_load, slack
    )
    small_groups = _place_small_groups(
        groups.filter(~is_large), large_groups, shards, mean_load
    )
    grouped_nodes = nodes.filter("kin IS NOT NULL").select("kin", "node")
    node_units = lookup_join(
        grouped_nodes, large_groups.unionByName(small_groups), ["kin"], "inner"
    ).selectExpr(
        "node",
        f"if(shard IS NOT NULL OR size <= {slack * mean_load}D, head, node) AS unit",
        "turn",
        "shard AS home",
    )
    members = nodes.drop("kin").join(node_units, "node", "left")
    return members.withColumn("unit", coalesce("unit", "node"))


def _place_large_groups(
    groups: DataFrame, shards: int, mean_load: float, slack: float
) -> DataFrame:
    """Assign a ``shard`` to large groups that are still split, moving other groups if needed."""
    large_groups = groups.selectExpr(
        "head", "size", "turn", "coalesce(shard, -1) AS shard"
    ).toArrow()
    large_groups = large_groups.sort_by([("size", "descending"), ("turn", "ascending")])
    sizes = large_groups["size"].to_numpy()
    current_shards = large_groups["shard"].to_numpy()
    assignments = _choose_group_shards(
        sizes, current_shards, shards, mean_load, (1 + slack) * mean_load
    )
    plan = {
        "head": large_groups["head"].to_numpy(),
        "shard": pa.array(assignments, pa.int32(), mask=assignments < 0),
        "turn": _FIRST_TURN + np.arange(len(large_groups)),
    }
    plan_df = groups.sparkSession.createDataFrame(pa.table(plan))
    return lookup_join(groups.drop("shard", "turn"), plan_df, ["head"])


def _place_small_groups(
    groups: DataFrame, large_groups: DataFrame, shards: int, mean_load: float
) -> DataFrame:
    """Set ``shard`` to null for small groups that would push their shard above the mean load."""
    colocated = groups.filter("shard IS NOT NULL")
    large_groups = large_groups.filter("shard IS NOT NULL")
    if (
        _collect_shard_loads(colocated.unionByName(large_groups), shards).max()
        <= mean_load
    ):
        return groups
    cumulative = running_sums(
        by_range(colocated, "turn", "head"), ["size"], "turn, head", ["shard"]
    )
    large_group_loads = large_groups.groupBy("shard").agg(expr("sum(size) AS taken"))
    shard_if_fits = expr(
        f"if(coalesce(taken, 0) + size_before + size <= {mean_load}D, shard, NULL)"
    )
    updated = lookup_join(cumulative, large_group_loads, ["shard"]).withColumn(
        "shard", shard_if_fits
    )
    return groups.filter("shard IS NULL").union(updated.select(*groups.columns))


def _build_unit_nodes(members: DataFrame) -> DataFrame:
    """Aggregate rows into one ``node`` per unit, flagging multi-row units as ``bulky``."""
    return members.groupBy(col("unit").alias("node")).agg(
        expr("min(coalesce(turn, draw)) AS turn"),
        expr("min(draw) AS draw"),
        expr("sum(size) AS size"),
        expr("min(home) AS home"),
        expr("count(turn) > 0 AS grouped"),
        expr("count(*) > 1 AS bulky"),
    )


def _choose_group_shards(
    sizes: np.ndarray,
    current_shards: np.ndarray,
    shards: int,
    mean_load: float,
    capacity: float,
) -> np.ndarray:
    """Return each group's shard, or -1 if it must be split. ``sizes`` must be in descending order.

    Packing starts from ``current_shards`` unless repacking from scratch splits fewer groups. When
    repacking, the first shards are reserved for oversized groups if that causes no extra splits.
    """
    assignments = np.full(len(sizes), -1)
    fits = sizes <= capacity
    if fits.any():
        reserved_shards = int((sizes[~fits] // mean_load).sum())
        strategies = [
            (current_shards[fits], 0),
            (assignments[fits], reserved_shards),
            (assignments[fits], 0),
        ]
        packings = (
            _bin_pack(sizes[fits], start, range(first_shard, shards), capacity)
            for start, first_shard in strategies
        )
        assignments[fits] = min(packings, key=lambda packing: (packing < 0).sum())
    return assignments


def _bin_pack(
    sizes: np.ndarray, start: np.ndarray, shards: range, capacity: float
) -> np.ndarray:
    """Put groups with no ``start`` shard in the least-loaded one, then rebalance any overloads."""
    bins = [[] for _ in shards]
    for group in np.flatnonzero(start >= 0).tolist():
        bins[start[group] - shards.start].append(group)
    load_heap = sorted(
        (sizes[groups].sum(), shard) for shard, groups in enumerate(bins)
    )
    for group in np.flatnonzero(start < 0).tolist():
        load, shard = load_heap[0]
        heapq.heapreplace(load_heap, (load + sizes[group], shard))
        bins[shard].append(group)

    loads = np.array([sizes[groups].sum() for groups in bins])
    evicted = []
    while loads[overloaded := loads.argmax()] > capacity:
        if not _try_swap_groups(sizes, bins, loads, overloaded):
            evicted.append(max(bins[overloaded]))
            bins[overloaded].remove(evicted[-1])
            loads[overloaded] -= sizes[evicted[-1]]
    for group in sorted(evicted):
        if loads[shard := loads.argmin()] + sizes[group] <= capacity:
            bins[shard].append(group)
            loads[shard] += sizes[group]

    assignments = np.full(len(sizes), -1)
    for shard, groups in zip(shards, bins):
        assignments[groups] = shard
    return assignments


def _try_swap_groups(
    sizes: np.ndarray, bins: list[list[int]], loads: np.ndarray, overloaded: int
) -> bool:
    """Move a group out of ``overloaded``, or swap it for a smaller one, if that reduces skew."""
    num_partners = min(_EXCHANGE_PARTNERS, len(loads))
    partners = np.flatnonzero(
        loads <= np.partition(loads, num_partners - 1)[num_partners - 1]
    )
    for partner in partners[np.argsort(loads[partners], kind="stable")[:num_partners]]:
        load_deltas = sizes[bins[overloaded]][:, None] - np.append(
            sizes[bins[partner]], 0
        )
        improvement = np.minimum(
            load_deltas, loads[overloaded] - loads[partner] - load_deltas
        )
        out_index, in_index = np.unravel_index(improvement.argmax(), improvement.shape)
        if improvement[out_index, in_index] > 0:
            if in_index < len(bins[partner]):
                bins[overloaded].append(bins[partner].pop(in_index))
            bins[partner].append(bins[overloaded].pop(out_index))
            loads[overloaded] -= load_deltas[out_index, in_index]
            loads[partner] += load_deltas[out_index, in_index]
            return True
    return False


def _build_unit_edges(members: DataFrame, links: DataFrame) -> DataFrame:
    """Build edges between distinct units, one in each direction per pair of linked IDs."""
    doc_units = members.groupBy("doc_id").agg(
        expr(f"min_by(unit, struct({', '.join(_ORDER)}))")
    )
    pairs = links.selectExpr(
        "inline(array(struct(a, b), struct(b AS a, a AS b)))"
    ).distinct()
    with_source_unit = lookup_join(pairs, doc_units.toDF("a", "node"), ["a"], "inner")
    edges = lookup_join(
        with_source_unit, doc_units.toDF("b", "neighbour"), ["b"], "inner"
    )
    return edges.filter("node <> neighbour").select("node", "neighbour")


def _propagate_labels(
    state: DataFrame,
    propose_moves: Callable[[DataFrame, int], DataFrame],
    capacity: float,
    passes: int,
) -> DataFrame:
    """In each pass, apply the moves from ``propose_moves(state, pass_number)`` that fit quotas."""
    idle_passes = 0
    for pass_number in range(passes):
        movers, (move_count,) = materialize_with_metrics(
            propose_moves(state, pass_number), "count(*)"
        )
        if not move_count:
            break
        accepted_moves = _within_quotas(
            movers, _compute_move_quotas(movers, state, capacity)
        )
        with_targets = lookup_join(
            state, accepted_moves.select("node", "target"), ["node"]
        )
        state, (move_count,) = materialize_with_metrics(
            with_targets.withColumn("shard", coalesce("target", "shard")),
            "count(target)",
        )
        state = state.drop("target")
        idle_passes = 0 if move_count else idle_passes + 1
        if idle_passes == 2:
            break
    return state


def _propose_group_moves(state: DataFrame, number: int) -> DataFrame:
    """Return rows with more group neighbours in a ``target`` shard, and the increase (``gain``).

    Neighbours are counted per group and shard, which avoids generating pairs. All rows in a group
    use the same tie-breaker, so they cannot swap places. The tie-breaker changes with the pass
    ``number`` in case the previous target was full.
    """
    best_shard_expr = f"max_by(shard, struct(count, xxhash64(kin, shard, {number})))"
    member_counts = state.groupBy("kin", "shard").count()
    proposals = member_counts.selectExpr(
        "kin",
        "shard",
        f"{best_shard_expr} OVER (PARTITION BY kin) AS target",
        "max(count) OVER (PARTITION BY kin) - (count - 1) AS gain",
    )
    return lookup_join(
        state, proposals.filter("target <> shard"), ["kin", "shard"], "inner"
    )


def _propose_link_moves(edges: DataFrame, state: DataFrame, number: int) -> DataFrame:
    return _select_independent_moves(
        settle(_find_candidate_moves(state, edges)), edges, number
    )


def _find_candidate_moves(state: DataFrame, edges: DataFrame) -> DataFrame:
    """Return units with more neighbours in a ``target`` shard, and the increase (``gain``)."""
    neighbour_counts = (
        edges.join(
            state.selectExpr("node AS neighbour", "shard AS target"), "neighbour"
        )
        .groupBy("node", "target")
        .count()
    )
    return (
        neighbour_counts.join(state, "node")
        .groupBy(*state.columns)
        .agg(
            expr("max_by(target, struct(count, xxhash64(draw, target))) AS target"),
            expr("max(count) - max(if(target = shard, count, 0)) AS gain"),
        )
        .filter("gain > 0")
    )


def _select_independent_moves(
    candidates: DataFrame, edges: DataFrame, number: int
) -> DataFrame:
    """Select an independent set of candidates, so that each accepted move reduces the edge cut.

    Neighbours that move simultaneously could oscillate indefinitely. Low-degree units take priority
    in even passes and high-degree units in odd ones, in case the former were blocked by capacity.
    """
    ranks = candidates.selectExpr(
        "node",
        f"struct({(-1) ** number} * degree, xxhash64(draw, {number}), node) AS rank",
    )
    deferred = (
        edges.join(ranks, "node")
        .join(ranks.toDF("neighbour", "other_rank"), "neighbour")
        .filter("other_rank < rank")
    )
    return lookup_join(
        candidates, deferred.select("node").distinct(), ["node"], "left_anti"
    )


def _compute_move_quotas(
    movers: DataFrame, state: DataFrame, capacity: float
) -> DataFrame:
    """Compute the requested (``flow``) and allowed (``quota``) size per ``shard``/``target`` pair.

    The quota is the size the two shards swap (zero if either is overloaded) plus a share of the
    target's spare capacity. Only single rows count toward swaps, because rejecting a multi-row
    unit would leave its shard overloaded.
    """
    row_size = "if(bulky, 0L, size)"
    both_directions = f"stack(2, shard, target, size, {row_size}, 0L, target, shard, 0L, 0L, {row_size})"
    flows = (
        movers.selectExpr(f"{both_directions} AS (shard, target, size, forth, back)")
        .groupBy("shard", "target")
        .agg(expr("sum(size) AS flow"), expr("least(sum(forth), sum(back)) AS mutual"))
        .filter("flow > 0")
    )
    spare_capacity = state.groupBy("shard").agg(
        expr(f"{capacity}D - sum(size) AS own_room")
    )
    unswapped_inflow = "sum(flow - swapped) OVER (PARTITION BY target)"
    accept_ratio = f"least(greatest(room, 0) / greatest({unswapped_inflow}, 1), 1)"
    return (
        flows.join(spare_capacity, "shard")
        .join(spare_capacity.toDF("target", "room"), "target")
        .selectExpr("*", "if(least(own_room, room) < 0, 0, mutual) AS swapped")
        .selectExpr(
            "shard",
            "target",
            "flow",
            f"swapped + (flow - swapped) * {accept_ratio} AS quota",
        )
    )


def _within_quotas(movers: DataFrame, quotas: DataFrame) -> DataFrame:
    """Keep the moves that fit each shard pair's quota: single rows first, by descending gain."""
    quotas, (exceeded_count,) = materialize_with_metrics(
        quotas, "count_if(quota < flow)"
    )
    if not exceeded_count:
        return movers
    eligible = movers.join(quotas.drop("flow"), ["shard", "target"]).filter(
        "size <= quota"
    )
    order = ["bulky", "loss", *_ORDER]
    ranked = by_range(
        eligible.selectExpr("*", "-gain AS loss"), "shard", "target", *order
    )
    cumulative = running_sums(ranked, ["size"], ", ".join(order), ["shard", "target"])
    return cumulative.filter("size_before + size <= quota")


def _collect_shard_loads(assigned: DataFrame, shards: int) -> np.ndarray:
    loads = np.zeros(shards)
    for shard, size in assigned.groupBy("shard").sum("size").collect():
        loads[shard] = size
    return loads


def _fill_shards(nodes: DataFrame, loads: np.ndarray, total: int) -> DataFrame:
    """Assign ``shard`` by water-filling the least-loaded shards until loads sum to ``total``."""
    sorted_loads = np.sort(loads)
    fill_level = (
        (total - loads.sum() + np.cumsum(sorted_loads)) / np.arange(1, len(loads) + 1)
    ).min()
    boundaries = np.cumsum(np.maximum(fill_level - loads, 0))[:-1]
    shard_expr = _bucket_index_expr(boundaries, "size_before + size / 2")
    cumulative = running_sums(nodes, ["size"], ", ".join(_POURING_ORDER))
    return cumulative.selectExpr("*", f"{shard_expr} AS shard")


def _bucket_index_expr(borders: np.ndarray, value: str) -> str:
    """Build a SQL binary search that counts the ascending ``borders`` at or below ``value``."""
    border_literals = ", ".join(f"{border}D" for border in borders)
    steps = ", ".join(str(1 << bit) for bit in range(len(borders).bit_length(), -1, -1))
    can_advance = f"get(array({border_literals}), n + step - 1) <= {value}"
    return f"aggregate(array({steps}), 0, (n, step) -> if({can_advance}, n + step, n))"
