"""Test graph operators against brute-force results, using tiny partitions to force many passes."""

import random

import pytest

from chainframe.operators.components import connected_components
from chainframe.operators.forests import Forest
from chainframe.operators.ordered import partition_by_range
from chainframe.operators.pagerank import pagerank
from chainframe.operators.paths import shortest_path_lengths, longest_path_lengths
from tests import brute_force
from tests.comparison import collect_sorted_rows


def create_nodes_df(spark, nodes):
    return spark.createDataFrame([(node,) for node in nodes], "node long")


def test_connected_components_with_long_path_hub_and_random_edges(spark):
    rng = random.Random(0)
    edges = [(f"path{n:03}", f"path{n + 1:03}") for n in range(250)]
    edges += [("😀", f"ｚ{n}") for n in range(200)]
    edges += [(str(rng.randrange(250)), str(rng.randrange(250))) for _ in range(150)]
    edges_df = spark.createDataFrame(edges, "a string, b string")
    labels_df = connected_components(edges_df, edges_per_task=60)
    assert collect_sorted_rows(labels_df) == sorted(
        brute_force.components(edges).items()
    )


def test_shortest_paths_with_cycles_and_backward_edges(spark):
    rng = random.Random(0)
    edges = [
        (n, n + rng.choice([-9, 0, 1, 1, 2, 3, 40]))
        for n in range(-60, 60)
        for _ in "ab"
    ]
    start_nodes = [-55, -55, 3, 999]
    edges_df = spark.createDataFrame(edges, "source long, target long")
    hops_df = shortest_path_lengths(
        edges_df, create_nodes_df(spark, start_nodes), edges_per_task=60
    )
    assert collect_sorted_rows(hops_df) == sorted(
        brute_force.compute_hop_counts(start_nodes, edges).items()
    )


def test_shortest_paths_when_every_edge_crosses_partitions(spark):
    ring_df = spark.range(9).selectExpr("id AS source", "(id + 1) % 9 AS target")
    hops_df = shortest_path_lengths(
        ring_df, create_nodes_df(spark, [0]), edges_per_task=1
    )
    assert collect_sorted_rows(hops_df) == [(node, node) for node in range(9)]


def test_longest_paths_match_brute_force(spark):
    rng = random.Random(0)
    edges = [
        (n, n + rng.choice([1, 2, 3, 40])) for n in rng.choices(range(-50, 50), k=200)
    ]
    expected = {node: 0 for edge in edges for node in edge}
    for source, target in sorted(edges):
        expected[target] = max(expected[target], expected[source] + 1)
    edges_df = spark.createDataFrame(edges, "source long, target long")
    assert collect_sorted_rows(
        longest_path_lengths(edges_df, edges_per_task=60)
    ) == sorted(expected.items())


def test_job_count_is_similar_for_sparse_and_dense_node_ids(spark):
    def count_jobs(gap):
        job_group = f"chain with gaps of {gap}"
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
        edges_df = spark.range(20).selectExpr(
            f"id * {gap} AS source", f"(id + 1) * {gap} AS target"
        )
        hops = collect_sorted_rows(
            shortest_path_lengths(edges_df, create_nodes_df(spark, [0]))
        )
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert hops == [(n * gap, n) for n in range(21)]
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))

    assert count_jobs(2**18) <= count_jobs(1) + 2


def test_hub_edges_are_split_across_partitions(spark):
    star_df = spark.range(1, 3_001).selectExpr("0L AS source", "id AS target")
    partitioned_df, _ = partition_by_range(star_df, star_df.columns, most=500)
    assert (
        max(
            size
            for _, size in collect_sorted_rows(partitioned_df.groupBy("piece").count())
        )
        < 750
    )
    hops_df = shortest_path_lengths(
        star_df, create_nodes_df(spark, [0]), edges_per_task=500
    )
    assert collect_sorted_rows(hops_df.groupBy("hops").count()) == [(0, 1), (1, 3_000)]


def test_shortest_paths_and_roots_scale_to_long_chain(spark):
    length = 300_000
    edges_df = spark.range(length).selectExpr("id AS source", "id + 1 AS target")
    hops_df = shortest_path_lengths(edges_df, create_nodes_df(spark, [0]))
    assert hops_df.filter("node = hops").count() == length + 1
    chain = Forest(
        spark.range(length).selectExpr("id AS node", "nullif(id - 1, -1) AS parent")
    )
    assert chain.roots().filter("root = 0 AND depth = node").count() == length


def test_forest_roots_depths_and_lineages_with_random_node_ids(spark):
    rng = random.Random(0)
    node_ids = rng.sample(range(-100, 100), 150)
    parents = {
        node: rng.choice(node_ids[max(n - 2, n - n % 70) : n] or [None])
        for n, node in enumerate(node_ids)
    }
    nodes_df = spark.createDataFrame(list(parents.items()), "node long, parent long")
    forest = Forest(nodes_df, nodes_per_task=40)
    paths = {node: brute_force.path_to_root(node, parents) for node in sorted(parents)}
    assert collect_sorted_rows(forest.roots()) == [
        (n, path[-1], len(path) - 1) for n, path in paths.items()
    ]

    tips = [node_ids[60], node_ids[139], node_ids[140]]
    expected = sorted({(node,) for tip in tips for node in paths[tip]})
    assert (
        collect_sorted_rows(forest.lineages(create_nodes_df(spark, tips))) == expected
    )


@pytest.mark.parametrize("wide_above", [0, 3, 99])
def test_pagerank_matches_brute_force_with_and_without_relay_nodes(spark, wide_above):
    rng = random.Random(0)

    def generate_participants():
        sizes = rng.choices([0, 1, 1, 2, 5, 9], k=25)
        return [
            (e, node)
            for e, size in enumerate(sizes)
            for node in rng.sample(range(60), size)
        ]

    self_loop = [(99, 99)]
    senders = generate_participants() + self_loop
    receivers = generate_participants() + self_loop
    edges = {
        (s, r)
        for event, s in senders
        for other, r in receivers
        if event == other and s != r
    }
    scores_df = pagerank(
        spark.createDataFrame(senders, "event long, source long"),
        spark.createDataFrame(receivers, "event long, target long"),
        iterations=4,
        wide_above=wide_above,
    )
    assert dict(collect_sorted_rows(scores_df)) == pytest.approx(
        brute_force.pagerank(edges, 4), rel=1e-12
    )


def test_pagerank_avoids_cross_product_for_large_event(spark):
    nodes_per_side = 100_000
    senders_df = spark.range(nodes_per_side).selectExpr("0L AS event", "id AS source")
    receivers_df = spark.range(nodes_per_side, 2 * nodes_per_side).selectExpr(
        "0L AS event", "id AS target"
    )
    receiver_scores_df = pagerank(senders_df, receivers_df, iterations=1).filter(
        f"node >= {nodes_per_side}"
    )
    assert receiver_scores_df.selectExpr("sum(score)").first()[0] == pytest.approx(
        0.075 + 0.85 * 0.75
    )


@pytest.mark.parametrize("wide_above", [2, 99])
def test_pagerank_with_hubs_across_many_partitions(spark, monkeypatch, wide_above):
    monkeypatch.setattr("chainframe.operators.pagerank._MOST_EDGES_PER_TASK", 60)
    rng = random.Random(0)
    events = [([0], range(1, 80)), (range(20, 100), [1])]
    events += [(rng.sample(range(70), 3), rng.sample(range(120), 4)) for _ in range(20)]
    senders = [(e, node) for e, (nodes, _) in enumerate(events) for node in nodes]
    receivers = [(e, node) for e, (_, nodes) in enumerate(events) for node in nodes]
    edges = {
        (s, r)
        for sources, targets in events
        for s in sources
        for r in targets
        if s != r
    }
    scores_df = pagerank(
        spark.createDataFrame(senders, "event long, source long"),
        spark.createDataFrame(receivers, "event long, target long"),
        iterations=8,
        wide_above=wide_above,
    )
    assert dict(collect_sorted_rows(scores_df)) == pytest.approx(
        brute_force.pagerank(edges, 8), rel=1e-12
    )


def test_pagerank_uses_one_shuffle_per_iteration(spark):
    senders_df = spark.range(50).selectExpr("id AS event", "id AS source")
    receivers_df = spark.range(50).selectExpr("id AS event", "(id + 1) % 50 AS target")

    def count_jobs(iterations):
        job_group = f"pagerank of {iterations} iterations"
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
        scores = collect_sorted_rows(pagerank(senders_df, receivers_df, iterations))
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert dict(scores) == pytest.approx(dict.fromkeys(range(50), 0.02))
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))

    assert count_jobs(7) - count_jobs(1) <= 6 + 2
