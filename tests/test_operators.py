"""Test ordered and join operators against brute-force results, using tiny buckets and tiles."""

import hashlib
import random

import pytest
from pyspark.sql.functions import expr

from chainframe.operators import ordered
from chainframe.operators.bloom import build_bloom_filter, probe_bloom_filter
from chainframe.operators.dedupe import first_per_key, unseen
from chainframe.operators.joins import SemiJoinFilter, lookup_join, tiled_join
from chainframe.operators.merkle import compute_merkle_roots
from chainframe.scratch import materialize
from tests.brute_force import merkle_root
from tests.comparison import get_physical_plan, collect_sorted_rows


@pytest.fixture
def series():
    rng = random.Random(0)
    return [
        (group, number, rng.randrange(-9, 10))
        for group in "ab"
        for number in sorted(rng.sample(range(-40, 40), 50))
    ]


@pytest.mark.parametrize("cut", ["by_value", "by_range"])
def test_running_sums_and_maxima(spark, settings, series, cut):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.createDataFrame(series, "g string, n long, x long")
    df = (
        ordered.by_value(df, "n", 3)
        if cut == "by_value"
        else ordered.by_range(df, "g", "n")
    )
    assert df.select("stretch").distinct().count() > 4

    def get_group_values(group, upper_bound=99):
        return [x for g, n, x in series if g == group and n < upper_bound]

    assert collect_sorted_rows(ordered.running_sums(df, ["x"], "n", ["g"])) == [
        (g, n, x, sum(get_group_values(g, n)), sum(get_group_values(g)))
        for g, n, x in series
    ]
    assert collect_sorted_rows(ordered.running_maxima(df, ["x"], "n", ["g"])) == [
        (g, n, x, max(get_group_values(g, n), default=None), max(get_group_values(g)))
        for g, n, x in series
    ]


def test_trailing_windows_span_bucket_boundaries(spark, series):
    numbers = [n for group, n, _ in series if group == "a"]
    df = spark.createDataFrame([(n,) for n in numbers], "n long")
    aggregates = {"near": ("count(*)", 1), "far": ("count(*)", 11)}
    assert collect_sorted_rows(
        ordered.add_trailing_aggregates(df, "n", aggregates, bits=2)
    ) == [
        (n, int(n - 1 in numbers), sum(n - 11 <= other < n for other in numbers))
        for n in numbers
    ]


@pytest.mark.parametrize(
    "start, expected", [(0, 0), (1, 4), (3, 4), (4, 4), (2**40, 2**40 + 1)]
)
def test_find_first_missing(spark, start, expected):
    df = spark.sql(f"SELECT explode(array(3, 1, 2, 2, 5, {2**40})) AS n")
    assert ordered.find_first_missing(df, "n", start) == expected


@pytest.fixture
def hot_rows(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    return spark.range(300_000).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS noise"
    )


def test_lookup_join_allows_aqe_to_split_skewed_key(settings, hot_rows):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        }
    )
    key_counts_df = hot_rows.groupBy("key").agg(expr("count(*) AS size"))
    joined_df = lookup_join(hot_rows, key_counts_df, ["key"]).selectExpr(
        "sum(size)", "max(noise)"
    )
    assert joined_df.collect()[0][0] == 100_000**2 + 200_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_lookup_join_does_not_match_null_keys(spark):
    df = spark.sql("SELECT explode(array(1, NULL)) AS key")
    lookup_df = df.selectExpr("key", "'found' AS note")
    assert collect_sorted_rows(lookup_join(df, lookup_df, ["key"])) == [
        (None, None),
        (1, "found"),
    ]


def test_first_per_key_applies_group_limit_before_shuffle(hot_rows):
    pre_shuffle_plan = get_physical_plan(
        first_per_key(hot_rows, ["key"], "noise")
    ).partition("Exchange")[2]
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_unseen_scans_large_history_without_shuffling_it(spark):
    batch_df = materialize(spark.range(-2, 2))
    unseen_df = unseen(batch_df, spark.range(50_000_000), "id")
    assert collect_sorted_rows(unseen_df) == [(-2,), (-1,)]
    assert (
        "SortMergeJoin"
        not in get_physical_plan(unseen_df).partition("== Initial Plan ==")[0]
    )


def test_semi_join_filter_pushes_down_key_range(spark):
    large_df = materialize(spark.range(1000))
    key_filter = SemiJoinFilter(
        spark.sql("SELECT explode(array(5L, 5L, 9L)) AS id"), "id"
    )
    assert collect_sorted_rows(key_filter.matching(large_df)) == [(5,), (9,)]
    assert collect_sorted_rows(key_filter.joined_to(large_df)) == [(5,), (5,), (9,)]
    assert "GreaterThanOrEqual(id,5), LessThanOrEqual(id,9)" in get_physical_plan(
        key_filter.matching(large_df)
    )


def test_tiled_join_matches_inner_join_and_distributes_skewed_key(spark):
    left_df = spark.range(130).selectExpr("IF(id < 120, 0, id) AS key", "id AS a")
    right_df = spark.range(125).selectExpr("IF(id < 70, 0, id) AS key", "id AS b")
    joined_df = tiled_join(left_df, right_df, "key", tile=10)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        left_df.join(right_df, "key")
    )
    partition_sizes_df = joined_df.groupBy(expr("spark_partition_id()")).count()
    assert max(row["count"] for row in partition_sizes_df.collect()) < 120 * 70 / 3


def test_merkle_roots_computed_over_multiple_passes(spark):
    trees = {
        width: [hashlib.sha256(bytes([width, n])).digest() for n in range(width)]
        for width in range(1, 70)
    }
    rows = [
        (w, n, w, leaf) for w, leaves in trees.items() for n, leaf in enumerate(leaves)
    ]
    rows += [(0, n, 9, None if n == 8 else bytes(32)) for n in range(9)]
    leaves_df = spark.createDataFrame(
        rows, "tree long, position long, width long, node binary"
    )
    expected = [(0, None)] + [
        (width, merkle_root(nodes)) for width, nodes in trees.items()
    ]
    assert (
        collect_sorted_rows(compute_merkle_roots(leaves_df, levels_per_pass=2))
        == expected
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(100_000).selectExpr(
        "id", "sha2(CAST(id AS STRING), 256) AS key"
    )
    bloom_df = materialize(build_bloom_filter(keys_df.filter("id < 50000"), "key"))
    positives_df = probe_bloom_filter(keys_df, "key", bloom_df, "maybe").filter("maybe")
    true_positives, false_positives = positives_df.selectExpr(
        "count_if(id < 50000)", "count_if(id >= 50000)"
    ).first()
    assert true_positives == 50_000
    assert false_positives < 50_000 * 0.003
