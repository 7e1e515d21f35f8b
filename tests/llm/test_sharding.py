import random
from collections import Counter, defaultdict
from hashlib import md5

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length, lit

from chainframe.llm.queries import balanced_shards
from chainframe.llm.sharding import assign_shards, write_shards
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_df,
    make_edge_case_documents,
    make_random_text,
    with_conflicting_columns,
    write_folder,
)

EDGE_SCHEMA = pa.schema({"a": pa.int64(), "b": pa.int64()})


def assign_shards_by_text(documents, shards=4):
    return assign_shards(documents, shards, size=length("text"), group=F.md5("text"))


def get_relative_shard_loads(assignments):
    totals = Counter()
    for row in assignments:
        totals[row.shard] += len(row.text)
    return [total / totals.total() * len(totals) for total in totals.values()]


def assert_contiguous_slots(assignments):
    for shard, count in Counter(row.shard for row in assignments).items():
        assert sorted(row.slot for row in assignments if row.shard == shard) == list(
            range(count)
        )


def get_shards_by_text(assignments):
    shards_by_text = defaultdict(set)
    for row in assignments:
        shards_by_text[row.text].add(row.shard)
    return shards_by_text


def test_groups_are_colocated_in_balanced_shards_regardless_of_partitioning(spark):
    seeds = [*range(900), *range(100), *range(30), *[0] * 40]
    documents = make_df(
        spark,
        [(n, make_random_text(seed, 3 + seed % 9)) for n, seed in enumerate(seeds)],
    )
    assignments = assign_shards_by_text(documents).collect()
    assert {len(shards) for shards in get_shards_by_text(assignments).values()} == {1}
    assert (
        0.99 < min(get_relative_shard_loads(assignments))
        and max(get_relative_shard_loads(assignments)) < 1.01
    )
    assert_contiguous_slots(assignments)
    assert sorted(assign_shards_by_text(documents.repartition(5)).collect()) == sorted(
        assignments
    )


def test_duplicate_texts_stay_in_shard_chosen_by_label_propagation(
    spark, tmp_path, granted_moves
):
    texts = [f"text {n % 30 if n < 240 else n:04}" for n in range(1_200)]
    data_dir = write_folder(
        tmp_path, documents=[(n, text, "a") for n, text in enumerate(texts)]
    )
    assignments = balanced_shards(spark, data_dir).filter("doc_id < 240").collect()
    group_shards = {
        (md5(texts[row.doc_id].encode()).digest(), row.shard) for row in assignments
    }
    assert len(group_shards) == 30
    assert {(bytes(move.kin), move.target) for move in granted_moves} == group_shards
    assert all(move.gain > 0 for move in granted_moves)


def test_group_larger_than_shard_is_split(spark):
    rows = [(n, make_random_text(n if n % 2 else 0, 5)) for n in range(1_200)]
    assignments = assign_shards_by_text(make_df(spark, rows)).collect()
    assert (
        max(get_relative_shard_loads(assignments)) <= 1.02
        and len(get_relative_shard_loads(assignments)) == 4
    )
    hot_group_counts = Counter(
        row.shard for row in assignments if row.text == rows[0][1]
    )
    assert max(hot_group_counts.values()) > 280


@pytest.mark.parametrize(
    "hot, groups, singles",
    [
        (1_500, [30] * 50 + [8] * 40, 1_500),
        (0, list(range(40, 70)), 0),
        (1_600, [300] * 8, 0),
    ],
    ids=["beside a hot group", "with nothing to level them", "one in every shard"],
)
def test_groups_smaller_than_shard_are_not_split(spark, hot, groups, singles):
    group_sizes = [hot, *groups, *[1] * singles]
    texts = [
        f"text {group_id:04}"
        for group_id, count in enumerate(group_sizes)
        for _ in range(count)
    ]
    assignments = assign_shards_by_text(
        make_df(spark, list(enumerate(texts))), shards=8
    ).collect()
    split_texts = {
        text
        for text, shards in get_shards_by_text(assignments).items()
        if len(shards) > 1
    }
    assert len(split_texts - {"text 0000"}) == 0
    assert (
        max(get_relative_shard_loads(assignments)) <= 1.02
        and len(get_relative_shard_loads(assignments)) == 8
    )
    assert sorted(row.doc_id for row in assignments) == list(range(len(texts)))
    assert_contiguous_slots(assignments)


def test_only_groups_exceeding_remaining_capacity_are_split(spark):
    rows = [(n, f"text {n % 9}") for n in range(900)]
    assignments = assign_shards_by_text(make_df(spark, rows)).collect()
    assert (
        sum(len(shards) > 1 for shards in get_shards_by_text(assignments).values()) == 1
    )
    assert max(get_relative_shard_loads(assignments)) <= 1.02


def test_linked_groups_are_colocated_without_splitting(spark):
    documents = make_df(
        spark, [(n, f"text {n // 5 if n < 400 else n:04}") for n in range(1_200)]
    )
    pairs = [(n, n + 5) for n in range(0, 400, 10)]
    links = make_df(spark, pairs, EDGE_SCHEMA)
    assignments = assign_shards(
        documents, 4, lit(1), group=col("text"), links=links
    ).collect()
    shard_by_doc_id = {row.doc_id: row.shard for row in assignments}
    assert {len(shards) for shards in get_shards_by_text(assignments).values()} == {1}
    assert all(shard_by_doc_id[a] == shard_by_doc_id[b] for a, b in pairs)
    assert max(get_relative_shard_loads(assignments)) <= 1.02


def test_edge_cut_is_far_below_random_assignment(spark):
    rng = random.Random(0)
    pairs = [
        (n, n // 10 * 10 + rng.randrange(10)) for n in range(600) for _ in range(4)
    ]
    documents = make_df(spark, [(n, "x") for n in range(600)])
    links = make_df(spark, [*pairs, (1, None), (1, 9_999)], EDGE_SCHEMA)
    assignments = assign_shards(
        documents, 4, lit(1), links=links, slack=0.05, passes=6
    ).collect()
    shard_by_doc_id = {row.doc_id: row.shard for row in assignments}
    assert sum(shard_by_doc_id[a] != shard_by_doc_id[b] for a, b in pairs) < 0.25 * len(
        pairs
    )
    assert max(get_relative_shard_loads(assignments)) <= 1.05


def test_shards_are_balanced_with_large_shard_count(spark):
    num_shards = 20_000
    documents = spark.range(3 * num_shards).selectExpr("id AS doc_id")
    group_key = expr("if(doc_id < 20, doc_id div 2, NULL)")
    assignments = assign_shards(
        documents, num_shards, lit(1), group=group_key, slack=0.5
    )
    sizes = assignments.groupBy("shard").agg(F.count("*").alias("size"))
    assert collect_sorted_rows(sizes, "count(*)", "max(shard)", "max(size)") == [
        (num_shards, num_shards - 1, 3)
    ]
    assert (
        len(
            set(
                collect_sorted_rows(
                    assignments.filter("doc_id < 20"), "doc_id div 2", "shard"
                )
            )
        )
        == 10
    )


def test_handles_edge_case_documents(spark):
    documents = make_df(spark, make_edge_case_documents())
    result = assign_shards_by_text(
        with_conflicting_columns(documents, "shard", "size"), shards=50
    )
    assert collect_sorted_rows(result, "doc_id", "text") == collect_sorted_rows(
        documents
    )
    assert_contiguous_slots(result.collect())
    assert_conflicting_columns_preserved(result)
    assert set(
        collect_sorted_rows(assign_shards_by_text(documents, shards=1), "shard")
    ) == {(0,)}


def test_shard_files_are_sorted_by_slot(spark, settings, tmp_path):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assignments = (
        spark.range(200)
        .selectExpr("id % 2 AS shard", "id div 2 AS slot")
        .repartition(5)
    )
    write_shards(assignments, str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards" / "shard=1").glob("*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert len(files) > 1 and slots == list(range(100))
