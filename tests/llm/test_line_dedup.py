import random
from collections import defaultdict

import pytest

from chainframe.llm.line_dedup import LineIndex, dedup_lines, compute_line_hashes
from tests.comparison import get_physical_plan, collect_sorted_rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_df,
    lower_ascii,
    make_edge_case_documents,
    with_conflicting_columns,
)


def brute_force_line_dedup(rows, min_chars=20, min_documents=3):
    def normalize(line):
        return lower_ascii(line.strip(" \t\n\x0b\x0c\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(normalize(line)) >= min_chars:
                doc_ids_by_line[normalize(line)].add(doc_id)
    canonical_doc_ids = {
        line: max(ids)
        for line, ids in doc_ids_by_line.items()
        if len(ids) >= min_documents
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if doc_id in (None, canonical_doc_ids.get(normalize(line), doc_id))
        ]
        yield doc_id, len(lines), len(lines) - len(retained_lines), "\n".join(
            retained_lines
        )


def assert_equal(df, expected):
    actual = collect_sorted_rows(df, "doc_id", "n_lines", "n_dropped", "text")
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def make_random_documents(count):
    rng = random.Random(0)
    lines = [f"this is the line number {number}" for number in range(2 * count)] + [
        "short",
        "",
    ]
    return [
        (100 + doc_id, "\n".join(rng.choices(lines, k=6))) for doc_id in range(count)
    ]


@pytest.mark.parametrize("batches", [1, 5])
def test_matches_brute_force_for_any_batch_count(spark, batches):
    rows = make_random_documents(80) + make_edge_case_documents()
    assert_equal(
        dedup_lines(make_df(spark, rows), batches=batches), brute_force_line_dedup(rows)
    )


def test_keys_lowercase_only_ascii_and_measure_length_in_code_points(spark):
    lines = ["Abcé", "\x0babcé \r", "abcÉ", "éé", "ÉÉÉ", "ééé", " abcé", "Kab", "kab"]
    rows = [(doc_id, line) for doc_id, line in enumerate([*lines, "éé", "ABCé\nabcé"])]
    documents = with_conflicting_columns(
        make_df(spark, rows), "n_lines", "n_dropped", "i"
    )
    result = dedup_lines(documents, min_chars=3, min_documents=2, batches=2)
    assert_equal(result, brute_force_line_dedup(rows, 3, 2))
    assert collect_sorted_rows(result.filter("n_dropped > 0"), "doc_id") == [(0,), (1,)]
    assert_conflicting_columns_preserved(result)


def test_index_supports_reopening_compaction_and_out_of_order_batches(
    spark, settings, tmp_path
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = make_random_documents(60)
    documents = make_df(spark, rows)
    for batch in (1, 2, 2, 0):
        index = LineIndex(spark, str(tmp_path), buckets=2, runs_per_level=2)
        index.add(
            compute_line_hashes(documents.filter(f"doc_id % 3 = {batch}")), str(batch)
        )
    assert index.levels == [1, 0]
    assert [
        len(list(run_dir.glob("*.parquet"))) for run_dir in tmp_path.glob("level*")
    ] == [2] * 4
    compacted_df = spark.read.parquet(str(tmp_path / "level1-*")).select("high", "low")
    assert compacted_df.count() == compacted_df.distinct().count()
    assert_equal(
        index.clean(documents, compute_line_hashes(documents)),
        brute_force_line_dedup(rows),
    )
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_batch_adds_only_delta_without_shuffling_existing_runs(spark, tmp_path):
    def make_line_hashes(*rows):
        return compute_line_hashes(make_df(spark, rows), min_chars=1)

    index = LineIndex(spark, str(tmp_path), buckets=2)
    index.add(make_line_hashes((7, "old"), (8, "old"), (9, "old")), "first")
    delta_df = index.news(make_line_hashes((1, "old\nnew")))
    assert collect_sorted_rows(delta_df, "documents", "keeper") == [(1, 1)]
    plan = get_physical_plan(delta_df)
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
