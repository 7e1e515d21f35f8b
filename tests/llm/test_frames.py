import pytest

from chainframe.llm import frames
from chainframe.llm.frames import attach, distinct_documents, key_columns
from tests.comparison import get_physical_plan, collect_sorted_rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_df,
    make_edge_case_documents,
    with_conflicting_columns,
)


@pytest.mark.parametrize(
    "limit, join", [(1 << 20, "BroadcastHashJoin"), (100, "SortMergeJoin")]
)
def test_attach_broadcasts_only_within_size_limit(
    spark, settings, monkeypatch, limit, join
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(frames, "BROADCAST_BYTES", limit)
    documents = make_df(spark, make_edge_case_documents())
    attributes_df = documents.selectExpr(
        *key_columns(), "length(text) AS size"
    ).distinct()
    result = attach(with_conflicting_columns(documents, "size"), attributes_df)
    assert join in get_physical_plan(result)
    assert collect_sorted_rows(result, "doc_id", "size") == collect_sorted_rows(
        documents, "doc_id", "length(text)"
    )
    assert_conflicting_columns_preserved(result)


def test_distinct_documents_removes_duplicates(spark):
    rows = make_edge_case_documents() * 2
    distinct_df, size_bytes = distinct_documents(make_df(spark, rows))
    assert sorted(collect_sorted_rows(distinct_df), key=repr) == sorted(
        set(rows), key=repr
    )
    assert size_bytes >= sum(len((text or "").encode()) for _, text in set(rows))
