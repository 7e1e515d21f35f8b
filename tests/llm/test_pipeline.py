from collections import Counter
from hashlib import md5

import pytest

import corpus_pipeline
from chainframe.llm.frames import settle
from chainframe.llm.tables import read_corpus_table
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import mutate_text, make_df, make_random_text, write_folder


def test_each_stage_affects_only_targeted_documents(spark, tmp_path):
    clean = {doc_id: make_random_text(doc_id, 150) for doc_id in range(60)}
    # Synthetic, deliberately corrupted text.
    spam = {
        doc_id: "!! ".join(make_random_text(doc_id, 50).upper().split())
        for doc_id in range(100, 120)
    }
    duplicates = {200: clean[0], 201: mutate_text(clean[1], 0, 2)}
    item = make_random_text("item", 30)
    contaminated = {
        300: f"{make_random_text(300, 100)} {mutate_text(item, 0, 2)} {make_random_text(301, 50)}"
    }
    texts = clean | spam | duplicates | contaminated
    data_dir = write_folder(
        tmp_path,
        documents=[(doc_id, text, "abc"[doc_id % 3]) for doc_id, text in texts.items()],
        labels=[(doc_id, int(doc_id in clean)) for doc_id in clean | spam],
        benchmark=[(1, item)],
    )
    docs, doc_ids_by_stage = read_corpus_table(spark, data_dir, "documents"), {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == ["doc_id", "text", "source"]
        docs = settle(stage(spark, docs, data_dir))
        doc_ids_by_stage[name] = Counter(
            doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id")
        )

    assert doc_ids_by_stage["quality"] == Counter([*clean, *duplicates, *contaminated])
    assert doc_ids_by_stage["near_duplicates"] == Counter([*clean, *contaminated])
    assert doc_ids_by_stage["decontamination"] == Counter([*clean])
    assert Counter(doc_id % 3 for doc_id in doc_ids_by_stage["mixing"].elements()) == {
        0: 10,
        1: 20,
        2: 30,
    }
    assert doc_ids_by_stage["sharding"] == doc_ids_by_stage["mixing"]
    assert {shard for (shard,) in collect_sorted_rows(docs, "shard")} == set(range(8))


def test_sharding_stage_colocates_duplicates_via_label_propagation(
    spark, tmp_path, granted_moves
):
    rows = [
        (n, f"text {n % 20 if n < 160 else n:04}") for n in [*range(1_000), *range(40)]
    ]
    sharded_rows = corpus_pipeline.deal_into_shards(
        spark, make_df(spark, rows), str(tmp_path)
    ).collect()
    shard_assignments = {
        (md5(row.text.encode()).digest(), row.shard)
        for row in sharded_rows
        if row.doc_id < 160
    }
    assert len(shard_assignments) == 20
    assert {
        (bytes(move.kin), move.target) for move in granted_moves
    } == shard_assignments
    assert Counter(row.shard for row in sharded_rows) == dict.fromkeys(range(8), 130)


@pytest.mark.parametrize(
    "data, has_rows", [("odd_corpus_dir", True), ("empty_corpus_dir", False)]
)
def test_pipeline_handles_edge_case_and_empty_tables(spark, request, data, has_rows):
    result = corpus_pipeline.run(spark, request.getfixturevalue(data))
    assert result.columns == ["doc_id", "text", "source", "shard", "slot"]
    assert result.isEmpty() != has_rows
