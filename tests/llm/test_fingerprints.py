from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr

from chainframe.llm.fingerprints import compute_fingerprints, estimate_similarity
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    make_df,
    make_edge_case_documents,
    make_random_text,
    with_conflicting_columns,
)


def mean_similarity(spark, pairs):
    rows = [
        (2 * pair_id + side, pair[side])
        for pair_id, pair in enumerate(pairs)
        for side in (0, 1)
    ]
    pairs_df = (
        compute_fingerprints(make_df(spark, rows))
        .groupBy(expr("doc_id div 2"))
        .agg(F.min("fingerprint").alias("a"), F.max("fingerprint").alias("b"))
    )
    return pairs_df.select(avg(estimate_similarity(col("a"), col("b")))).first()[0]


@pytest.mark.parametrize(
    "left, right",
    [
        ("a", "a a"),
        ("a " * 30 + "b", "a " * 10 + "b b b c"),
        (make_random_text(1, 300, 40), make_random_text(2, 200, 60)),
        (
            make_random_text(1, 600),
            make_random_text(1, 300) + " " + make_random_text(2, 300),
        ),
        ("a b c", "d e f"),
    ],
    ids=["weight", "heavy", "mixed", "long", "disjoint"],
)
def test_collision_rate_matches_weighted_jaccard_similarity(spark, left, right):
    left_counts = Counter(left.split())
    right_counts = Counter(right.split())
    similarity = (left_counts & right_counts).total() / (
        left_counts | right_counts
    ).total()
    # Adding the same salt to every word preserves the similarity and gives independent samples.
    pairs = [
        [" ".join(f"{word}-{salt}" for word in text.split()) for text in (left, right)]
        for salt in range(300)
    ]
    assert mean_similarity(spark, pairs) == pytest.approx(similarity, abs=0.012)


def test_handles_edge_case_rows(spark):
    rows = make_edge_case_documents()
    result = collect_sorted_rows(
        compute_fingerprints(
            with_conflicting_columns(make_df(spark, rows), "fingerprint")
        )
    )
    assert len(result) == len(set(rows))
    assert {len(fingerprint) for _, fingerprint in result} == {256}
    by_id = dict(result)
    assert by_id[1] == by_id[2] == by_id[3] != by_id[5] == by_id[6]
    assert by_id[7] == by_id[8] and by_id[22] != by_id[23]


def test_rejects_sample_count_above_codegen_limit(spark):
    with pytest.raises(ValueError, match="samples"):
        compute_fingerprints(make_df(spark, []), samples=128)
    assert compute_fingerprints(make_df(spark, []), samples=8).isEmpty()
