import itertools
from collections import Counter
from fractions import Fraction

import pytest

from chainframe.llm import jaccard
from chainframe.llm.jaccard import JaccardJoin
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    mutate_text,
    make_df,
    lower_ascii,
    make_edge_case_documents,
    make_random_text,
    with_conflicting_columns,
    split_words,
)


def shingles(text, size):
    words = split_words(lower_ascii(text))
    starts = range(max(len(words) - size + 1, bool(words)))
    return frozenset(tuple(words[start : start + size]) for start in starts)


def find_similar_pairs(shingle_sets, threshold):
    return [
        (i, j)
        for (i, x), (j, y) in itertools.combinations(enumerate(shingle_sets), 2)
        if x & y and len(x & y) >= Fraction(str(threshold)) * len(x | y)
    ]


def brute_force_components(rows, shingle_size, threshold):
    shingle_sets = [shingles(text, shingle_size) for _, text in rows]
    components = [{index} for index in range(len(rows))]
    for i, j in find_similar_pairs(shingle_sets, threshold):
        for member in (merged := components[i] | components[j]):
            components[member] = merged
    for (doc_id, _), shingle_set, component in zip(rows, shingle_sets, components):
        yield doc_id, len(shingle_set), min(
            {rows[member][0] for member in component} - {None}, default=None
        )


def make_near_duplicate_groups():
    """Return near-duplicate rows with similarities above and below the threshold.

    Includes a cluster of variants of one text, a chain of successive edits, and truncated texts.
    """
    base = make_random_text("base", 100)
    chain = [make_random_text("chain", 100)]
    for seed in range(25):
        chain.append(mutate_text(chain[-1], seed, 1 + seed % 4))
    cluster = [mutate_text(base, seed, seed % 5) for seed in range(150)]
    truncated = [" ".join(chain[0].split()[:count]) for count in range(60, 100, 4)]
    return list(
        enumerate(
            [
                *chain,
                *cluster,
                *truncated,
                *(make_random_text(seed, 14, 2) for seed in range(60)),
            ]
        )
    )


@pytest.mark.parametrize("size, threshold", [(3, 0.9), (5, 0.8)])
def test_components_match_brute_force(spark, size, threshold):
    rows = [
        (doc_id + 100, text) for doc_id, text in make_near_duplicate_groups()
    ] + make_edge_case_documents()
    result = JaccardJoin(make_df(spark, rows), size, threshold).components()
    actual = collect_sorted_rows(result, "doc_id", "n_shingles", "component_id")
    assert Counter(actual) == Counter(brute_force_components(rows, size, threshold))


def test_candidate_filtering_and_partitioning_preserve_all_similar_pairs(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard, "_LANE", 4)
    rows = make_near_duplicate_groups()
    join = JaccardJoin(make_df(spark, rows), 3, 0.8)
    set_ids = [
        bytes(set_id)
        for _, set_id in collect_sorted_rows(join.members(), "doc_id", "set_id")
    ]
    shingle_sets = [shingles(text, 3) for _, text in rows]
    expected = {
        (
            *sorted([set_ids[i], set_ids[j]]),
            len(shingle_sets[i] & shingle_sets[j])
            / len(shingle_sets[i] | shingle_sets[j]),
        )
        for i, j in find_similar_pairs(shingle_sets, 0.8)
        if shingle_sets[i] != shingle_sets[j]
    }
    assert collect_sorted_rows(join.links()) == sorted(expected)


def test_similarity_threshold_is_inclusive(spark):
    rows = [
        (1, "a b c d e f g h i j"),
        (2, "a b c d e f g h i"),
        (3, "a b c d e f g h"),
    ]
    result = JaccardJoin(
        with_conflicting_columns(make_df(spark, rows), "component_id"), 1, 0.9
    ).components()
    assert collect_sorted_rows(result, "doc_id", "component_id") == [
        (1, 1),
        (2, 1),
        (3, 3),
    ]
    assert_conflicting_columns_preserved(result)


def test_merges_large_cluster_with_few_comparisons(spark, monkeypatch):
    compared_pairs = []
    original_verify = JaccardJoin._verify

    def spy_verify(join, pairs):
        compared_pairs.extend(collect_sorted_rows(pairs))
        return original_verify(join, pairs)

    monkeypatch.setattr(JaccardJoin, "_verify", spy_verify)
    base = make_random_text("base", 400)
    rows = [(doc_id, mutate_text(base, doc_id, 2)) for doc_id in range(500)]
    result = JaccardJoin(make_df(spark, rows)).components()
    assert set(collect_sorted_rows(result, "component_id")) == {(0,)}
    assert len(set(compared_pairs)) == len(compared_pairs) < 2 * len(rows)


def test_keeps_one_row_per_component(spark):
    text = make_random_text(1, 200)
    other_text = make_random_text(2, 200)
    rows = [(3, text), (3, text), (4, mutate_text(text, 1, 1)), (None, text)]
    rows += [(None, other_text), (None, other_text), (5, None), (6, None)]
    deduplicated_df = JaccardJoin(
        with_conflicting_columns(make_df(spark, rows))
    ).representatives()
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (None, other_text),
        (3, text),
        (5, None),
        (6, None),
    ]
    assert_conflicting_columns_preserved(deduplicated_df)
