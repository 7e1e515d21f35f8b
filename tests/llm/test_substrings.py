import pytest

from chainframe.llm.substrings import remove_repeated_spans
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    mutate_text,
    make_df,
    make_edge_case_documents,
    make_random_text,
    with_conflicting_columns,
    split_words,
)


def brute_force_dedup(rows, width):
    def get_ngrams(words):
        return [
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]

    first_doc_by_ngram = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda r: r[0]
    ):
        for ngram in get_ngrams(split_words(text)):
            first_doc_by_ngram.setdefault(ngram, doc_id)
    for doc_id, text in rows:
        words, removed_positions = split_words(text), set()
        for start, ngram in enumerate(get_ngrams(words)):
            if doc_id is not None and first_doc_by_ngram[ngram] < doc_id:
                removed_positions.update(range(start, start + width))
        deduplicated_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        yield doc_id, len(words), len(removed_positions), deduplicated_text


def assert_equals_brute_force(spark, rows, width, **size_options):
    result = remove_repeated_spans(make_df(spark, rows), width, **size_options)
    actual = collect_sorted_rows(result, "doc_id", "n_words", "n_removed", "text")
    assert sorted(actual, key=repr) == sorted(brute_force_dedup(rows, width), key=repr)


def test_spans_are_maximal_and_matched_against_original_text(spark):
    rows = [
        (1, "a b c d"),
        (2, "x a b c d\ne f y"),
        (3, "c d e q a b c"),
        (4, "k l m k l m"),
    ]
    result = remove_repeated_spans(
        with_conflicting_columns(make_df(spark, rows), "n_words", "removed_spans"), 3
    )
    assert collect_sorted_rows(result, "doc_id", "text", "removed_spans") == [
        (1, "a b c d", []),
        (2, "x e f y", [(1, 4)]),
        (3, "q", [(0, 3), (4, 3)]),
        (4, "k l m k l m", []),
    ]
    assert_conflicting_columns_preserved(result)


@pytest.mark.parametrize("broadcast_words", [0, 500, 10**6])
def test_broadcast_and_shuffled_shards_agree_with_false_positive_anchors(
    spark, broadcast_words
):
    rows = [
        (doc_id, make_random_text(doc_id, 80, vocabulary=4)) for doc_id in range(60)
    ]
    size_options = dict(
        shard_words=200, broadcast_words=broadcast_words, streamed_words_per_task=150
    )
    assert_equals_brute_force(spark, rows, 7, **size_options)


def test_many_near_duplicates_across_multiple_blocks(spark):
    base = make_random_text("base", 300)
    variants = [mutate_text(base, seed, 4) for seed in range(20)]
    rows = [
        (-doc_id, mutate_text(variants[doc_id % 20], doc_id, 2))
        for doc_id in range(600)
    ]
    assert_equals_brute_force(
        spark, rows, 13, broadcast_words=0, streamed_words_per_task=20_000
    )


@pytest.mark.parametrize("width", [1, 50])
def test_handles_edge_case_documents(spark, width):
    assert_equals_brute_force(spark, make_edge_case_documents(), width)
