import itertools
import random

import pytest

from chainframe.llm import decontamination
from chainframe.llm.decontamination import (
    SpacedSeeds,
    find_benchmark_overlaps,
    decontaminate,
    flag_contamination,
)
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    TABLE_SCHEMAS,
    assert_conflicting_columns_preserved,
    make_df,
    make_random_text,
    with_conflicting_columns,
)

BENCHMARK_ITEM_WORDS = make_random_text("item", 30).split()


def benchmark(spark, *texts):
    return make_df(spark, list(enumerate(texts)), TABLE_SCHEMAS["benchmark"])


def replaced(words, positions):
    return " ".join(
        "other" if position in positions else word
        for position, word in enumerate(words)
    )


def test_matches_with_two_substitutions_but_not_three(spark):
    substitutions = [
        positions
        for count in (2, 3)
        for positions in itertools.combinations(range(13), count)
    ]
    rows = [
        (
            n,
            f"{make_random_text(n, n % 5)} {replaced(BENCHMARK_ITEM_WORDS[5:18], positions)} {make_random_text(-1, n % 3)}",
        )
        for n, positions in enumerate(substitutions)
    ]
    flagged_df = flag_contamination(
        make_df(spark, rows), benchmark(spark, " ".join(BENCHMARK_ITEM_WORDS))
    )
    assert [
        flag for _, flag in collect_sorted_rows(flagged_df, "doc_id", "contaminated")
    ] == [len(positions) == 2 for positions in substitutions]


def test_overlaps_match_brute_force_on_small_vocabulary(spark):
    rng = random.Random(1)
    items = [
        make_random_text(f"item{item_id}", rng.randrange(13, 22), 3)
        for item_id in range(8)
    ]
    rows = [
        (doc_id, make_random_text(doc_id, rng.randrange(5, 60), 3))
        for doc_id in range(120)
    ]

    def get_ngrams(text):
        words = text.split()
        return [(start, words[start : start + 13]) for start in range(len(words) - 12)]

    expected = {
        (doc_id, item_id, doc_start - item_start)
        for (doc_id, text), (item_id, item) in itertools.product(rows, enumerate(items))
        for (doc_start, doc_ngram), (item_start, item_ngram) in itertools.product(
            get_ngrams(text), get_ngrams(item)
        )
        if sum(a != b for a, b in zip(doc_ngram, item_ngram)) <= 2
    }
    overlaps_df = find_benchmark_overlaps(
        make_df(spark, rows), benchmark(spark, *items)
    )
    assert collect_sorted_rows(
        overlaps_df, "doc_id", "item_id", "first_word - item_word"
    ) == sorted(expected)
    assert len(expected) > 10


def test_locates_overlap_ignoring_case_and_punctuation(spark):
    text = f"{make_random_text(1, 20_000)}\n{', '.join(BENCHMARK_ITEM_WORDS[4:24]).upper()}! {make_random_text(2, 9)}"
    overlaps_df = find_benchmark_overlaps(
        make_df(spark, [(1, text)]), benchmark(spark, " ".join(BENCHMARK_ITEM_WORDS))
    )
    assert collect_sorted_rows(overlaps_df, "first_word", "item_word", "n_words") == [
        (20_000, 4, 20)
    ]


def test_short_items_require_full_length_match_and_tiny_items_standalone_match(spark):
    short_item = make_random_text("short", 9)
    tiny_item = make_random_text("tiny", 7)
    rows = [
        (1, f"a {short_item} b"),
        (2, short_item.rpartition(" ")[0]),
        (3, tiny_item),
        (4, short_item),
    ]
    rows += [(5, f"a {tiny_item} b"), (6, None), (7, "")]
    clean_df = decontaminate(
        make_df(spark, rows), benchmark(spark, short_item, tiny_item)
    )
    assert collect_sorted_rows(clean_df, "doc_id") == [(2,), (5,), (6,), (7,)]


def test_short_items_match_with_one_substitution_but_not_two(spark):
    items = [
        make_random_text(f"short{length}", length).split() for length in range(8, 13)
    ]
    cases = [
        (item, positions)
        for item, count in itertools.product(items, range(3))
        for positions in itertools.combinations(range(len(item)), count)
    ]
    rows = [
        (
            n,
            f"{make_random_text(n, n % 5)} {replaced(*case)} {make_random_text(-1, n % 3)}",
        )
        for n, case in enumerate(cases)
    ]
    flagged_df = flag_contamination(
        make_df(spark, rows), benchmark(spark, *map(" ".join, items))
    )
    assert [
        flag for _, flag in collect_sorted_rows(flagged_df, "doc_id", "contaminated")
    ] == [len(positions) < 2 for _, positions in cases]


def test_tiny_items_match_only_whole_lines(spark):
    items = [make_random_text(f"tiny{length}", length) for length in range(1, 8)]
    rows, expected = [], []
    for item_id, item in enumerate(items):
        multiline_item = item.replace(" ", "\n")
        contaminated_cases = [
            (item, 0),
            (f"é b\r\n {item.upper()}?\r\nc", 2),
            (f"a\n{multiline_item}", 1),
        ]
        for text, first_word in contaminated_cases:
            expected.append((len(rows), item_id, first_word, item_id + 1))
            rows.append((len(rows), text))
        for text in (
            f"a {item}\nb",
            f"a\n{item} b",
            replaced(item.split(), [0]),
            None,
            "\n",
        ):
            rows.append((len(rows), text))
    overlaps_df = find_benchmark_overlaps(
        make_df(spark, rows), benchmark(spark, *items, "?", None)
    )
    assert (
        collect_sorted_rows(overlaps_df, "doc_id", "item_id", "first_word", "n_words")
        == expected
    )


def test_handles_edge_case_rows(spark):
    item = " ".join(BENCHMARK_ITEM_WORDS)
    rows = [
        (1, None),
        (2, ""),
        (3, item),
        (3, item),
        (3, "clean"),
        (None, item),
        (None, None),
    ]
    documents = with_conflicting_columns(
        make_df(spark, rows), "contaminated", "n_items", "seed"
    )
    flagged_df = flag_contamination(documents, benchmark(spark, item, item, None, ""))
    assert collect_sorted_rows(
        flagged_df, "doc_id", "contaminated", "n_items", "longest_overlap"
    ) == [
        (None, False, 0, 0),
        (None, True, 2, 30),
        (1, False, 0, 0),
        (2, False, 0, 0),
        (3, False, 0, 0),
        (3, True, 2, 30),
        (3, True, 2, 30),
    ]
    assert_conflicting_columns_preserved(flagged_df)
    assert decontaminate(documents, benchmark(spark)).count() == len(rows)


def test_rejects_masks_that_can_miss_overlaps():
    with pytest.raises(ValueError, match="miss"):
        SpacedSeeds(masks=("1111111",))


def test_finds_every_occurrence_of_repeated_item(spark):
    item = " ".join(BENCHMARK_ITEM_WORDS)
    overlaps_df = find_benchmark_overlaps(
        make_df(spark, [(1, f"{item} " * 2_000)]), benchmark(spark, item)
    )
    assert collect_sorted_rows(overlaps_df, "first_word", "n_words") == [
        (30 * n, 30) for n in range(2_000)
    ]


def test_passage_shared_by_many_items_is_verified_once(spark):
    passage = make_random_text("passage", 80)
    documents = make_df(spark, [(1, " ".join(passage.split()[30:50]))])
    items = [
        f"{make_random_text(n, n % 7)} {passage} {make_random_text(-n, 10)}"
        for n in range(200)
    ]

    def count_verified_hits(*texts):
        seeds = SpacedSeeds()
        benchmark_df, benchmark_seeds = decontamination._build_benchmark_seeds(
            benchmark(spark, *texts), seeds
        )
        return decontamination._find_verified_hits(
            documents, benchmark_df, benchmark_seeds, seeds
        ).count()

    assert count_verified_hits(*items) == count_verified_hits(passage) > 0
    flagged_df = flag_contamination(documents, benchmark(spark, *items))
    assert collect_sorted_rows(flagged_df, "n_items", "longest_overlap") == [(200, 20)]
