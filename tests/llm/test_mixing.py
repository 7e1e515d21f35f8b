from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from chainframe.llm.mixing import (
    assign_cyclic_weights,
    mix_sources,
    build_mixed_documents,
    prose_ratio,
)
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    TABLE_SCHEMAS,
    assert_conflicting_columns_preserved,
    make_df,
    make_random_text,
    with_conflicting_columns,
    split_words,
)

WEIGHT_SCHEMA = pa.schema({"source": pa.string(), "weight": pa.float64()})


def documents(spark, rows):
    return make_df(spark, rows, TABLE_SCHEMAS["documents"])


def redistribute_capped_shares(sizes, weights):
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        words_per_weight = (sum(sizes.values()) - sum(capped.values())) / sum(
            uncapped.values()
        )
        newly_capped = {
            name: 3 * sizes[name]
            for name in uncapped
            if words_per_weight * uncapped[name] > 3 * sizes[name]
        }
        if not newly_capped:
            return capped | {
                source: words_per_weight * weight for source, weight in uncapped.items()
            }
        capped |= newly_capped


def test_targets_are_capped_redistributed_and_met(spark):
    counts = {"Z": 400, "a": 3, "b": 45, "c": 60, "é": 40, None: 90}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (n, make_random_text(n, 5 + n % 20), source) for n, source in enumerate(sources)
    ]
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    targets = redistribute_capped_shares(sizes, dict(zip(counts, [1, 2, 3, 1, 2, 3])))
    assert targets["a"] == 3 * sizes["a"] and targets["é"] == 3 * sizes["é"]

    corpus = documents(spark, rows)
    mix_rows = mix_sources(corpus, assign_cyclic_weights(corpus)).collect()
    for source, target in targets.items():
        source_rows = [row for row in mix_rows if row.source == source]
        assert {row.source_size for row in source_rows} == {sizes[source]}
        assert all(row.target == pytest.approx(target) for row in source_rows)
        assert abs(sum(row.taken for row in source_rows) - target) <= 12
        epochs = int(target / sizes[source])
        assert {row.repeats for row in source_rows} <= {epochs, min(epochs + 1, 3)}


def test_sampling_is_quality_weighted_and_deterministic(spark):
    corpus = documents(spark, [(doc_id, "word", "s") for doc_id in range(6_000)])
    weights = make_df(spark, [("s", 1.0)], WEIGHT_SCHEMA)
    quality = expr("array(4, 1, NULL)[int(doc_id % 3)]")

    def sample_doc_ids(df, seed):
        mixed_df = build_mixed_documents(
            df, weights, quality=quality, total_words=400, seed=seed
        )
        return [doc_id for (doc_id,) in collect_sorted_rows(mixed_df, "doc_id")]

    sampled_ids = sample_doc_ids(corpus, seed=0)
    counts = Counter(doc_id % 3 for doc_id in sampled_ids)
    assert (
        len(sampled_ids) == 400 and counts[2] == 0 and 2.8 < counts[0] / counts[1] < 5
    )
    assert (
        sample_doc_ids(corpus.repartition(5), seed=0)
        == sampled_ids
        != sample_doc_ids(corpus, seed=1)
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "a b", "s"),
        (1, "a b", "s"),
        (1, "a b", None),
        (None, "c d", "s"),
        (2, None, "s"),
    ]
    rows += [(3, " ", "blank"), (4, "e f", "unweighted")]
    corpus = with_conflicting_columns(
        documents(spark, rows), "size", "target", "repeats", "quality"
    )
    weights = make_df(
        spark, [("s", 3.0), (None, 1.0), ("blank", 5.0), ("absent", 9.0)], WEIGHT_SCHEMA
    )
    allocation_df = mix_sources(corpus, weights, prose_ratio("text"), total_words=16)
    assert collect_sorted_rows(
        allocation_df, "doc_id", "size", "source_size", "target", "taken"
    ) == [
        (None, 2, 6, 12.0, 4),
        (1, 2, 2, 4.0, 4),
        (1, 2, 6, 12.0, 4),
        (1, 2, 6, 12.0, 4),
        (2, 0, 6, 12.0, 0),
        (3, 0, 0, 0.0, 0),
        (4, 2, 2, 0.0, 0),
    ]
    assert_conflicting_columns_preserved(allocation_df)
    mixed_df = build_mixed_documents(corpus, weights, total_words=1_000)
    assert mixed_df.columns == corpus.columns
    assert mixed_df.filter("doc_id = 1").count() == 9


def test_prose_ratio_is_lower_for_noisy_text(spark):
    df = make_df(spark, [(1, "abc"), (2, "A$1"), (3, None)])
    assert collect_sorted_rows(df.select("doc_id", prose_ratio("text"))) == [
        (1, 1.0),
        (2, 0.25),
        (3, 1.0),
    ]
