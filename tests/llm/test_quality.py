import numpy as np
import pyarrow as pa
import pytest

from chainframe.llm import quality
from chainframe.llm.quality import QualityClassifier, TrainingConfig
from chainframe.llm.queries import quality_scores
from chainframe.llm.tables import read_corpus_table
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    TABLE_SCHEMAS,
    assert_conflicting_columns_preserved,
    make_df,
    make_edge_case_documents,
    make_random_text,
    with_conflicting_columns,
    split_words,
)


def corrupt_text(text):
    """Simulate low-quality text by uppercasing it and inserting "!!" between words."""
    return "!! ".join(text.upper().split())


@pytest.fixture
def examples(spark):
    rows = [
        (n, make_random_text(n, 30) if n % 2 else corrupt_text(make_random_text(n, 30)))
        for n in range(100)
    ]
    return make_df(spark, rows), make_df(
        spark, [(n, n % 2) for n in range(100)], TABLE_SCHEMAS["labels"]
    )


def test_classifies_held_out_documents_of_both_classes(spark, large_dir):
    predictions_df = quality_scores(spark, large_dir).join(
        read_corpus_table(spark, large_dir, "labels"), "doc_id"
    )
    acceptance_rates_df = (
        predictions_df.filter("held_out").groupBy("quality").avg("predicted")
    )
    (_, false_positive_rate), (_, true_positive_rate) = collect_sorted_rows(
        acceptance_rates_df
    )
    assert false_positive_rate < 0.2 and true_positive_rate > 0.98


def test_scores_match_softmax_of_mean_embedding(spark, examples):
    model = QualityClassifier.fit(*examples)
    rows = list(enumerate(text for _, text in make_edge_case_documents()))
    feature_bags = quality._build_feature_bags(pa.array([text for _, text in rows]))
    exp_logits = [
        np.exp(model.output @ (weights @ model.embeddings[buckets]))
        for buckets, weights in feature_bags
    ]
    scores = [
        score
        for _, score in collect_sorted_rows(
            model.score(make_df(spark, rows)), "doc_id", "score"
        )
    ]
    expected = [
        pair[1] / pair.sum() if split_words(row[1]) else 0
        for row, pair in zip(rows, exp_logits)
    ]
    assert scores == pytest.approx(expected, abs=1e-3)


def test_scores_full_text_and_rejects_blank_documents(spark, examples):
    model = QualityClassifier.fit(*examples)
    clean_text = make_random_text("good", 3_000)
    rows = [
        (1, clean_text),
        (2, f"{clean_text} {corrupt_text(make_random_text('tail', 20_000))}"),
        (3, ""),
        (None, None),
    ]
    documents = with_conflicting_columns(make_df(spark, [*rows, (4, " \n\t")]), "score")
    scored_df = model.score(documents)
    assert collect_sorted_rows(scored_df, "doc_id", "predicted") == [
        (None, 0),
        (1, 1),
        (2, 0),
        (3, 0),
        (4, 0),
    ]
    assert (
        collect_sorted_rows(scored_df.filter("nvl(doc_id, 3) >= 3"), "score")
        == [(0,)] * 3
    )
    assert_conflicting_columns_preserved(scored_df)
    assert collect_sorted_rows(model.accepted(documents), "doc_id", "score") == [
        (1, "mine")
    ]


def test_fit_is_invariant_to_partitioning_and_duplicate_rows(examples):
    documents, labels = examples
    refit_model = QualityClassifier.fit(
        documents.union(documents).repartition(7), labels.union(labels)
    )
    assert np.array_equal(
        QualityClassifier.fit(*examples).embeddings, refit_model.embeddings
    )


def test_training_sample_respects_document_and_byte_limits(examples):
    assert (
        quality._collect_training_sample(
            *examples, TrainingConfig(max_documents=7)
        ).num_rows
        == 7
    )
    texts = quality._collect_training_sample(
        *examples, TrainingConfig(max_bytes=1_000)
    )["text"].to_pylist()
    assert 700 < len("".join(texts)) <= 1_000


def test_accepts_all_documents_without_valid_labels(spark, examples):
    documents, _ = examples
    model = QualityClassifier.fit(
        documents, make_df(spark, [(1, None), (None, 0)], TABLE_SCHEMAS["labels"])
    )
    assert set(collect_sorted_rows(model.score(documents), "score", "predicted")) == {
        (0.5, 1)
    }
