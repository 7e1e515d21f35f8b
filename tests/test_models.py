"""Evaluate the models on held-out data."""

import calendar
from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import expr

from chainframe import Ledger
from chainframe.catalog import discover_queries
from chainframe.plans.models import anomalies, fees, owners, queries, segments
from chainframe.plans.sql_terms import LEDGER_CTES
from chainframe.sources.tables import read_feed, read_ledger
from tests.comparison import assert_matches_sql, connect_duckdb, collect_sorted_rows

FEE_PAYING_CTE = (
    f"WITH {LEDGER_CTES}, paying AS (FROM placed WHERE fee > 0 AND weight > 0)"
)


def test_fee_model_beats_constant_rate_baseline(spark, large_dir):
    baseline = connect_duckdb(large_dir).sql(
        f"""{FEE_PAYING_CTE} SELECT txid, fee, weight * (SELECT median(fee / weight) FROM paying
                                                 WHERE day < '{queries.FEE_CUTOFF}')
            FROM paying WHERE day >= '{queries.FEE_CUTOFF}' ORDER BY txid"""
    )
    baseline_rows = baseline.fetchall()
    model_rows = collect_sorted_rows(queries.predict_fees(spark, large_dir))
    assert [row[:2] for row in model_rows] == [row[:2] for row in baseline_rows]

    def mean_log_error(rows):
        return np.mean([abs(np.log(prediction / fee)) for _, fee, prediction in rows])

    assert mean_log_error(model_rows) < 0.6 * mean_log_error(baseline_rows)


def test_post_cutoff_fees_do_not_leak_into_training_or_same_height_features(
    spark, messy_dir, tmp_path
):
    ledger = read_ledger(spark, messy_dir)
    cutoff = date(2024, 4, 5)
    first_test_height_sql = (
        f"{FEE_PAYING_CTE} SELECT min(height) FROM paying WHERE day >= '{cutoff}'"
    )
    ((first_test_height,),) = (
        connect_duckdb(messy_dir).sql(first_test_height_sql).fetchall()
    )
    transactions_df = ledger.transactions_with_blocks()
    cutoff_epoch = calendar.timegm(cutoff.timetuple())
    inflated_df = transactions_df.withColumn(
        "fee", expr(f"IF(timestamp >= {cutoff_epoch}, 50 * fee, fee)")
    )
    altered_ledger = Ledger.of(
        blocks=ledger.blocks,
        transactions=inflated_df.drop("height", "timestamp").withColumnRenamed(
            "transaction_id", "id"
        ),
        inputs=ledger.inputs,
        outputs=ledger.outputs,
    )

    def predict_first_test_height(source_ledger, model_dir):
        predictions_df = fees.backtest(source_ledger, cutoff, str(tmp_path / model_dir))
        at_height_df = predictions_df.join(
            transactions_df.where(f"height = {first_test_height}"), "txid", "left_semi"
        )
        return dict(collect_sorted_rows(at_height_df, "txid", "predicted_fee"))

    expected = predict_first_test_height(ledger, "plain")
    assert expected and all(0 < fee < np.inf for fee in expected.values())
    assert predict_first_test_height(altered_ledger, "altered") == pytest.approx(
        expected, rel=1e-6
    )


def test_misdated_block_does_not_exclude_other_training_rows(
    spark, messy_dir, tmp_path, monkeypatch
):
    ledger = read_ledger(spark, messy_dir)
    cutoff = date(2024, 4, 5)
    pre_cutoff_sql = f"{FEE_PAYING_CTE} SELECT height, txid FROM paying WHERE day < '{cutoff}' ORDER BY ALL"
    rows = connect_duckdb(messy_dir).sql(pre_cutoff_sql).fetchall()
    min_height = rows[0][0]
    blocks_df = ledger.blocks.withColumn(
        "timestamp", expr(f"timestamp * IF(height = {min_height}, 2, 1)")
    )
    misdated_ledger = Ledger(
        lambda name: blocks_df if name == "blocks" else ledger.table(name)
    )
    training_txids, original_train = [], fees.train

    def spy_train(examples_df, model_dir):
        training_txids.extend(collect_sorted_rows(examples_df, "txid"))
        original_train(examples_df, model_dir)

    monkeypatch.setattr(fees, "train", spy_train)
    fees.backtest(misdated_ledger, cutoff, str(tmp_path / "model"))
    assert (
        training_txids
        == sorted((txid,) for height, txid in rows if height > min_height)
        != []
    )


def test_owner_classifier_beats_majority_class_baseline(spark, large_dir):
    rows = queries.classify_address_owners(spark, large_dir).collect()
    class_counts = Counter(row.known_kind for row in rows if row.role == "train")
    held_out = [row for row in rows if row.role == "test"]
    assert {row.predicted_kind for row in rows} <= class_counts.keys()
    accuracy = np.mean([row.predicted_kind == row.known_kind for row in held_out])
    baseline_accuracy = np.mean(
        [max(class_counts, key=class_counts.get) == row.known_kind for row in held_out]
    )
    assert accuracy > baseline_accuracy + 0.35


def test_post_cutoff_labels_do_not_leak_into_classifier(spark, messy_dir, tmp_path):
    cutoff = queries.LABEL_CUTOFF
    labels_df = read_feed(spark, messy_dir, "address_labels").withColumn(
        "owner_kind", expr(f"IF(labelled_at < '{cutoff}', 'early', 'late')")
    )
    classified_df = owners.classify_addresses(
        read_ledger(spark, messy_dir), labels_df, cutoff, str(tmp_path / "m")
    )
    reference_sql = f"""
        SELECT address, coalesce(CASE kind WHEN 'early' THEN 'train' WHEN 'late' THEN 'test' END,
                                 'unlabelled') AS role,
            kind AS known_kind, 'early' AS predicted_kind
        FROM (SELECT DISTINCT address FROM chain_outputs WHERE address IS NOT NULL)
        LEFT JOIN (SELECT address, IF(max(labelled_at) < '{cutoff}', 'early', 'late') AS kind
                   FROM address_labels GROUP BY address) USING (address)"""
    assert_matches_sql(classified_df, reference_sql, messy_dir)


@pytest.mark.parametrize("data", ["sample_dir", "messy_dir"])
def test_segments_are_compact_and_assign_addresses_to_nearest_centroid(
    spark, store, request, data
):
    segments_pdf = segments.segment(
        read_ledger(spark, request.getfixturevalue(data)), store
    ).toPandas()
    features = np.c_[
        np.log1p(segments_pdf.output_count),
        np.log1p(segments_pdf.received),
        segments_pdf.unspent_share,
    ]
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segment_ids, assignments = np.unique(segments_pdf.segment, return_inverse=True)
    centroids = np.array(
        [
            features[assignments == index].mean(axis=0)
            for index in range(len(segment_ids))
        ]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert set(segment_ids) <= set(range(8))
    assert (squared_distances.argmin(axis=1) == assignments).mean() > 0.98
    assert (
        squared_distances[np.arange(len(assignments)), assignments].sum()
        < 0.25 * (features**2).sum()
    )
    stored_centroids = collect_sorted_rows(
        store.latest().table(segments.SEGMENT_MEANS_TABLE)
    )
    assert np.allclose([row[2:] for row in stored_centroids], centroids)


def test_injected_outliers_get_highest_anomaly_scores(spark):
    normal_df = spark.range(3000).selectExpr(
        "CAST(id AS STRING) AS txid",
        "false AS is_coinbase",
        "1 + id % 2 AS input_count",
        "2L AS output_count",
        "1000000 + 997 * id AS total_output",
        "10D + id % 17 AS fee_rate",
    )
    outliers_df = spark.sql(
        """VALUES ('shape', false, 400, 1, 2000000, 15), ('value', false, 1, 2, 90000000000, 15),
                  ('fee_rate', false, 1, 2, 2000000, 9000)"""
    )
    transactions_df = normal_df.union(outliers_df)
    for training_df in (transactions_df, normal_df):
        scored_df = anomalies.score(
            transactions_df, anomalies.fit_histogram_model(training_df)
        )
        top_rows = collect_sorted_rows(
            scored_df.orderBy(expr("-score")).limit(3), "txid", "oddest_trait"
        )
        assert top_rows == [
            (feature, feature) for feature in ("fee_rate", "shape", "value")
        ]


def test_every_transaction_is_scored(spark, messy_dir):
    scores_df = queries.unusual_transactions(spark, messy_dir)
    is_scored_df = scores_df.selectExpr("txid", "score >= 0 AS scored")
    assert_matches_sql(
        is_scored_df, "SELECT txid, true AS scored FROM chain_transactions", messy_dir
    )


@pytest.mark.parametrize("name", discover_queries(queries))
def test_empty_ledger_returns_no_rows(spark, empty_dir, name):
    assert getattr(queries, name)(spark, empty_dir).collect() == []
