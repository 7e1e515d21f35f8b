"""Train and apply the models on a data directory. Fitted models are saved to scratch paths."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from chainframe.plans.models import anomalies, fees, owners, segments
from chainframe.scratch import materialize, new_scratch_path
from chainframe.sources.store import Store
from chainframe.sources.tables import read_feed, read_ledger

# Train/test split dates: records on or after the cutoff are held out of training.
FEE_CUTOFF = date(2024, 4, 20)
LABEL_CUTOFF = date(2024, 5, 1)


def predict_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted fees for held-out blocks, after training on earlier blocks."""
    return fees.backtest(
        read_ledger(spark, data_dir), FEE_CUTOFF, new_scratch_path(spark, "model")
    )


def classify_address_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted owner kind of each address, along with its known label, if any."""
    ledger = read_ledger(spark, data_dir)
    labels_df = read_feed(spark, data_dir, "address_labels")
    return owners.classify_addresses(
        ledger, labels_df, LABEL_CUTOFF, new_scratch_path(spark, "model")
    )


def segment_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster addresses into eight segments of similar behaviour."""
    return segments.segment(read_ledger(spark, data_dir), Store.scratch(spark))


def unusual_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction with its anomaly score and top contributing feature."""
    transactions_df = materialize(
        anomalies.build_transaction_features(read_ledger(spark, data_dir))
    )
    snapshot = Store.scratch(spark).write(
        "surprises", anomalies.fit_histogram_model(transactions_df)
    )
    return anomalies.score(transactions_df, snapshot.table("surprises"))
