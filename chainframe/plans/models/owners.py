"""Classify addresses by owner kind, using a model trained on labelled addresses."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from chainframe.ledger import Ledger
from chainframe.operators.joins import lookup_join
from chainframe.plans.analytics.addresses import get_latest_labels
from chainframe.scratch import materialize_with_count

_LOG_VALUE = "log1p(greatest(value, 0))"

# Model features per address: aggregates over its outputs and their transactions.
_ACTIVITY_FEATURES = {
    "payments": "count(*)",
    "typical_value": f"avg({_LOG_VALUE})",
    "value_spread": f"stddev_pop({_LOG_VALUE})",
    "smallest_value": f"min({_LOG_VALUE})",
    "largest_value": f"max({_LOG_VALUE})",
    "even_amount_share": "avg(int(value % 1000 = 0))",
    "spent_share": "avg(int(is_spent))",
    "minted_share": "avg(int(is_coinbase))",
    "first_output_share": "avg(int(vout = 0))",
    "payer_inputs": "avg(log1p(input_count))",
    "payer_outputs": "avg(log1p(output_count))",
    "payer_value": "avg(log1p(greatest(total_output, 0)))",
    "largest_output_share": "avg(int(value = largest_output))",
}


def build_address_features(ledger: Ledger) -> DataFrame:
    """Build one row of numeric features per address, using only ledger data."""
    tx_totals_df = ledger.output_totals().join(
        ledger.input_totals(), "transaction_id", "left"
    )
    outputs_df = ledger.outputs_with_spent().filter("address IS NOT NULL")
    return (
        lookup_join(outputs_df, tx_totals_df, ["transaction_id"])
        .groupBy("address")
        .agg(
            *(
                expr(f"coalesce({agg_expr}, 0) AS {name}")
                for name, agg_expr in _ACTIVITY_FEATURES.items()
            )
        )
    )


def train(train_df: DataFrame, model_folder: str, seed: int = 0) -> None:
    """Fit and save a random forest on ``build_address_features`` rows with an ``owner_kind``."""
    # ``keep`` reserves an extra class, so the forest can be fitted even on single-class data.
    indexer = StringIndexer(
        inputCol="owner_kind", outputCol="label", handleInvalid="keep"
    )
    indexer_model = indexer.fit(train_df)
    stages = [
        VectorAssembler(inputCols=list(_ACTIVITY_FEATURES), outputCol="features"),
        RandomForestClassifier(
            numTrees=20, maxDepth=7, minInstancesPerNode=2, seed=seed
        ),
        IndexToString(
            inputCol="prediction",
            outputCol="predicted_kind",
            labels=indexer_model.labels,
        ),
    ]
    Pipeline(stages=stages).fit(indexer_model.transform(train_df)).save(model_folder)


def predict_owner_kinds(features_df: DataFrame, model_folder: str) -> DataFrame:
    """Add ``predicted_kind`` to ``build_address_features`` rows using a saved model."""
    predictions_df = PipelineModel.load(model_folder).transform(features_df)
    return predictions_df.selectExpr(*features_df.columns, "predicted_kind")


def classify_addresses(
    ledger: Ledger, labels_df: DataFrame, cutoff: date, model_folder: str
) -> DataFrame:
    """Train on the addresses last labelled before ``cutoff``, then predict for every address.

    ``role`` is ``train``, ``test`` for those labelled later, or ``unlabelled``. If the training
    set is empty, ``predicted_kind`` is null.
    """
    splits_df = get_latest_labels(labels_df).selectExpr(
        "address",
        "owner_kind",
        f"IF(labelled_at < TIMESTAMP_NTZ '{cutoff}', 'train', 'test') AS role",
    )
    labelled_df = build_address_features(ledger).join(splits_df, "address", "left")
    addresses_df, train_count = materialize_with_count(labelled_df, "role = 'train'")
    if train_count:
        train(addresses_df.filter("role = 'train'"), model_folder)
        predictions_df = predict_owner_kinds(addresses_df, model_folder)
    else:
        predictions_df = addresses_df.selectExpr(
            "*", "CAST(NULL AS STRING) AS predicted_kind"
        )
    return predictions_df.selectExpr(
        "address",
        "coalesce(role, 'unlabelled') AS role",
        "owner_kind AS known_kind",
        "predicted_kind",
    )
