"""Predict the fee that a transaction will pay.

A fee is modelled as the transaction's weight times the prevailing fee rate, times a factor that
depends on the transaction's features. The prevailing rate (``going_rate``, in log space) is
computed from lower heights only, and a linear regression predicts the logarithm of the factor.
"""

import calendar
import logging
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from chainframe.ledger import Ledger
from chainframe.operators.ordered import by_value, running_sums, add_trailing_aggregates
from chainframe.scratch import materialize

log = logging.getLogger(__name__)

_PAYS = "fee > 0 AND weight > 0"

_SHAPES = [
    f"least(input_count, 4) = {inputs} AND least(output_count, 3) = {outputs}"
    for inputs in (1, 2, 3, 4)
    for outputs in (1, 2, 3)
]
_FEATURES = [
    "last_rate - going_rate",
    "slow_rate - going_rate",
    "ln(weight)",
    "least(greatest(size / weight, 0), 1)",
    "version >= 2",
    "ln(1 + input_count)",
    "ln(1 + output_count)",
    *_SHAPES,
]


def build_fee_examples(ledger: Ledger, totals_df: DataFrame) -> DataFrame:
    """Join fee-paying ``transaction_totals`` to blocks and add ``features`` known before mining."""
    blocks_df = ledger.blocks.selectExpr("id AS block_id", "height", "timestamp")
    features_sql = ", ".join(f"CAST({feature} AS DOUBLE)" for feature in _FEATURES)
    return totals_df.join(
        blocks_df.join(_compute_trailing_fee_rates(ledger), "height"), "block_id"
    ).selectExpr(
        "txid",
        "fee",
        "weight",
        "timestamp",
        "going_rate",
        f"array({features_sql}) AS features",
    )


def _compute_trailing_fee_rates(ledger: Ledger) -> DataFrame:
    """Compute the mean log fee rate over the 1, 3 and 12 heights preceding each height.

    An empty window falls back to the next larger one, and finally to all preceding heights.
    """
    height_totals_df = materialize(
        ledger.transactions_with_blocks()
        .filter(_PAYS)
        .groupBy("height")
        .agg(expr("sum(ln(fee / weight)) AS rates"), expr("count(*) AS payers"))
    )
    cumulative_df = running_sums(
        by_value(height_totals_df, "height"), ["rates", "payers"], "height"
    )
    window_aggs = {
        f"rate_{lookback}": ("sum(rates)", lookback) for lookback in (1, 3, 12)
    }
    window_aggs |= {
        f"payers_{lookback}": ("sum(payers)", lookback) for lookback in (1, 3, 12)
    }
    return add_trailing_aggregates(cumulative_df, "height", window_aggs).selectExpr(
        "height",
        "coalesce(rate_12 / payers_12, try_divide(rates_before, payers_before), 0) AS slow_rate",
        "coalesce(rate_3 / payers_3, slow_rate) AS going_rate",
        "coalesce(rate_1 / payers_1, going_rate) AS last_rate",
    )


def train(examples: DataFrame, model_folder: str) -> None:
    """Fit the model on ``examples``, which must not be empty, and save it."""
    labelled_df = examples.selectExpr(
        "features", "ln(fee / weight) - going_rate AS label"
    )
    regression = LinearRegression(solver="normal", regParam=0.001)
    regression.fit(_vectorize_features(labelled_df)).save(model_folder)


def predict_fees(examples: DataFrame, model_folder: str) -> DataFrame:
    """Apply a saved model and return ``txid``, actual ``fee`` and ``predicted_fee`` per example."""
    predictions_df = LinearRegressionModel.load(model_folder).transform(
        _vectorize_features(examples)
    )
    return predictions_df.selectExpr(
        "txid", "fee", "weight * exp(going_rate + prediction) AS predicted_fee"
    )


def backtest(ledger: Ledger, cutoff: date, model_folder: str) -> DataFrame:
    """Train on blocks dated before ``cutoff`` (UTC) and predict fees for the remaining blocks.

    Block timestamps are not monotonic, so a training block can be higher than a test block. To
    prevent data leakage, trailing fee rates for training are computed from training blocks only.
    """
    cutoff_ts = calendar.timegm(cutoff.timetuple())
    train_blocks_df = ledger.blocks.filter(f"timestamp < {cutoff_ts}")
    train_ledger = Ledger(
        lambda name: train_blocks_df if name == "blocks" else ledger.table(name)
    )
    totals_df = materialize(ledger.transaction_totals().filter(_PAYS))
    train_df = materialize(build_fee_examples(train_ledger, totals_df))
    test_df = build_fee_examples(ledger, totals_df).filter(f"timestamp >= {cutoff_ts}")
    if train_df.isEmpty():
        log.warning(
            "no fee was paid before %s, so the going rate stands in for a model", cutoff
        )
        return test_df.selectExpr(
            "txid", "fee", "weight * exp(going_rate) AS predicted_fee"
        )
    train(train_df, model_folder)
    return predict_fees(test_df, model_folder)


def _vectorize_features(examples: DataFrame) -> DataFrame:
    return examples.withColumn("features", array_to_vector(expr("features")))
