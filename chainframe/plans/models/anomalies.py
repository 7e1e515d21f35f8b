"""Detect anomalous transactions by shape (input and output counts), value and fee rate.

The model is a set of histograms: one over shapes, plus a value and a fee rate histogram per shape,
since what is normal for a batch payment is anomalous for a simple one. A transaction's score is
its surprisal in bits, summed over the three features. This approach is single-pass, unsupervised
and non-parametric, and it identifies the feature that contributes most to each score.
"""

from pyspark.sql import DataFrame

from chainframe.ledger import Ledger

# Log2 bins keep the model size bounded for 64-bit values, regardless of ledger size.
_SHAPE_EXPR = """concat_ws(' ', IF(is_coinbase, 'coinbase', NULL),
                      ceil(log2(1 + input_count)), ceil(log2(1 + output_count)))"""
_BIN_EXPRS = {
    "shape": "0L",
    "value": "ceil(signum(total_output) * log2(1 + abs(double(total_output))))",
    "fee_rate": "coalesce(ceil(signum(fee_rate) * log2(1 + abs(fee_rate))), -100)",
}


def build_transaction_features(ledger: Ledger) -> DataFrame:
    """Return each transaction's value, fee rate (satoshis per vbyte) and input/output counts."""
    return ledger.transaction_totals().selectExpr(
        "txid",
        "is_coinbase",
        "input_count",
        "output_count",
        "total_output",
        "try_divide(4D * fee, weight) AS fee_rate",
    )


def fit_histogram_model(transactions_df: DataFrame) -> DataFrame:
    """Compute ``surprise`` per ``trait``, ``shape`` and ``bin``, relative to the modal bin."""
    stack_args = ", ".join(
        f"'{feature}', {bin_expr}" for feature, bin_expr in _BIN_EXPRS.items()
    )
    unpivot_expr = f"stack({len(_BIN_EXPRS)}, {stack_args}) AS (trait, bin)"
    binned_df = transactions_df.selectExpr(f"{_SHAPE_EXPR} AS shape", unpivot_expr)
    counts_df = binned_df.groupBy("trait", "shape", "bin").count()
    max_count_expr = (
        "max(count) OVER (PARTITION BY trait, IF(trait = 'shape', NULL, shape))"
    )
    return counts_df.selectExpr(
        "trait", "shape", "bin", f"log2({max_count_expr} / count) AS surprise"
    )


def score(
    transactions_df: DataFrame, model_df: DataFrame, unseen_surprise: float = 40
) -> DataFrame:
    """Add each transaction's anomaly ``score`` and top contributing feature, ``oddest_trait``.

    The most typical transactions score 0. A bin not seen in training scores ``unseen_surprise``.
    """
    scored_df = transactions_df.selectExpr("*", f"{_SHAPE_EXPR} AS shape")
    for feature, bin_expr in _BIN_EXPRS.items():
        histogram_df = model_df.filter(f"trait = '{feature}'").selectExpr(
            "shape", "bin", f"surprise AS {feature}_surprise"
        )
        binned_df = scored_df.selectExpr("*", f"{bin_expr} AS bin")
        scored_df = binned_df.join(histogram_df, ["shape", "bin"], "left").drop("bin")
    # An unseen shape has no value or fee rate histogram, so those features contribute 0.
    score_exprs = {
        f: f"nvl2(shape_surprise, coalesce({f}_surprise, {unseen_surprise}), 0)"
        for f in _BIN_EXPRS
    }
    score_exprs["shape"] = f"coalesce(shape_surprise, {unseen_surprise})"
    score_structs = ", ".join(
        f"struct({score_exprs[feature]} AS bits, '{feature}' AS trait)"
        for feature in score_exprs
    )
    return scored_df.selectExpr(
        *transactions_df.columns,
        f"{' + '.join(score_exprs.values())} AS score",
        f"IF(score > 0, greatest({score_structs}).trait, NULL) AS oddest_trait",
    )
