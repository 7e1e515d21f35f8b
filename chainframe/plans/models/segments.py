"""Cluster addresses into segments by reuse, amount received and holding behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr

from chainframe.ledger import Ledger
from chainframe.plans.analytics.addresses import compute_balances
from chainframe.scratch import materialize_with_count
from chainframe.sources.store import Store

SEGMENT_MEANS_TABLE = "segment_means"

_FEATURE_EXPRS = {
    "reuse": "log1p(output_count)",
    "size": "log1p(greatest(received, 0))",
    "holding": "unspent_share",
}


def segment(
    ledger: Ledger, store: Store, num_segments: int = 8, seed: int = 0
) -> DataFrame:
    """Assign each address a ``segment`` using k-means, and write each segment's size and centroid.

    Features are first standardized to zero mean and unit variance so they carry equal weight.
    """
    addresses_df, address_count = materialize_with_count(
        compute_balances(ledger).selectExpr(
            "address",
            "output_count",
            "received",
            "unspent_count / output_count AS unspent_share",
        )
    )
    scaled_df = _standardize_features(addresses_df)
    if address_count:
        vectors_df = scaled_df.withColumn(
            "features", array_to_vector(array(*_FEATURE_EXPRS))
        )
        kmeans = KMeans(k=num_segments, seed=seed, maxIter=30, tol=0.005)
        clustered_df = kmeans.fit(vectors_df).transform(vectors_df)
    else:
        clustered_df = scaled_df.selectExpr("*", "0 AS prediction")
    clustered_df = clustered_df.selectExpr("*", "CAST(prediction AS BIGINT) AS segment")
    centroids_df = clustered_df.groupBy("segment").agg(
        expr("count(*) AS addresses"),
        *(expr(f"avg({name}) AS {name}") for name in _FEATURE_EXPRS),
    )
    store.write(SEGMENT_MEANS_TABLE, centroids_df)
    return clustered_df.selectExpr(*addresses_df.columns, "segment")


def _standardize_features(addresses_df: DataFrame) -> DataFrame:
    feature_stats = addresses_df.selectExpr(
        *(
            f"struct(avg({c}), stddev_pop({c}), min({c}) < max({c}))"
            for c in _FEATURE_EXPRS.values()
        )
    ).first()
    scaled_exprs = (
        (
            f"({feature_expr} - {mean}D) / {stddev}D AS {name}"
            if has_variance
            else f"0D AS {name}"
        )
        for (name, feature_expr), (mean, stddev, has_variance) in zip(
            _FEATURE_EXPRS.items(), feature_stats
        )
    )
    return addresses_df.selectExpr("*", *scaled_exprs)
