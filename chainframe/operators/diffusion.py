"""Propagate values along weighted edges for a fixed number of iterations."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from chainframe.operators.joins import lookup_join
from chainframe.scratch import materialize

ITERATIONS_PER_PLAN = 5


def diffuse(
    edges: DataFrame, values: DataFrame, inflow: DataFrame, iterations: int
) -> DataFrame:
    """Iteratively set each node's value to its inflow plus the weighted values of its sources.

    ``edges`` (``source``, ``target``, ``weight``) and ``inflow`` (``node``, ``value``) are read
    in every iteration and should be materialized. Missing values count as 0. No action is needed
    between iterations, so several share one query plan and one shuffle of the edges.
    """
    for iteration in range(1, iterations + 1):
        source_values = values.withColumnRenamed("node", "source")
        values = (
            lookup_join(edges, source_values, ["source"], "inner")
            .selectExpr("target AS node", "weight * value AS value")
            .union(inflow)
            .groupBy("node")
            .agg(expr("sum(value) AS value"))
        )
        if iteration % ITERATIONS_PER_PLAN == 0 and iteration < iterations:
            values = materialize(values)
    return values
