"""Deduplicate by key, within a table or against a large history table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from chainframe.operators.joins import lookup_join, semi_join


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return the first row for each key under the SQL ordering ``order_by``.

    Spark applies this limit in every map task before the shuffle (``WindowGroupLimit``), so only
    one row per task is shuffled for a hot key.
    """
    row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by}) AS _place"
    return df.selectExpr("*", row_number_expr).filter("_place = 1").drop("_place")


def unseen(batch: DataFrame, history: DataFrame, key: str) -> DataFrame:
    """Return the rows of the materialized ``batch`` whose key does not appear in ``history``.

    A plain anti join would shuffle the whole history for every batch. Semi-joining the history to
    the batch first lets Spark broadcast the batch's keys if they fit, and only scan the history.
    """
    return lookup_join(
        batch, semi_join(history.select(key), batch, key), [key], "left_anti"
    )
