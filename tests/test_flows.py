"""Tests for address-to-address flows: shuffle count, and identical results with tiling."""

import pytest

from chainframe.plans.analytics.addresses import compute_flows
from chainframe.plans.analytics.sql import ADDRESS_FLOWS
from chainframe.sources.tables import read_ledger
from tests.comparison import assert_matches_sql, get_physical_plan


def test_senders_and_receivers_are_joined_with_one_shuffle_each(
    spark, settings, messy_dir
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_physical_plan(compute_flows(read_ledger(spark, messy_dir)))
    # Four shuffles resolve the input sources, then one each for senders, stored transactions, receivers and pairs.
    assert plan.count("Exchange hashpartitioning") == 8


@pytest.mark.parametrize("tile", [1, 2])
def test_flows_match_sql_when_transactions_are_tiled(spark, messy_dir, tile):
    assert_matches_sql(
        compute_flows(read_ledger(spark, messy_dir), tile), ADDRESS_FLOWS, messy_dir
    )
