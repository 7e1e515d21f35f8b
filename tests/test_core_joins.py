"""Tests for scan and shuffle counts on the largest table, and for skewed join keys."""

import re

from pyspark.sql.functions import expr

from chainframe import Ledger
from chainframe.functions.hashes import pack_id, unpack_id
from chainframe.operators.joins import lookup_join_nullable
from chainframe.plans.analytics.reports import high_volume_blocks
from chainframe.plans.analytics.transactions import classify_inputs
from chainframe.sources.tables import read_ledger
from tests.comparison import get_physical_plan, collect_sorted_rows

FORCE_SHUFFLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def get_max_partition_size(df):
    return max(
        size
        for _, size in collect_sorted_rows(
            df.groupBy(expr("spark_partition_id()")).count()
        )
    )


def test_resolving_inputs_shuffles_outputs_once(spark, settings, messy_dir):
    settings(FORCE_SHUFFLE_CONF)
    plan = get_physical_plan(classify_inputs(read_ledger(spark, messy_dir)))
    # Two shuffles join inputs to transactions on txid, and two join inputs to outputs on outpoint.
    assert len(re.findall("Exchange hashpartitioning", plan)) == 4


def test_pack_id_halves_hash_size_and_round_trips(spark):
    # Synthetic IDs. The first is the hex encoding of the second.
    texts = [
        "6a" * 32,
        "j" * 32,
        "6A" * 32,
        "6a" * 32 + "\n",
        "j" * 31,
        "\0" + "j" * 31,
        "é",
        "",
    ]
    ids = spark.createDataFrame([(text,) for text in [*texts, None]], "text string")
    packed = ids.selectExpr("text", f"{pack_id('text')} AS packed")
    assert collect_sorted_rows(
        packed, "text", unpack_id("packed")
    ) == collect_sorted_rows(ids, "text", "text")
    assert collect_sorted_rows(packed.filter("length(packed) = 32"), "text") == [
        (texts[0],)
    ]


def test_hot_outpoint_does_not_skew_partitions(spark, settings):
    settings(FORCE_SHUFFLE_CONF)
    # A literal vout would be constant-folded out of the join key.
    ids = spark.range(90_000, numPartitions=16).selectExpr("id", "id div 90000 AS vout")
    ledger = Ledger.of(
        transactions=ids.filter("id % 10 <> 1").selectExpr("id", "string(id) AS txid"),
        inputs=ids.selectExpr(
            "id",
            "id AS transaction_id",
            "string(IF(id % 3 = 0, 0, id)) AS previous_txid",
            "vout AS previous_vout",
        ),
        outputs=ids.selectExpr(
            "id", "id transaction_id", "vout", "id + 1 value", "'A' address"
        ),
    )
    referenced_ids = [0 if n % 3 == 0 else n for n in range(90_000)]
    matched_values = [n + 1 for n in referenced_ids if n % 10 != 1]
    for how, expected_count in [
        ("inner", len(matched_values)),
        ("left", len(referenced_ids)),
    ]:
        sources = ledger.sources(how)
        assert collect_sorted_rows(sources, "count(*)", "sum(value)") == [
            (expected_count, sum(matched_values))
        ]
        assert get_max_partition_size(sources) < 3_000


def test_null_keys_do_not_match_or_skew_partitions(spark, settings):
    settings(FORCE_SHUFFLE_CONF)
    df = spark.range(3_200).selectExpr("id", "IF(id = 0, '7', NULL) AS key")
    lookup_df = spark.range(9).selectExpr("string(id) AS key", "id AS note")
    joined = lookup_join_nullable(df, lookup_df, "key", spread_by="id")
    assert collect_sorted_rows(joined.dropna(subset="note")) == [(0, "7", 7)]
    assert joined.count() == 3_200 and get_max_partition_size(joined) < 200


def test_volume_report_scans_outputs_once(spark, messy_dir):
    for limit in (3, None):
        plan = get_physical_plan(
            high_volume_blocks(read_ledger(spark, messy_dir), limit=limit)
        )
        assert (
            len(re.findall(r"FileScan parquet \[transaction_id#\d+L,value", plan)) == 1
        )
