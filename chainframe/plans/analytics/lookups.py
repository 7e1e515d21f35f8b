"""Point lookups by key, and batch lookups from a table of requests.

A request has a ``key_kind`` (``block_hash``, ``height``, ``txid`` or ``address``) and a raw
``lookup_key``. Keys are matched exactly; a null or malformed key matches nothing.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from chainframe.functions.times import format_epoch_seconds
from chainframe.ledger import Ledger
from chainframe.operators.joins import SemiJoinFilter, lookup_join
from chainframe.sources.key_index import KEY_KINDS, SEARCH_KEYS, UNIQUE_KEYS
from chainframe.sources.store import Snapshot

_KEY_AS_HEIGHT = (
    r"IF(lookup_key RLIKE r'^[0-9]{1,18}\z', try_cast(lookup_key AS BIGINT), NULL)"
)


def find_by_key(ledger: Ledger, kind: str, key: str | int) -> DataFrame:
    """Return the stored rows matching one key: blocks, a transaction, or an address's outputs.

    Uses the index if the store is searchable. Otherwise the filter is pushed down to the scan.
    """
    table, column, _ = KEY_KINDS[kind]
    request = (
        ledger.table(table).sparkSession.range(1, numPartitions=1).toDF("request_id")
    )
    request = request.withColumns({"key_kind": lit(kind), "lookup_key": lit(str(key))})
    return ledger.having(table, column, _get_request_keys(request, kind))


def find_by_requests(requests: DataFrame, ledger: Ledger, kind: str) -> DataFrame:
    """Return the stored rows matching requests of the given kind, once per ``request_id``."""
    table, column, _ = KEY_KINDS[kind]
    request_keys = _get_request_keys(requests, kind)
    return request_keys.join(ledger.having(table, column, request_keys), column)


def count_matches(requests: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Return each request's number of ``matches`` and height range, reading only the indexes."""
    if SEARCH_KEYS.name not in snapshot:
        raise LookupError(f"{snapshot.store.location} has not been made searchable")
    normalized_key = (
        f"IF(key_kind = 'height', CAST({_KEY_AS_HEIGHT} AS STRING), lookup_key)"
    )
    is_known_kind = f"key_kind IN {tuple(KEY_KINDS)}"
    # A request without a valid key gets a unique placeholder key that matches nothing.
    join_key = f"coalesce(IF({is_known_kind}, concat(key_kind, ':', {normalized_key}), NULL), string(request_id))"
    request_keys = requests.selectExpr("request_id", f"{join_key} AS key")
    index_entries = UNIQUE_KEYS.matching(snapshot, request_keys).union(
        SEARCH_KEYS.matching(snapshot, request_keys)
    )
    match_stats = index_entries.groupBy("key").agg(
        expr("count(*) AS matches"),
        expr("min(height) AS first_height"),
        expr("max(height) AS last_height"),
    )
    return (
        lookup_join(request_keys, match_stats, ["key"])
        .drop("key")
        .fillna({"matches": 0})
    )


def blocks(requests: DataFrame, ledger: Ledger) -> DataFrame:
    """Return one row per request and matching block, including competing blocks at a height."""
    by_hash, by_height = (
        find_by_requests(requests, ledger, kind) for kind in ("block_hash", "height")
    )
    return by_hash.unionByName(by_height).selectExpr(
        "request_id",
        "hash",
        "height",
        f"{format_epoch_seconds('timestamp')} AS block_time",
    )


def transactions(requests: DataFrame, ledger: Ledger) -> DataFrame:
    """Return one row per txid request, with the height, fee, spent outpoints and output values.

    The arrays are collected only for requested transactions, once per distinct transaction.
    """
    request_keys = _get_request_keys(requests, "txid")
    filtered_ledger = ledger.of_transactions(
        ledger.having("transactions", "txid", request_keys)
    )
    spend_struct = "struct(id, concat(previous_txid, ':', previous_vout) AS outpoint)"
    spends = filtered_ledger.inputs.groupBy("transaction_id").agg(
        expr(f"sort_array(collect_list({spend_struct})).outpoint AS spends")
    )
    output_values = filtered_ledger.outputs.groupBy("transaction_id").agg(
        expr("sort_array(collect_list(struct(vout, id, value))).value AS output_values")
    )
    details = (
        filtered_ledger.transactions_with_blocks("left")
        .join(spends, "transaction_id", "left")
        .join(output_values, "transaction_id", "left")
        .selectExpr(
            "txid",
            "height",
            "fee",
            "coalesce(spends, array()) AS spends",
            "coalesce(output_values, array()) AS output_values",
        )
    )
    return request_keys.join(details, "txid", "left").selectExpr(
        "request_id",
        "spends IS NOT NULL AS found",
        "height",
        "fee",
        "spends",
        "output_values",
    )


def address_outputs(requests: DataFrame, ledger: Ledger) -> DataFrame:
    """Return one row per output to a requested address; txid and height are null if not stored."""
    outputs = ledger.having(
        "outputs", "address", _get_request_keys(requests, "address")
    )
    tx_filter = SemiJoinFilter(
        outputs.drop("script_pubkey", "created_at"), "transaction_id"
    )
    tx_details = ledger.transactions_with_blocks("left").selectExpr(
        "transaction_id", "txid", "height"
    )
    return tx_filter.rows.join(
        tx_filter.matching(tx_details), "transaction_id", "left"
    ).selectExpr("id AS output_id", "address", "txid", "vout", "value", "height")


def _get_request_keys(requests: DataFrame, kind: str) -> DataFrame:
    key_expr = f"{_KEY_AS_HEIGHT if kind == 'height' else 'lookup_key'} AS {KEY_KINDS[kind].column}"
    return requests.filter(f"key_kind = '{kind}'").selectExpr("request_id", key_expr)
