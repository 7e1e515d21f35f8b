"""DuckDB common table expressions and SQL helpers shared by the ``sql.py`` modules.

Those modules are reference implementations. They use the most direct SQL and ignore scalability,
so that they stay independent of the Spark jobs they validate.
"""

LEDGER_CTES = """
placed AS (
    SELECT t.*, b.height, b.timestamp, make_timestamp(b.timestamp * 1000000)::DATE AS day
    FROM chain_transactions t JOIN chain_blocks b ON b.id = t.block_id),
placed_outputs AS (
    SELECT o.*, p.block_id, p.height, p.timestamp, p.day
    FROM chain_outputs o JOIN placed p ON p.id = o.transaction_id),
named AS (
    SELECT i.id AS input_id, i.transaction_id, o.id AS output_id,
           o.transaction_id AS source_transaction_id, o.value, o.address
    FROM chain_inputs i
    JOIN chain_transactions t ON t.txid = i.previous_txid AND i.previous_txid <> ''
    JOIN chain_outputs o ON o.transaction_id = t.id AND o.vout = i.previous_vout),
sources AS (
    FROM named QUALIFY output_id = min(output_id) OVER (PARTITION BY input_id)),
totals AS (
    SELECT t.*,
        (SELECT count(*) FROM chain_inputs WHERE transaction_id = t.id) AS input_count,
        (SELECT count(*) FROM chain_outputs WHERE transaction_id = t.id) AS output_count,
        (SELECT coalesce(sum(value), 0) FROM chain_outputs WHERE transaction_id = t.id) AS total,
        t.id IN (SELECT transaction_id FROM chain_inputs WHERE previous_txid = '') AS is_coinbase
    FROM chain_transactions t)
"""

_STRING_TYPES = "['VARCHAR', 'NULL']"
_INTEGER_TYPES = "['BIGINT', 'UBIGINT', 'NULL']"
_NUMERIC_TYPES = "['BIGINT', 'UBIGINT', 'DOUBLE', 'NULL']"

# Maps allowed JSON types to the block document paths they apply to.
_DOCUMENT_TYPES = {
    _STRING_TYPES: """hash merkleroot bits previousblockhash nextblockhash tx[*].txid tx[*].vin[*].txid
              tx[*].vout[*].scriptPubKey.address""",
    _INTEGER_TYPES: """height version time size weight nonce tx[*].version tx[*].size tx[*].weight
               tx[*].vin[*].vout tx[*].vin[*].sequence tx[*].vout[*].n""",
    _NUMERIC_TYPES: "difficulty tx[*].fee tx[*].vout[*].value",
    "['ARRAY', 'NULL']": "tx tx[*].vin tx[*].vout tx[*].vout[*].scriptPubKey.addresses",
    "['OBJECT', 'NULL']": "tx[*].vin[*].scriptSig tx[*].vout[*].scriptPubKey",
    "['OBJECT']": "tx[*] tx[*].vin[*] tx[*].vout[*]",
}


def _json_types_at(path: str) -> str:
    type_expr = f"json_type(doc, '$.{path}')"
    return type_expr if "*" in path else f"[{type_expr}]"


def _any_field_null(json_expr: str, fields: str) -> str:
    return " OR ".join(
        f"({json_expr} ->> '{field}') IS NULL" for field in fields.split()
    )


def _btc_to_satoshis(btc: str) -> str:
    return f"(try_cast({btc} AS DECIMAL(30, 8)) * 100000000)::BIGINT"


def format_utc_timestamp(epoch_seconds: str) -> str:
    """Return SQL that formats epoch seconds as ``YYYY-MM-DD HH:MM:SS``."""
    return f"strftime(make_timestamp(({epoch_seconds}) * 1000000), '%Y-%m-%d %H:%M:%S')"


_HAS_VALID_TYPES = " AND ".join(
    f"list_has_all({allowed_types}, {_json_types_at(path)})"
    for allowed_types, paths in _DOCUMENT_TYPES.items()
    for path in paths.split()
)

_HAS_WHOLE_SATOSHI_AMOUNTS = """NOT coalesce(list_bool_or([
    try_cast(x AS DECIMAL(16, 8)) IS NULL
        OR try_cast(x AS DECIMAL(16, 8)) <> try_cast(x AS DECIMAL(38, 28))
    FOR x IN (doc ->> '$.tx[*].fee') || (doc ->> '$.tx[*].vout[*].value')
    IF x IS NOT NULL]), false)"""

FETCH_CTES = f"""
checked AS MATERIALIZED (
    SELECT fetch_id, fetched_at, height, doc, doc ->> 'hash' AS hash, CASE
        WHEN contains(error, 'Block not available (pruned data)') THEN 'pruned'
        WHEN error IS NOT NULL THEN 'fetch_error'
        WHEN doc IS NULL OR json_type(doc) <> 'OBJECT' OR NOT ({_HAS_VALID_TYPES}) THEN 'malformed'
        WHEN NOT ({_HAS_WHOLE_SATOSHI_AMOUNTS}) THEN 'malformed'
        WHEN {_any_field_null('doc', 'hash height version time size weight')}
          OR {_any_field_null('doc', 'merkleroot nonce bits difficulty')} THEN 'block_field'
        WHEN list_bool_or([{_any_field_null('t', 'txid version size weight')}
                           FOR t IN json_extract(doc, '$.tx[*]')]) THEN 'transaction_field'
        WHEN list_bool_or([{_any_field_null('o', 'n value scriptPubKey')}
                           FOR o IN json_extract(doc, '$.tx[*].vout[*]')]) THEN 'output_field'
        WHEN (doc ->> 'height') <> height::VARCHAR THEN 'wrong_height'
        ELSE 'valid' END AS reason
    FROM (SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc
          FROM block_fetches)),
valid AS (FROM checked WHERE reason = 'valid'),
chosen AS (FROM valid QUALIFY fetch_id = min(fetch_id) OVER (PARTITION BY height)),
settled AS (
    FROM checked WHERE reason IN ('valid', 'pruned')
    QUALIFY fetch_id = min(fetch_id) OVER (PARTITION BY height)),
sent AS MATERIALIZED (
    SELECT *, tx ->> 'txid' AS txid, coalesce({_btc_to_satoshis("tx ->> 'fee'")}, 0) AS fee,
        json_extract(tx, '$.vin[*]') AS vin, json_extract(tx, '$.vout[*]') AS vout,
        coalesce(list_sum([{_btc_to_satoshis("o ->> 'value'")}
                           FOR o IN json_extract(tx, '$.vout[*]')]), 0)::BIGINT AS total
    FROM (SELECT fetch_id, height, hash, unnest(list) AS tx,
                 generate_subscripts(list, 1) - 1 AS position
          FROM (SELECT *, json_extract(doc, '$.tx[*]') AS list FROM valid))),
in_chosen AS (FROM sent WHERE fetch_id IN (SELECT fetch_id FROM chosen)),
kept AS (
    FROM in_chosen QUALIFY row_number() OVER (PARTITION BY txid ORDER BY height, position) = 1)
"""

NEW_BLOCK_CTES = """
new_blocks AS (FROM chosen WHERE height > ALL (SELECT height FROM chain_blocks)),
in_new_blocks AS (FROM sent WHERE fetch_id IN (SELECT fetch_id FROM new_blocks)),
new_transactions AS (
    FROM in_new_blocks WHERE txid NOT IN (SELECT txid FROM chain_transactions)
    QUALIFY row_number() OVER (PARTITION BY txid ORDER BY height, position) = 1)
"""


def inputs_subquery(transactions: str) -> str:
    """Return a subquery that unnests the inputs of ``transactions``, a subset of ``sent``."""
    return f"""(
    SELECT txid, position, height, coalesce(i ->> 'txid', '') AS previous_txid,
        coalesce((i ->> 'vout')::BIGINT, 0) AS previous_vout,
        coalesce((i ->> 'sequence')::BIGINT, 0) AS sequence,
        coalesce(i ->> 'scriptSig', '{{}}') AS script_sig
    FROM (SELECT txid, height, unnest(vin) AS i, generate_subscripts(vin, 1) - 1 AS position
          FROM {transactions}))"""


def outputs_subquery(transactions: str) -> str:
    """Return a subquery that unnests the outputs of ``transactions``, a subset of ``sent``."""
    return f"""(
    SELECT txid, position, height, (o ->> 'n')::BIGINT AS vout,
        {_btc_to_satoshis("o ->> 'value'")} AS value,
        coalesce(o ->> '$.scriptPubKey.addresses[0]', o ->> '$.scriptPubKey.address') AS address,
        o ->> 'scriptPubKey' AS script_pubkey
    FROM (SELECT txid, height, unnest(vout) AS o, generate_subscripts(vout, 1) - 1 AS position
          FROM {transactions}))"""


def extract_script_field(script: str, path: str) -> str:
    """Return SQL that extracts a field from a stored script, or NULL if it is not valid JSON."""
    return f"(CASE WHEN json_valid({script}) THEN {script} ->> '$.{path}' END)"
