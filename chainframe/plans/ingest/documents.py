"""Parse and validate the block documents in a table of fetches.

A *fetch* is one attempt to get the block at a height: a JSON ``body`` or an ``error``. It is
*valid* if it has no error and its body is one complete, well-typed block of that height. A single
invalid element rejects the whole document, so a partial block is never stored.
"""

from pyspark.sql import DataFrame

from chainframe.functions.amounts import BTC_TYPE, list_sum, to_satoshis
from chainframe.functions.json_text import parse_json_object
from chainframe.functions.scripts import extract_script_address

# The error message a node returns for a pruned block.
PRUNED_MESSAGE = "Block not available (pruned data)"
IS_PRUNED_ERROR = f"contains(error, '{PRUNED_MESSAGE}')"

# Predicates on parsed fetches. Like valid, pruned is a terminal state: a retry cannot succeed.
IS_VALID = "reason IS NULL"
IS_VALID_OR_PRUNED = "(reason IS NULL OR reason = 'pruned')"

# The JSON reader coerces any value to STRING and a quoted number to DECIMAL. Fields of those
# types are read as VARIANT, which preserves the original type. Scripts are deliberately read as
# STRING: the coercion keeps the whole object as text, including unknown keys.
_DOCUMENT_FIELDS = """
    hash: variant, merkleroot: variant, bits: variant,
    previousblockhash: variant, nextblockhash: variant,
    height: bigint, version: bigint, time: bigint, size: bigint, weight: bigint, nonce: bigint,
    difficulty: double,
    tx: array<struct<
        txid: variant, version: bigint, size: bigint, weight: bigint, fee: variant,
        vin: array<struct<txid: variant, vout: bigint, sequence: bigint, scriptSig: string>>,
        vout: array<struct<n: bigint, value: variant, scriptPubKey: string>>>>"""


def _cast_to_string(field: str) -> str:
    return f"CAST({field} AS STRING)"


def _any_not_string(*fields: str) -> str:
    return " OR ".join(
        f"schema_of_variant({field}) NOT IN ('STRING', 'VOID')" for field in fields
    )


def _is_invalid_amount(field: str) -> str:
    amount = f"try_cast({field} AS {BTC_TYPE})"
    # Compare as DOUBLE to detect nonzero values that underflow even the widest decimal.
    is_whole_satoshis = f"""IF({amount} = 0, try_cast({field} AS DOUBLE) = 0,
                            {amount} = try_cast({field} AS DECIMAL(38, 30)))"""
    return f"""CASE schema_of_variant({field})
        WHEN 'VOID' THEN false WHEN 'STRING' THEN true WHEN 'BOOLEAN' THEN true
        ELSE {field} IS NOT NULL AND {is_whole_satoshis} IS NOT TRUE END"""


def _is_not_json_object(script: str) -> str:
    return f"NOT startswith({script}, '{{')"


def _has_invalid_address_fields(script: str) -> str:
    # The regex prefilter avoids parsing well-typed scripts, which are the vast majority.
    def get_field_type(field: str) -> str:
        return (
            f"schema_of_variant(try_variant_get(try_parse_json({script}), '$.{field}'))"
        )

    return rf"""({script} RLIKE r'"address(es"\s*:\s*+[^\[]|"\s*:\s*+[^"])'
        AND ({get_field_type('addresses')} NOT RLIKE '^(ARRAY|VOID)'
             OR {get_field_type('address')} NOT IN ('STRING', 'VOID')))"""


def _any_null(*fields: str) -> str:
    return " OR ".join(f"{field} IS NULL" for field in fields)


# Read as STRING, a JSON-encoded object is indistinguishable from a real object. The rare body
# with a string that could start with a brace is therefore reparsed to check its script types.
_HAS_STRING_SCRIPT = parse_json_object(
    "body",
    """tx: array<struct<
        vin: array<struct<scriptSig: variant>>, vout: array<struct<scriptPubKey: variant>>>>""",
    """exists(parsed.tx, t -> exists(t.vin, i -> schema_of_variant(i.scriptSig) = 'STRING')
                           OR exists(t.vout, o -> schema_of_variant(o.scriptPubKey) = 'STRING'))""",
)
_HAS_QUOTED_SCRIPT = rf"""(
    (contains(body, '"{{') OR contains(body, r'"\u007')) AND {_HAS_STRING_SCRIPT})"""

_IS_MALFORMED = f"""
    doc IS NULL OR {_HAS_QUOTED_SCRIPT}
    OR {_any_not_string('doc.hash', 'doc.merkleroot', 'doc.bits')}
    OR {_any_not_string('doc.previousblockhash', 'doc.nextblockhash')}
    OR exists(doc.tx, t ->
        t IS NULL OR {_any_not_string('t.txid')} OR {_is_invalid_amount('t.fee')}
        OR exists(t.vin, i -> i IS NULL OR {_any_not_string('i.txid')} OR {_is_not_json_object('i.scriptSig')})
        OR exists(t.vout, o ->
            o IS NULL OR {_is_invalid_amount('o.value')}
            OR {_is_not_json_object('o.scriptPubKey')} OR {_has_invalid_address_fields('o.scriptPubKey')}))"""

# Source expression for each ``blocks`` column. All are required except the two link hashes.
_HEADER_EXPRS = {
    "hash": _cast_to_string("doc.hash"),
    "version": "doc.version",
    "timestamp": "doc.time",
    "size": "doc.size",
    "weight": "doc.weight",
    "merkle_root": _cast_to_string("doc.merkleroot"),
    "nonce": "doc.nonce",
    "bits": _cast_to_string("doc.bits"),
    "difficulty": "doc.difficulty",
}
_LINK_EXPRS = {
    "previous_hash": _cast_to_string("doc.previousblockhash"),
    "next_hash": _cast_to_string("doc.nextblockhash"),
}

_REJECTION_REASON = f"""CASE
    WHEN {IS_PRUNED_ERROR} THEN 'pruned'
    WHEN error IS NOT NULL THEN 'fetch_error'
    WHEN {_IS_MALFORMED} THEN 'malformed'
    WHEN {_any_null('doc.height', *_HEADER_EXPRS.values())} THEN 'block_field'
    WHEN exists(doc.tx, t -> {_any_null(_cast_to_string('t.txid'), 't.version', 't.size', 't.weight')})
        THEN 'transaction_field'
    WHEN exists(doc.tx, t -> exists(t.vout, o ->
            is_variant_null(o.value) OR {_any_null('o.n', 'o.value', 'o.scriptPubKey')}))
        THEN 'output_field'
    WHEN doc.height <> height THEN 'wrong_height'
END"""

_SPEND_FIELDS = f"coalesce({_cast_to_string('i.txid')}, '') AS previous_txid, coalesce(i.vout, 0) AS previous_vout"
_PAYMENT_FIELDS = f"""
    o.n AS vout, {to_satoshis('o.value')} AS value, {extract_script_address('o.scriptPubKey')} AS address"""

# Arrays with one element per transaction ``t`` of a document. They are separate columns so that
# a job computes and shuffles only those it needs; scripts account for most of a block's size.
_ARRAY_ELEMENT_EXPRS = {
    "transactions": f"""struct(
        {_cast_to_string('t.txid')} AS txid, t.version AS version, t.size AS size, t.weight AS weight,
        coalesce({to_satoshis('t.fee')}, 0) AS fee,
        coalesce(array_size(t.vin), 0L) AS input_count,
        coalesce(array_size(t.vout), 0L) AS output_count)""",
    "inputs": f"""transform(t.vin, i -> struct(
        {_SPEND_FIELDS}, coalesce(i.sequence, 0) AS sequence,
        coalesce(i.scriptSig, '{{}}') AS script_sig))""",
    "outputs": f"transform(t.vout, o -> struct({_PAYMENT_FIELDS}, o.scriptPubKey AS script_pubkey))",
    "spends": f"transform(t.vin, i -> struct({_SPEND_FIELDS}))",
    "payments": f"transform(t.vout, o -> struct({_PAYMENT_FIELDS}))",
    "total_output": list_sum(f"transform(t.vout, o -> {to_satoshis('o.value')})"),
}

# Per-transaction data types of the array columns that jobs persist in their own tables.
ARRAY_COLUMN_TYPES = {
    "spends": "array<struct<previous_txid: string, previous_vout: bigint>>",
    "payments": "array<struct<vout: bigint, value: bigint, address: string>>",
}


def parse_fetches(fetches: DataFrame, *array_columns: str) -> DataFrame:
    """Parse each fetch once, without a shuffle. Also supports streaming DataFrames.

    Adds the header columns of ``blocks`` and a ``reason``, which is null for a valid fetch, else
    the first of ``pruned``, ``fetch_error``, ``malformed``, ``block_field``,
    ``transaction_field``, ``output_field`` and ``wrong_height`` that applies.

    ``array_columns`` adds arrays with one element per transaction, with amounts in satoshis and
    defaults filled in: ``transactions``; ``inputs`` and ``outputs``; ``spends`` and
    ``payments``, which are inputs and outputs without their scripts; and ``total_output``.
    """
    # Catalyst pushes a filter through a projection by inlining the projected expression.
    # ``explode`` blocks that pushdown, so parsing and validation each run once per row.
    document_expr = parse_json_object("body", _DOCUMENT_FIELDS)
    documents = fetches.selectExpr("*", f"explode(array({document_expr})) AS doc")
    validated_df = documents.selectExpr(
        "*", f"explode(array({_REJECTION_REASON})) AS reason"
    )
    return validated_df.selectExpr(
        *fetches.columns,
        "reason",
        *(
            f"{source} AS {name}"
            for name, source in {**_HEADER_EXPRS, **_LINK_EXPRS}.items()
        ),
        *(
            f"IF({IS_VALID}, transform(doc.tx, t -> {_ARRAY_ELEMENT_EXPRS[c]}), NULL) AS {c}"
            for c in array_columns
        ),
    )


def get_rejected_fetches(parsed_df: DataFrame) -> DataFrame:
    """Return the distinct invalid fetches as quarantine rows, with their reason and raw body."""
    return (
        parsed_df.filter(f"NOT {IS_VALID}")
        .selectExpr("fetch_id", "fetched_at", "height", "reason", "error", "body")
        .distinct()
    )
