"""Usage statistics derived from input and output scripts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from chainframe.functions.json_text import get_json_field
from chainframe.ledger import IS_COINBASE, Ledger
from chainframe.plans.analytics.daily import DAY_EXPR

# An input with a lower sequence number signals replace-by-fee for its transaction (BIP 125).
FINAL_SEQUENCE = 0xFFFFFFFE

# The first four bytes of an OP_RETURN payload identify the application that wrote it.
TAG_HEX_DIGITS = 8


def compute_type_mix(ledger: Ledger) -> DataFrame:
    """Compute daily output count, value and share per script type (``unknown`` if unparseable)."""
    script_type_expr = (
        f"coalesce({get_json_field('script_pubkey', 'type')}, 'unknown') AS script_type"
    )
    typed_outputs = ledger.outputs.selectExpr(
        "transaction_id", "value", script_type_expr
    )
    return (
        ledger.in_blocks(typed_outputs)
        .groupBy(expr(DAY_EXPR), "script_type")
        .agg(expr("count(*) AS output_count"), expr("sum(value) AS value_sum"))
        .selectExpr(
            "*", "output_count / sum(output_count) OVER (PARTITION BY day) AS share"
        )
    )


def summarize_data_carrier_tags(ledger: Ledger) -> DataFrame:
    """Count outputs, transactions and payload bytes per ``OP_RETURN`` tag."""
    # Prefilter before parsing JSON: a match must contain 'nulldata' or an escape sequence.
    may_be_nulldata = (
        r"contains(script_pubkey, 'nulldata') OR contains(script_pubkey, '\\')"
    )
    payload_expr = f"regexp_extract({get_json_field('script_pubkey', 'asm')}, '^OP_RETURN ([^ ]*)')"
    return (
        ledger.outputs.filter(may_be_nulldata)
        .filter(f"{get_json_field('script_pubkey', 'type')} <=> 'nulldata'")
        .selectExpr("transaction_id", f"coalesce({payload_expr}, '') AS payload")
        .groupBy(expr(f"lower(left(payload, {TAG_HEX_DIGITS})) AS tag"))
        .agg(
            expr("count(*) AS output_count"),
            expr("count(DISTINCT transaction_id) AS tx_count"),
            expr("sum(length(payload) div 2) AS payload_bytes"),
        )
    )


def summarize_input_features(ledger: Ledger) -> DataFrame:
    """Count replaceable and witness-only transactions per day, excluding coinbase transactions."""
    # An empty JSON string is always two quotes, so check for those to avoid parsing long scripts.
    is_script_sig_empty = f"""contains(script_sig, '""') AND {get_json_field('script_sig', 'hex')} <=> ''"""
    tx_features = (
        ledger.inputs.groupBy("transaction_id")
        .agg(
            expr(f"bool_or({IS_COINBASE}) AS is_coinbase"),
            expr(f"bool_or(sequence < {FINAL_SEQUENCE}) AS replaceable"),
            expr(f"bool_and({is_script_sig_empty}) AS witness_only"),
        )
        .filter("NOT is_coinbase")
    )
    return (
        ledger.in_blocks(tx_features)
        .groupBy(expr(DAY_EXPR))
        .agg(
            expr("count(*) AS tx_count"),
            expr("count_if(replaceable) AS replaceable_count"),
            expr("count_if(witness_only) AS witness_only_count"),
        )
    )
