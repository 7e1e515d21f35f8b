"""Tests for block document validation. The invalid bodies are synthetic."""

import json
import re

from chainframe.plans.ingest import flatten, screening
from chainframe.plans.ingest.documents import parse_fetches
from chainframe.plans.ingest.queries import reject_invalid_fetches
from chainframe.plans.ingest.sql import REJECT_INVALID_FETCHES
from tests.builders import (
    PRUNED_ERROR,
    TIMEOUT_ERROR,
    block,
    make_fetches,
    make_df,
    make_transaction,
    write_data_folder,
)
from tests.comparison import assert_matches_sql, get_physical_plan, collect_sorted_rows

VALID_BLOCK_JSON = json.dumps(block(1))


def block_json_with_header(**fields):
    return json.dumps(block(1) | fields)


def block_json_with_transaction(**fields):
    return block_json_with_header(tx=[make_transaction("t") | fields])


def block_json_with_output(**fields):
    return block_json_with_transaction(
        vout=[{"n": 0, "value": 1, "scriptPubKey": {}} | fields]
    )


BODIES_BY_REJECT_REASON = {
    None: [
        VALID_BLOCK_JSON,
        f"\n {json.dumps(block(1), indent=2, sort_keys=True)} \n",
        block_json_with_header(
            tx=None, previousblockhash=None, difficulty=1, unknown={"hash": 5}
        ),
        block_json_with_transaction(vin=None, vout=None, fee=None),
        block_json_with_transaction(vin=[{}, {"txid": None, "scriptSig": None}]),
        block_json_with_output(
            scriptPubKey={"addresses": None, "address": None, "x": {"address": 5}}
        ),
        block_json_with_header(note={"scriptSig": "{x"}),
        block_json_with_output(scriptPubKey={"asm": {"scriptPubKey": "{}"}}),
        block_json_with_output(value=1e-08),
        block_json_with_output(value=20999999.99999999),
        block_json_with_output(value=0.25).replace("0.25", "0.2500000000"),
    ],
    "malformed": [
        None,
        "",
        "null",
        "<html>502</html>",
        VALID_BLOCK_JSON[:-1],
        VALID_BLOCK_JSON[: len(VALID_BLOCK_JSON) // 2],
        VALID_BLOCK_JSON + "}",
        VALID_BLOCK_JSON + "]",
        f"{VALID_BLOCK_JSON} {VALID_BLOCK_JSON}",
        f"{VALID_BLOCK_JSON},{VALID_BLOCK_JSON}",
        f"[{VALID_BLOCK_JSON}]",
        VALID_BLOCK_JSON + '],"x":[',
        VALID_BLOCK_JSON + ',{}],"x":[1',
        VALID_BLOCK_JSON + '],"closed":true} junk',
        block_json_with_output(value=0.123456789),
        block_json_with_output(value=4e-9),
        block_json_with_output(value=1e-300),
        block_json_with_transaction(fee=1.5e-8),
        block_json_with_output(scriptPubKey="{}").replace('"{}"', r'"\u007b}"'),
        VALID_BLOCK_JSON.replace('"', "'"),
        block_json_with_header(size="1000"),
        block_json_with_header(size=1.5),
        block_json_with_header(nonce=2**64),
        block_json_with_header(bits=17034219),
        block_json_with_header(nextblockhash=[]),
        block_json_with_header(difficulty="NaN"),
        block_json_with_header(difficulty=float("inf")),
        block_json_with_header(tx={}),
        block_json_with_header(tx=""),
        block_json_with_header(tx=["txid"], nonce=None),
        block_json_with_header(tx=[None]),
        block_json_with_transaction(fee="0.1"),
        block_json_with_transaction(vin=[{"txid": 5}]),
        block_json_with_transaction(vin=[{"scriptSig": "47"}]),
        block_json_with_output(value=True),
        block_json_with_output(value=[1]),
        block_json_with_output(value=10**8),
        block_json_with_output(scriptPubKey=[]),
        block_json_with_output(scriptPubKey="{}"),
        block_json_with_output(scriptPubKey={"addresses": "A"}),
        block_json_with_output(scriptPubKey={"address": ["A"]}),
    ],
    "block_field": [
        "{}",
        block_json_with_header(merkleroot=None),
        block_json_with_header(height=None, tx=[{}]),
    ],
    "transaction_field": [
        block_json_with_transaction(txid=None),
        block_json_with_transaction(weight=None, vout=[{}]),
    ],
    "output_field": [
        block_json_with_output(n=None),
        block_json_with_output(value=None),
        block_json_with_output(scriptPubKey=None),
    ],
    "wrong_height": [block_json_with_header(height=2)],
}


def test_assigns_expected_reject_reason_to_each_body(spark):
    expected = {
        body: reason
        for reason, bodies in BODIES_BY_REJECT_REASON.items()
        for body in bodies
    }
    rows = [
        {"fetch_id": n, "height": 1, "body": body} for n, body in enumerate(expected)
    ]
    parsed = parse_fetches(
        make_df(spark, "block_fetches", rows), "transactions", "inputs", "outputs"
    )
    assert {row.body: row.reason for row in parsed.collect()} == expected


def generate_mutations(value):
    """Yield variants of a JSON value with one field removed, one value replaced or one array element appended."""
    yield from (None, True, 1, 1.5, "", "1", [], [1], {})
    if isinstance(value, list):
        yield from ([*value, mutated] for mutated in generate_mutations(value[0]))
    elif isinstance(value, dict):
        for key, child in value.items():
            yield {
                other_key: value[other_key] for other_key in value if other_key != key
            }
            yield from (value | {key: mutated} for mutated in generate_mutations(child))


def test_classification_of_single_mutations_matches_sql(spark, tmp_path):
    valid_block = block(
        1, make_transaction("t", [("p", 0)], [(1, "A")], fee=0.1), nextblockhash="next"
    )
    valid_block["tx"][0]["vout"][0]["scriptPubKey"]["address"] = "A"
    text = json.dumps(valid_block)
    bodies = [
        *map(json.dumps, generate_mutations(valid_block)),
        *(text[:end] for end in range(len(text))),
    ]
    rows = [{"fetch_id": n, "height": 1, "body": body} for n, body in enumerate(bodies)]
    data_dir = write_data_folder(tmp_path, block_fetches=rows)
    assert_matches_sql(
        reject_invalid_fetches(spark, data_dir), REJECT_INVALID_FETCHES, data_dir
    )


def test_fetch_error_takes_precedence_over_valid_body(spark):
    errors = [PRUNED_ERROR, PRUNED_ERROR.lower(), TIMEOUT_ERROR, ""]
    rows = [
        {"fetch_id": n, "height": 1, "body": VALID_BLOCK_JSON, "error": e}
        for n, e in enumerate(errors)
    ]
    reasons = collect_sorted_rows(
        parse_fetches(make_df(spark, "block_fetches", rows)), "fetch_id", "reason"
    )
    assert [reason for _, reason in reasons] == ["pruned"] + ["fetch_error"] * 3


def test_inputs_get_defaults_and_preserve_full_scripts(spark):
    script = {"hex": "47", "unknown": {"deep": [1, None, "é"]}}
    vin = [
        {"coinbase": "03"},
        {"txid": "p", "vout": 7, "sequence": 2**32 - 1, "scriptSig": script},
    ]
    fetches_df = make_df(
        spark, "block_fetches", make_fetches(block(1, make_transaction("t", vin=vin)))
    )
    coinbase, spend = collect_sorted_rows(flatten.extract_items(fetches_df, "inputs"))
    assert coinbase == ("t", 1, 0, "", 0, 0, "{}")
    assert spend[:-1] == ("t", 1, 1, "p", 7, 2**32 - 1)
    assert json.loads(spend[-1]) == script


def test_each_body_is_parsed_once_regardless_of_downstream_filters(spark):
    fetches_df = make_df(spark, "block_fetches", make_fetches(block(1)))
    plan = get_physical_plan(flatten.extract_items(fetches_df, "outputs"))
    # The second parse is guarded and only runs for bodies that contain a quoted brace.
    guarded_parses = re.findall(
        r'\(Contains\(body#\d+, "\{\) OR .*? AND .*?":\[, body', plan
    )
    assert (plan.count('":[, body'), len(guarded_parses)) == (2, 1)
    # The only other parse extracts the address from each output's script.
    assert plan.count("from_json") == 2 + len(guarded_parses)


def test_each_fetch_is_written_to_exactly_one_table(spark, store):
    rows = make_fetches(block(1), (2, TIMEOUT_ERROR), block(3, nonce=None)) * 2
    result = screening.split_fetches(make_df(spark, "block_fetches", rows), store)
    assert collect_sorted_rows(result.table("valid_fetches"), "fetch_id", "body") == [
        (1, VALID_BLOCK_JSON)
    ]
    assert collect_sorted_rows(
        result.table("quarantine"), "fetch_id", "reason", "body"
    ) == [
        (2, "fetch_error", None),
        (3, "block_field", rows[2]["body"]),
    ]
