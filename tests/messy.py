"""Generate a small synthetic dataset with deliberately corrupt records and frequent edge cases.

Keys are drawn from small pools, so competing blocks, ties, double spends, cycles and duplicates all occur.
"""

import calendar
import hashlib
import json
import random
from datetime import timedelta

from tests.builders import (
    PRUNED_ERROR,
    START_TIME,
    TIMEOUT_ERROR,
    block,
    make_transaction,
)

# IDs and heights straddle a power of two, where ordered computations are split into range buckets.
FIRST_ID = 2**33 - 40
MAX_HEIGHT = 2**16 + 8

ADDRESSES = [
    None,
    "",
    "a",
    "A",
    " a",
    "é",
    "ｚ",
    "😀",
    *(f"addr{n}" for n in range(60)),
]
VALUES = [0, 0, 1, 546, 546, 546, 29_000_000, 5 * 10**9, 10**10, 7 * 10**10 + 1]
SCRIPT_PUBKEYS = [
    '{"type": "pubkeyhash", "addresses": ["first", "second"]}',
    '{"type": "taproot", "address": "scalar", "addresses": []}',
    '{"type": null, "nested": {"type": "inner", "address": "inner"}}',
    '{"type": "nulldata", "asm": "OP_RETURN 4F4D4E49abc 77"}',
    '{"type": "nulldata", "asm": "OP_RETURN 4f4d4e49"}',
    '{"type": "null\\u0064ata", "asm": "OP_RETURN ab"}',
    '{"type": "nulldata", "asm": "OP_RETURN"}',
    '{"type": "nulldata"}',
    '{"type": "nulldata", "address": "cut',
    '{"type": "trailing", "address": "x"} text',
    "{'type': 'python', 'address': 'x'}",
    '[{"type": "listed"}]',
    ' line\r\nbreaks,\r"quotes" \\ and\n',
    "",
]
SCRIPT_SIGS = ['{"hex": ""}'] * 6 + [
    '{"hex": "47"}',
    '{"asm": ""}',
    "{}",
    '{"hex": ""',
    '""',
]
MODEL_REPLIES = [
    "SELECT count(*) FROM blocks;",
    "```sql\nSELECT max(fee) FROM transactions\n```",
    "\N{IDEOGRAPHIC SPACE}\x1c```SQL SELECT 1```\xa0\x85",
    "`````sql`",
    "\N{ZERO WIDTH SPACE} kept ",
    "DROP TABLE blocks",
    "``````",
    None,
]


def generate_messy_tables(seed):
    """Return rows for all ten tables, keyed by table name."""
    rng = random.Random(seed)
    blocks = _generate_blocks(rng)
    transactions, inputs, outputs = _transactions(rng, len(blocks))
    questions, replies = _generate_chat(rng)
    return {
        "chain_blocks": blocks,
        "chain_transactions": transactions,
        "chain_inputs": inputs,
        "chain_outputs": outputs,
        "block_fetches": _add_duplicates(rng, _generate_fetches(rng, blocks)),
        "node_polls": _generate_polls(rng),
        "chat_questions": _add_duplicates(rng, questions),
        "model_replies": _add_duplicates(rng, replies),
        "lookup_requests": _generate_requests(rng),
        "address_labels": _generate_labels(rng),
    }


def _make_txid(number):
    return hashlib.sha256(str(number).encode()).hexdigest()


def _random_timestamp(rng):
    return START_TIME + timedelta(minutes=5 * rng.randrange(30))


def _add_ids_and_timestamps(rng, rows):
    timestamps = [
        None,
        START_TIME,
        START_TIME + timedelta(minutes=90, microseconds=999_999),
    ]
    return [
        {**row, "id": FIRST_ID + n, "created_at": rng.choice(timestamps)}
        for n, row in enumerate(rows)
    ]


def _add_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 4)
    rng.shuffle(rows)
    return rows


def _generate_blocks(rng):
    rows = []
    for step, height in enumerate(range(MAX_HEIGHT - 24, MAX_HEIGHT + 1)):
        for fork_index in range(
            rng.choice([0, 1, 1, 1, 1, 1, 1, 2, 2, 3]) or height == MAX_HEIGHT
        ):
            parent_hashes = [
                f"{height - 1}-{parent}" for parent in (0, 0, 0, 0, 0, 0, 0, 0, 1)
            ]
            hours = 45 * step + rng.choice([0, 0, 1, -50])
            rows.append(
                {
                    **block(height),
                    "hash": f"{height}-{fork_index}",
                    "timestamp": calendar.timegm(START_TIME.timetuple()) + 3600 * hours,
                    "merkle_root": "root",
                    "difficulty": rng.random(),
                    "previous_hash": rng.choice(
                        [*parent_hashes, None, f"{height - 2}-0"]
                    ),
                    "next_hash": rng.choice([None, None, "wrong"]),
                }
            )
    rng.shuffle(rows)
    return _add_ids_and_timestamps(rng, rows)


def _transactions(rng, block_count, count=200):
    transactions, inputs, outputs = [], [], []
    for tx_index in range(count):
        foreign_key = {"transaction_id": FIRST_ID + tx_index}
        is_peel = 30 < tx_index < 50
        transactions.append(
            {
                "txid": _make_txid(tx_index),
                "block_id": FIRST_ID + tx_index * (block_count + 1) // count,
                "version": rng.choice([1, 2]),
                "size": 200,
                "weight": rng.choice([0, 400, 400, 800, 999]),
                "fee": rng.choice([None, 0, -5, 546, 546, 1092, 70_001]),
            }
        )
        for _ in range(1 if is_peel else rng.choice([0, 1, 1, 1, 2, 3, 5])):
            nearby_txids = [
                _make_txid(tx_index - offset)
                for offset in (-2, 0, 1, 1, 1, 2, 2, 3, 45)
            ]
            earlier_txid = _make_txid(tx_index - rng.choice([1, 1, 1, 2]))
            inputs.append(
                {
                    **foreign_key,
                    "previous_txid": (
                        earlier_txid if is_peel else rng.choice([*nearby_txids, ""])
                    ),
                    "previous_vout": 0 if is_peel else rng.choice([0, 0, 1, 2]),
                    "sequence": rng.choice([0, 4294967293, 4294967294, 4294967295]),
                    "script_sig": rng.choice(SCRIPT_SIGS),
                }
            )
        values = rng.choices(VALUES, k=rng.choice([0, 1, 2, 2, 3, 4, 7]))
        for vout, value in enumerate(
            [546, rng.choice([1, 546])] if is_peel else values
        ):
            outputs.append(
                {
                    **foreign_key,
                    "vout": vout if is_peel else rng.choice([vout] * 8 + [0, -1, 9]),
                    "value": value,
                    "script_pubkey": rng.choice(SCRIPT_PUBKEYS),
                    "address": rng.choice(rng.choice([ADDRESSES[:4], ADDRESSES])),
                }
            )
    rng.shuffle(inputs)
    missing_ids = {FIRST_ID + tx_index for tx_index in (7, 90, count - 1)}
    stored_transactions = [
        row
        for row in _add_ids_and_timestamps(rng, transactions)
        if row["id"] not in missing_ids
    ]
    return (
        stored_transactions,
        _add_ids_and_timestamps(rng, inputs),
        _add_ids_and_timestamps(rng, outputs),
    )


def _generate_block_document(rng, height, block_hash):
    def random_txid():
        return _make_txid(rng.randrange(190, 260))

    transactions = []
    for _ in range(rng.choice([1, 2, 4])):
        outpoints = [
            (random_txid(), rng.randrange(2)) for _ in range(rng.choice([0, 1, 3]))
        ]
        amounts = rng.choices(
            [0, 1e-08, 0.29, 100, 1234.56789012], k=rng.choice([0, 2, 3])
        )
        payments = [(amount, rng.choice(ADDRESSES[:12])) for amount in amounts]
        transaction = make_transaction(
            random_txid(), outpoints, payments, fee=rng.choice([None, 0, 0.00001234])
        )
        for output in transaction["vout"]:
            output["n"] = rng.choice([output["n"], output["n"], 0])
            if rng.random() < 0.3:
                output["scriptPubKey"] = json.loads(rng.choice(SCRIPT_PUBKEYS[:4]))
        transaction.pop(rng.choice(["vin", "vout", "fee", *"......."]), None)
        transactions.append(transaction)
    document = block(
        height, *transactions, hash=block_hash, time=rng.randrange(-9000, 9000)
    )
    document.pop(rng.choice(["tx", "previousblockhash", *"......."]), None)
    return document


def _corrupt_document(rng, document):
    text = json.dumps(document)
    invalid_overrides = [
        {"nonce": None},
        {"size": "1000"},
        {"hash": 5},
        {"height": -1},
        {"tx": ["only-a-txid"]},
        {"tx": [{"txid": "no-sizes"}]},
        {"tx": [make_transaction("no-value", pays=[(None, "a")])]},
    ]
    malformed_bodies = [None, "", "null", text[:-1], text + text, f"[{text}]"]
    return rng.choice(
        malformed_bodies
        + [json.dumps(document | override) for override in invalid_overrides]
    )


def _generate_fetches(rng, blocks):
    fetches = []
    for stored_block in rng.sample(blocks, 5):
        document = _generate_block_document(
            rng, stored_block["height"], stored_block["hash"]
        )
        fetches.append({"height": stored_block["height"], "body": json.dumps(document)})
    for height in [MAX_HEIGHT - 30, *range(MAX_HEIGHT - 2, MAX_HEIGHT + 30)]:
        outcomes = [rng.choice(["valid"] * 5 + ["pruned"])]
        outcomes += rng.choices(
            ["valid", "pruned", "damaged", "error"], k=rng.randrange(4)
        )
        for outcome in {MAX_HEIGHT + 24: ["damaged"], MAX_HEIGHT + 27: []}.get(
            height, outcomes
        ):
            document = _generate_block_document(
                rng, height, f"new-{height}-{rng.randrange(2)}"
            )
            fetches.append(
                {
                    "height": height,
                    "body": (
                        _corrupt_document(rng, document)
                        if outcome == "damaged"
                        else json.dumps(document)
                    ),
                    "error": {
                        "pruned": PRUNED_ERROR,
                        "error": rng.choice([TIMEOUT_ERROR, ""]),
                    }.get(outcome),
                }
            )
    fetches.sort(key=lambda fetch: fetch["height"] + rng.randrange(14))
    return [
        {**fetch, "fetch_id": n, "fetched_at": _random_timestamp(rng)}
        for n, fetch in enumerate(fetches)
    ]


def _generate_polls(rng):
    return [
        {
            "poll_id": poll_id,
            "polled_at": _random_timestamp(rng),
            "tip_height": rng.choice([None, MAX_HEIGHT - 1, MAX_HEIGHT + 28]),
            "prune_height": rng.choice([None, MAX_HEIGHT + 3, MAX_HEIGHT + 9]),
        }
        for poll_id in range(60)
    ]


def _generate_chat(rng):
    texts = [None, "", " ", "How many blocks?", "手数料は? 😀", "Question: a\n\nb"]
    questions = [
        {
            "question_id": n,
            "session_id": 1,
            "asked_at": _random_timestamp(rng),
            "question": rng.choice(texts),
        }
        for n in range(25)
    ]
    delays = [-1, 0, 1, 600_000_000, 600_000_001]
    replies = [
        {
            "reply_id": reply_id,
            "question_id": question["question_id"],
            "replied_at": question["asked_at"]
            + timedelta(microseconds=rng.choice(delays)),
            "reply": rng.choice(MODEL_REPLIES),
            "error": rng.choice([None, None, None, TIMEOUT_ERROR]),
        }
        for reply_id, question in enumerate(rng.choices(questions, k=45))
    ]
    return questions[2:], replies


def _generate_requests(rng):
    tip = str(MAX_HEIGHT)
    keys_by_kind = {
        "height": [
            tip,
            f"00{tip}",
            f"{tip}\n",
            f" {tip}",
            f"+{tip}",
            "9" * 19,
            "６５５４４",
        ],
        "block_hash": [f"{tip}-0", f"{tip}-0 ", tip],
        "txid": [_make_txid(3).upper(), *map(_make_txid, range(0, 200, 7))],
        "address": ADDRESSES[:8],
    }
    lookups = [
        (kind, key) for kind in keys_by_kind for key in [None, *keys_by_kind[kind]]
    ] * 2
    return [
        {
            "request_id": n,
            "requested_at": _random_timestamp(rng),
            "key_kind": kind,
            "lookup_key": key,
        }
        for n, (kind, key) in enumerate(lookups)
    ]


def _generate_labels(rng):
    return [
        {
            "label_id": label_id,
            "address": rng.choice([*ADDRESSES[3:16], "never-paid"]),
            "owner_kind": rng.choice([None, "betting", "exchange", "personal"]),
            "labelled_at": START_TIME + timedelta(days=rng.choice([0, 0, 0, 60])),
        }
        for label_id in range(24)
    ]
