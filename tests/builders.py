"""Builders for synthetic block documents, fetch rows and test data directories."""

import json
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from chainframe.plans.ingest.documents import PRUNED_MESSAGE
from chainframe.schema import FEED_SCHEMAS, LEDGER_TABLES, ledger_schema

PRUNED_ERROR = f"RPC error: {PRUNED_MESSAGE}"
TIMEOUT_ERROR = "timed out"

# One hour before the daylight saving gap in New York, the test session's time zone.
START_TIME = datetime(2024, 3, 10, 1)

SCHEMAS = {
    **FEED_SCHEMAS,
    **{f"chain_{table}": ledger_schema(table) for table in LEDGER_TABLES},
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(table_name, rows):
    """Build an Arrow table from dicts using the named table's schema; missing columns are null."""
    columns = (column.split() for column in SCHEMAS[table_name].split(","))
    schema = pa.schema(
        (column, _ARROW_TYPES[data_type]) for column, data_type in columns
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark, table_name, rows):
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def write_data_folder(folder, **tables):
    """Write every table to ``folder`` as Parquet; omitted tables are written empty."""
    Path(folder).mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), f"{folder}/{name}.parquet"
        )
    return str(folder)


def make_transaction(txid, spends=(), pays=(), **fields):
    """Build a transaction document.

    ``spends`` lists the inputs as (txid, vout) pairs and is empty for a coinbase transaction.
    ``pays`` lists the outputs as (BTC, address) pairs.
    """
    vin = [
        {
            "txid": prev_txid,
            "vout": vout,
            "sequence": 4294967295,
            "scriptSig": {"asm": "", "hex": ""},
        }
        for prev_txid, vout in spends
    ]
    vout = [
        {
            "n": n,
            "value": value,
            "scriptPubKey": {"addresses": [address]} if address else {},
        }
        for n, (value, address) in enumerate(pays)
    ]
    defaults = {"version": 2, "size": 200, "weight": 800}
    return {
        "txid": txid,
        **defaults,
        "vin": vin or [{"coinbase": "00"}],
        "vout": vout,
        **fields,
    }


def block(height, *transactions, **fields):
    """Build a block document, with a single coinbase transaction by default."""
    return {
        "hash": f"block-{height}",
        "height": height,
        "version": 1,
        "time": 1_700_000_000 + 600 * height,
        "size": 1000,
        "weight": 4000,
        "merkleroot": "root",
        "nonce": 4294967295,
        "bits": "17034219",
        "difficulty": 1.5,
        "previousblockhash": f"block-{height - 1}",
        "tx": list(transactions)
        or [make_transaction(f"mint-{height}", pays=[(50, "miner")])],
        **fields,
    }


def make_fetches(*responses, first_id=1):
    """Build fetch rows in order. Each response is a block document or a (height, error) pair."""
    rows = []
    for fetch_id, response in enumerate(responses, start=first_id):
        row = {
            "fetch_id": fetch_id,
            "fetched_at": START_TIME + timedelta(minutes=fetch_id),
        }
        if isinstance(response, dict):
            row.update(height=response["height"], body=json.dumps(response))
        else:
            row.update(height=response[0], error=response[1])
        rows.append(row)
    return rows
