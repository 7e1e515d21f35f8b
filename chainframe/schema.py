"""Explicit table schemas. The library never infers a schema from data.

Amounts are integer satoshis. Times are UTC: block times are epoch seconds and all others are
``timestamp_ntz``, so results never depend on the session time zone.
"""

from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    """A ledger table column. Constraints are checked by the audits, not enforced by Parquet."""

    name: str
    data_type: str
    nullable: bool = False
    default: str | None = None
    primary_key: bool = False
    note: str = ""

    @property
    def spark_type(self) -> str:
        return "timestamp_ntz" if self.data_type == "timestamp" else self.data_type


_ID = Field("id", "bigint", primary_key=True, note="rises in the order of loading")
_CREATED_AT = Field(
    "created_at",
    "timestamp",
    nullable=True,
    default="CURRENT_TIMESTAMP",
    note="load time",
)

# Ordered columns of the four ledger tables. Parent tables are listed before child tables.
LEDGER_TABLES = {
    "blocks": (
        _ID,
        Field("hash", "string", note="unique"),
        Field("height", "bigint", note="rival blocks share a height"),
        Field("version", "bigint"),
        Field("timestamp", "bigint", note="epoch seconds"),
        Field("size", "bigint", note="bytes"),
        Field("weight", "bigint"),
        Field("merkle_root", "string"),
        Field("nonce", "bigint"),
        Field("bits", "string"),
        Field("difficulty", "double"),
        Field("previous_hash", "string", nullable=True),
        Field("next_hash", "string", nullable=True),
        _CREATED_AT,
    ),
    "transactions": (
        _ID,
        Field("txid", "string", note="unique"),
        Field("block_id", "bigint", note="blocks.id"),
        Field("version", "bigint"),
        Field("size", "bigint", note="bytes"),
        Field("weight", "bigint"),
        Field("fee", "bigint", nullable=True, note="satoshis"),
        _CREATED_AT,
    ),
    "inputs": (
        _ID,
        Field("transaction_id", "bigint", note="transactions.id"),
        Field(
            "previous_txid",
            "string",
            note="txid of the spent output, empty for a coinbase",
        ),
        Field("previous_vout", "bigint", note="vout of the spent output"),
        Field("sequence", "bigint"),
        Field("script_sig", "string", note="JSON object"),
        _CREATED_AT,
    ),
    "outputs": (
        _ID,
        Field("transaction_id", "bigint", note="transactions.id"),
        Field("vout", "bigint", note="number within the transaction"),
        Field("value", "bigint", note="satoshis"),
        Field("script_pubkey", "string", note="JSON object"),
        Field("address", "string", nullable=True),
        _CREATED_AT,
    ),
}

# Child table -> (foreign key column, parent table).
FOREIGN_KEYS = {
    "transactions": ("block_id", "blocks"),
    "inputs": ("transaction_id", "transactions"),
    "outputs": ("transaction_id", "transactions"),
}

_FETCH_SCHEMA = "fetch_id bigint, fetched_at timestamp_ntz, height bigint, body string, error string"

# Schemas of the input feeds: ledger source data and queries about the ledger.
FEED_SCHEMAS = {
    "block_fetches": _FETCH_SCHEMA,
    "reorg_fetches": _FETCH_SCHEMA,
    "node_polls": "poll_id bigint, polled_at timestamp_ntz, tip_height bigint, prune_height bigint",
    "chat_questions": (
        "question_id bigint, session_id bigint, asked_at timestamp_ntz, question string"
    ),
    "model_replies": (
        "reply_id bigint, question_id bigint, replied_at timestamp_ntz, reply string, error string"
    ),
    "lookup_requests": (
        "request_id bigint, requested_at timestamp_ntz, key_kind string, lookup_key string"
    ),
    "address_labels": (
        "label_id bigint, address string, owner_kind string, labelled_at timestamp_ntz"
    ),
}


def ledger_fields(table: str) -> tuple[Field, ...]:
    """Return the fields of a ledger table, or raise ``ValueError`` if the table is unknown."""
    if table not in LEDGER_TABLES:
        raise ValueError(
            f"unknown table {table!r}; choose one of {', '.join(LEDGER_TABLES)}"
        )
    return LEDGER_TABLES[table]


def ledger_columns(table: str) -> list[str]:
    """Return the column names of a ledger table in schema order."""
    return [field.name for field in ledger_fields(table)]


def ledger_schema(table: str) -> str:
    """Return the schema of a ledger table as a Spark DDL string."""
    return ", ".join(
        f"{field.name} {field.spark_type}" for field in ledger_fields(table)
    )
