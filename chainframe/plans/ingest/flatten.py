"""Flatten parsed fetches into rows, deduplicated by height and by txid.

Deduplication keeps the first occurrence: a height's *selected block* is its valid fetch with the
lowest ``fetch_id``, and a txid is kept at its lowest height, then its lowest position. Positions
are zero-based indexes into the document, assigned before any rows are dropped.
"""

from pyspark.sql import DataFrame

from chainframe.ledger import Ledger
from chainframe.operators.dedupe import first_per_key, unseen
from chainframe.plans.ingest.documents import IS_VALID, parse_fetches
from chainframe.schema import ledger_columns
from chainframe.scratch import materialize

HEADER_COLUMNS = [
    name for name in ledger_columns("blocks") if name not in ("id", "created_at")
]


def select_block_per_height(parsed_df: DataFrame) -> DataFrame:
    """Return the first valid parsed fetch for each height."""
    return first_per_key(parsed_df.filter(IS_VALID), ["height"], "fetch_id")


def explode_transactions(
    blocks: DataFrame, *array_columns: str, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Explode ``transactions``, zipped with ``array_columns``, into one row per transaction.

    Each row includes its ``position`` and its block's ``height`` and ``keep`` columns.
    """
    zip_args = ", ".join(["transactions", *array_columns])
    return blocks.selectExpr(
        "height", *keep, f"posexplode(arrays_zip({zip_args}))"
    ).selectExpr(
        "height",
        *keep,
        "CAST(pos AS BIGINT) AS position",
        "col.transactions.*",
        *(f"col.{name}" for name in array_columns),
    )


def deduplicate_transactions(transactions: DataFrame) -> DataFrame:
    """Keep the first row for each txid, in chain order."""
    return first_per_key(transactions, ["txid"], "height, position")


def explode_items(transactions: DataFrame, items_column: str, *keep: str) -> DataFrame:
    """Explode an array of inputs or outputs into one row per element, with its ``position``."""
    return transactions.selectExpr(*keep, f"posexplode({items_column})").selectExpr(
        *keep, "CAST(pos AS BIGINT) AS position", "col.*"
    )


def filter_above_stored_height(fetches: DataFrame, ledger: Ledger) -> DataFrame:
    """Return the fetches above the highest stored height. The filter is pushed down to the scan."""
    max_height = ledger.highest_height()
    return fetches if max_height is None else fetches.filter(f"height > {max_height}")


def split_at_median_height(fetches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the fetches into those at or below the approximate median height and those above."""
    (median_height,) = fetches.selectExpr(
        "nvl(percentile_approx(height, 0.5), 0)"
    ).first()
    return fetches.filter(f"height <= {median_height}"), fetches.filter(
        f"height > {median_height}"
    )


def extract_block_headers(fetches: DataFrame) -> DataFrame:
    """Return the twelve header fields of each selected block, using the ledger's column names."""
    return select_block_per_height(parse_fetches(fetches)).selectExpr(*HEADER_COLUMNS)


def extract_transactions(fetches: DataFrame, *array_columns: str) -> DataFrame:
    """Return the deduplicated transactions of the selected blocks, with their block's ``hash``."""
    blocks = select_block_per_height(
        parse_fetches(fetches, "transactions", *array_columns)
    )
    return deduplicate_transactions(
        explode_transactions(blocks, *array_columns, keep=("hash",))
    )


def extract_items(fetches: DataFrame, items_column: str) -> DataFrame:
    """Return the ``inputs`` or ``outputs`` of the deduplicated transactions.

    Rows are keyed by ``txid`` and ``position``.
    """
    return explode_items(
        extract_transactions(fetches, items_column), items_column, "txid", "height"
    )


def new_transactions(
    fetches: DataFrame, ledger: Ledger, *array_columns: str
) -> DataFrame:
    """Return the deduplicated transactions above the stored height, excluding stored txids."""
    fetched_df = materialize(
        extract_transactions(
            filter_above_stored_height(fetches, ledger), *array_columns
        )
    )
    return unseen(fetched_df, ledger.transactions, "txid")
