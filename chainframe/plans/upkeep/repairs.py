"""Updates and deletes. Each is one commit that rewrites only the files with affected rows.

All are idempotent: a rerun finds no affected files and writes nothing.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from chainframe.functions.scripts import extract_script_address
from chainframe.ledger import Ledger
from chainframe.operators.dedupe import first_per_key
from chainframe.operators.joins import lookup_join
from chainframe.plans.upkeep.deletion import delete_blocks, build_deletion_report
from chainframe.schema import ledger_columns
from chainframe.sources.key_index import add_to_indexes
from chainframe.sources.ledger_store import increment_rewrite_count
from chainframe.sources.store import PendingCommit, Store


def fill_next_hash(store: Store) -> DataFrame:
    """Backfill ``next_hash`` for blocks loaded as the chain tip, using the lowest-id successor."""
    pending_commit = store.begin()
    successors = (
        pending_commit.table("blocks")
        .groupBy(expr("previous_hash AS hash"), expr("height - 1 AS height"))
        .agg(expr("min_by(hash, id) AS found"))
    )
    join_keys = ["hash", "height"]
    blocks, filled_rows = _fill_nulls(
        pending_commit,
        "blocks",
        "next_hash",
        lambda df: df.join(successors, join_keys, "left"),
    )
    if filled_rows is not None:
        pending_commit.commit()
    return blocks.selectExpr("id", "hash", "next_hash", "filled AS changed")


def repair_addresses(store: Store) -> DataFrame:
    """Backfill null output addresses from the script where possible, without shuffling outputs."""
    pending_commit = store.begin()
    script_address = expr(
        f"IF(address IS NULL, {extract_script_address('script_pubkey')}, NULL)"
    )
    outputs, filled_rows = _fill_nulls(
        pending_commit,
        "outputs",
        "address",
        lambda df: df.withColumn("found", script_address),
    )
    if filled_rows is not None:
        repaired = Ledger(
            lambda name: (
                filled_rows if name == "outputs" else pending_commit.table(name)
            )
        )
        add_to_indexes(pending_commit, repaired, {"outputs": filled_rows.count()})
        increment_rewrite_count(pending_commit)
        pending_commit.commit()
    return outputs.selectExpr("id", "address", "filled AS repaired")


def _fill_nulls(
    pending_commit: PendingCommit,
    table: str,
    column: str,
    with_fill_value: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, DataFrame | None]:
    """Fill nulls in ``column`` from the ``found`` column added by ``with_fill_value``.

    Returns all rows with a ``filled`` flag, and the filled rows alone (None if there are none).
    The flag is written as an extra column that the table's readers do not see, so the report does
    not need to join the old and new versions of the table.
    """
    is_fillable = f"{column} IS NULL AND found IS NOT NULL"
    affected_file_rows = pending_commit.take_out_files(
        table, lambda df: with_fill_value(df).filter(is_fillable)
    )
    unchanged = pending_commit.table(table).selectExpr("*", "false AS filled")
    if affected_file_rows is None:
        return unchanged, None
    updates = {"filled": expr(is_fillable), column: expr(f"coalesce({column}, found)")}
    updated = (
        with_fill_value(affected_file_rows)
        .withColumns(updates)
        .select(*ledger_columns(table), "filled")
    )
    rewritten = pending_commit.append(table, updated)
    return unchanged.union(rewritten), rewritten.filter("filled")


def find_losing_blocks(blocks: DataFrame) -> DataFrame:
    """Return the stale blocks at each height, with the canonical block's hash as ``kept_hash``.

    A block with a child at the next height takes precedence; ties are broken by lowest id.
    """
    parent_keys = blocks.selectExpr(
        "previous_hash AS hash", "height - 1 AS height"
    ).distinct()
    candidates = blocks.join(
        parent_keys.selectExpr("*", "true AS built_on"), ["hash", "height"], "left"
    )
    canonical_blocks = first_per_key(
        candidates, ["height"], "built_on NULLS LAST, id"
    ).selectExpr("height", "id AS kept_id", "hash AS kept_hash")
    joined = lookup_join(blocks, canonical_blocks, ["height"], "inner")
    return joined.filter("id <> kept_id").drop("kept_id")


def remove_rival_blocks(store: Store) -> DataFrame:
    """Delete stale blocks with their transactions, inputs and outputs, and return a report."""
    pending_commit = store.begin()
    deleted = delete_blocks(
        pending_commit, find_losing_blocks(pending_commit.table("blocks"))
    )
    if not deleted.blocks.isEmpty():
        pending_commit.commit()
    return build_deletion_report(deleted, "kept_hash")
