"""Initialize and read the four ledger tables in a store."""

from collections.abc import Iterable

from pyspark.sql import SparkSession

from chainframe.ledger import Ledger
from chainframe.schema import LEDGER_TABLES, ledger_columns, ledger_schema
from chainframe.sources.key_index import StoredLedger
from chainframe.sources.store import PendingCommit, Snapshot, Store
from chainframe.sources.tables import get_ledger_locations


def get_stored_ledger(snapshot: Snapshot) -> Ledger:
    """Return the ledger as of a store snapshot."""
    return StoredLedger(snapshot)


def increment_rewrite_count(pending: PendingCommit) -> None:
    """Record that stored rows were updated or deleted, which invalidates derived tables."""
    pending.progress["rewrites"] = pending.progress.get("rewrites", 0) + 1


def create_ledger(store: Store) -> Snapshot:
    """Overwrite the store, including its sync progress, with four empty typed tables."""
    return import_ledger(store, Ledger.empty(store.spark))


def ensure_ledger(store: Store) -> Snapshot:
    """Return the latest snapshot, creating an empty ledger if the store does not exist yet."""
    snapshot = store.latest()
    return snapshot if snapshot.version else create_ledger(store)


def import_ledger(store: Store, ledger: Ledger) -> Snapshot:
    """Overwrite the store with a copy of ``ledger``."""
    pending = store.begin_anew()
    pending.append_all(
        {
            table: ledger.table(table).selectExpr(*ledger_columns(table))
            for table in LEDGER_TABLES
        }
    )
    return pending.commit()


def attach_ledger(
    store: Store, data_dir: str, tables: Iterable[str] = LEDGER_TABLES
) -> Snapshot:
    """Initialize the store from the ledger in ``data_dir`` without copying it.

    The directory is treated as read-only. Later changes are written to the store's own location.
    """
    pending = store.begin_anew()
    locations = get_ledger_locations(store.spark, data_dir)
    for table in tables:
        for location in locations[table]:
            pending.attach(table, location, ledger_schema(table))
    return pending.commit()


def create_scratch_ledger_store(
    spark: SparkSession, data_dir: str, tables: Iterable[str] = LEDGER_TABLES
) -> Store:
    """Create a scratch store from the ledger in ``data_dir``, for jobs that modify tables."""
    store = Store.scratch(spark)
    attach_ledger(store, data_dir, tables)
    return store
