"""An LSM-style store table that supports point lookups without a full scan.

Each append is written as a *run*, partitioned by the leading bits of the key hash, using enough
bits to keep partitions small. Files are sorted by the hash and have a bloom filter on it. A lookup
opens only the partitions for its keys and, for missing keys, reads only the bloom filters. Runs of
similar size are compacted, so run count and write amplification grow logarithmically with history.
"""

from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from chainframe.operators.joins import lookup_join, semi_join, materialize_keys
from chainframe.scratch import materialize
from chainframe.sources import filesystem
from chainframe.sources.store import PendingCommit, Snapshot

ROWS_PER_FOLDER = 250_000
RUNS_PER_LEVEL = 8

_MOST_NAMED_KEYS = 10_000
_ROWS_PER_NAMED_KEY = 500


@dataclass(frozen=True)
class KeyedTable:
    """A table with a DDL ``schema`` and a non-unique ``key``. A missing table reads as empty.

    Once any rows have been removed, identical rows are deduplicated on read.
    """

    name: str
    key: str
    schema: str

    def add(
        self, pending: PendingCommit, rows: DataFrame, count: int | None = None
    ) -> None:
        """Append rows. ``count`` is an upper bound on the row count, computed if omitted."""
        self._add_run(pending, rows, 1, count)

    def remove(
        self, pending: PendingCommit, rows: DataFrame, count: int | None = None
    ) -> None:
        """Write tombstones for rows. Compacting a row with its tombstone drops both."""
        self._add_run(pending, rows, -1, count)

    def read(self, snapshot: Snapshot) -> DataFrame:
        """Return all live rows."""
        return self._live(snapshot, self._scan(snapshot, self._folders(snapshot)))

    def matching(self, snapshot: Snapshot, keys: DataFrame) -> DataFrame:
        """Return the rows whose key appears in ``keys``, which is evaluated twice.

        Keys are pushed down to the scan only if they are few relative to the table size. A large
        key list would touch every partition anyway, and take longer to plan than to scan.
        """
        if not self._runs(snapshot):
            return self.read(snapshot).limit(0)
        pushdown_limit = self._most_named_keys(snapshot)
        hashes = [
            value for (value,) in keys.selectExpr(self._hash).take(pushdown_limit + 1)
        ]
        if len(hashes) > pushdown_limit:
            records = semi_join(
                self._scan(snapshot, self._folders(snapshot)), keys, self.key
            )
        else:
            hash_literals = ", ".join(f"{value}L" for value in set(hashes)) or "NULL"
            records = (
                self._scan(snapshot, self._folders(snapshot, hashes))
                .filter(f"key_hash IN ({hash_literals})")
                .join(broadcast(keys.select(self.key)), self.key, "left_semi")
            )
        return self._live(snapshot, records)

    def rare_matches(
        self, snapshot: Snapshot, keys: DataFrame, count: int
    ) -> DataFrame:
        """Materialize ``matching`` for ``count`` keys, most of which are expected to be missing.

        Large key sets are prefiltered by hash to avoid shuffling the table's full rows.
        """
        if not self._runs(snapshot):
            return self.matching(snapshot, keys)
        if count <= self._most_named_keys(snapshot):
            return materialize(self.matching(snapshot, keys))
        records = self._scan(snapshot, self._folders(snapshot))
        keys = keys.selectExpr(self.key, f"{self._hash} AS key_hash")
        lookup_hashes, table_hashes = (
            df.select("key_hash").distinct() for df in (keys, records)
        )
        common_hashes = materialize_keys(
            lookup_hashes.join(table_hashes, "key_hash", "left_semi")
        )
        records, keys = (
            df.join(common_hashes, "key_hash", "left_semi") for df in (records, keys)
        )
        return materialize(self._live(snapshot, semi_join(records, keys, self.key)))

    def unseen(self, snapshot: Snapshot, batch: DataFrame) -> DataFrame:
        """Return the rows of the materialized ``batch`` whose key is not in this table."""
        existing_keys = self.matching(snapshot, batch).select(self.key)
        return lookup_join(batch, existing_keys, [self.key], "left_anti")

    @property
    def _hash(self) -> str:
        return f"xxhash64(CAST({self.key} AS STRING))"

    def _runs(self, snapshot: Snapshot) -> dict[str, dict]:
        return snapshot.tables[self.name].runs if self.name in snapshot else {}

    def _most_named_keys(self, snapshot: Snapshot) -> int:
        row_count = sum(run["rows"] for run in self._runs(snapshot).values())
        return min(row_count // _ROWS_PER_NAMED_KEY, _MOST_NAMED_KEYS)

    def _folders(
        self, snapshot: Snapshot, hashes: list[int] | None = None
    ) -> list[str]:
        """Return the partition paths that may contain ``hashes``, or all run paths if omitted."""
        store, folders = snapshot.store, []
        for part, run in self._runs(snapshot).items():
            if hashes is None or not run["bits"]:
                folders.append(store.path(part))
            elif hashes:
                prefixes = ",".join(
                    {str(value % 2**64 >> 64 - run["bits"]) for value in hashes}
                )
                folders += filesystem.glob(
                    store.spark, f"{store.path(part)}/prefix={{{prefixes}}}"
                )
        return folders

    def _scan(self, snapshot: Snapshot, folders: list[str]) -> DataFrame:
        reader = snapshot.store.spark.read.schema(
            f"{self.schema}, key_hash bigint, sign bigint"
        )
        return reader.parquet(*folders, recursiveFileLookup=True)

    def _live(self, snapshot: Snapshot, records: DataFrame) -> DataFrame:
        if any(run["cancels"] for run in self._runs(snapshot).values()):
            records = _merge_signed_records(records).filter("sign > 0")
        return records.drop("key_hash", "sign")

    def _add_run(
        self, pending: PendingCommit, rows: DataFrame, sign: int, count: int | None
    ) -> None:
        if self.name not in pending:
            pending.create(self.name, self.schema)
        count = rows.count() if count is None else count
        if not count:
            return
        columns = self._scan(pending, []).columns[:-2]
        records = rows.selectExpr(
            *columns, f"{self._hash} AS key_hash", f"{sign}L AS sign"
        )
        self._write(pending, records, count, cancels=sign < 0)
        while parts_to_compact := self._crowded_level(pending):
            runs = [self._runs(pending)[part] for part in parts_to_compact]
            cancels = any(run["cancels"] for run in runs)
            records = self._scan(
                pending, [pending.store.path(part) for part in parts_to_compact]
            )
            pending.tables[self.name].forget(*parts_to_compact)
            count = sum(run["rows"] for run in runs)
            self._write(
                pending,
                _merge_signed_records(records) if cancels else records,
                count,
                cancels,
            )

    def _crowded_level(self, snapshot: Snapshot) -> list[str]:
        levels = defaultdict(list)
        for part, run in self._runs(snapshot).items():
            levels[
                run["rows"].bit_length() // (RUNS_PER_LEVEL - 1).bit_length()
            ].append(part)
        return next(
            (parts for parts in levels.values() if len(parts) >= RUNS_PER_LEVEL), []
        )

    def _write(
        self, pending: PendingCommit, records: DataFrame, count: int, cancels: bool
    ) -> None:
        prefix_bits = ((count - 1) // ROWS_PER_FOLDER).bit_length()
        prefix_expr = f"shiftrightunsigned(key_hash, 1) >> {63 - prefix_bits} AS prefix"
        # Rebalance so that a skewed partition can be written by multiple tasks.
        rebalanced = records.selectExpr("*", prefix_expr).hint("rebalance", "prefix")
        options = {
            "compression": "zstd",
            "parquet.bloom.filter.enabled#key_hash": "true",
            "parquet.bloom.filter.expected.ndv#key_hash": str(
                (count >> prefix_bits) + 1
            ),
            "parquet.bloom.filter.fpp#key_hash": "0.000001",
        }
        part = pending.new_part(self.name)
        writer = rebalanced.sortWithinPartitions("prefix", "key_hash").write.options(
            **options
        )
        writer.parquet(pending.store.path(part), partitionBy="prefix")
        pending.add_part(self.name, part, self.schema)
        self._runs(pending)[part] = {
            "rows": count,
            "bits": prefix_bits,
            "cancels": cancels,
        }


def _merge_signed_records(records: DataFrame) -> DataFrame:
    group_columns = [name for name in records.columns if name != "sign"]
    return (
        records.groupBy(*group_columns)
        .agg(expr("sum(sign) AS sign"))
        .filter("sign <> 0")
    )
