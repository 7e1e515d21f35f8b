"""Versioned Parquet tables with atomic multi-table commits.

A block's rows must become visible atomically, but Spark commits one directory at a time.
Each write therefore goes to a new directory (a "part"), and a manifest lists the active ones::

    <location>/data/<table>/<random>/    immutable Parquet files
    <location>/versions/<n>.json         manifest: each table's parts and the writer's progress

Readers use the highest version. A job that fails before publishing its manifest leaves no
visible changes. Files are never deleted, so a running reader keeps a consistent snapshot.
A store supports one writer at a time; a writer with a stale base version fails on commit.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass, field
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from chainframe.scratch import new_scratch_path
from chainframe.session import enable_skew_join_optimization, map_concurrently
from chainframe.sources import filesystem

# Frequent appends create many small parts; compact them once there are MAX_SMALL_PARTS.
SMALL_PART_BYTES = 128 << 20
MAX_SMALL_PARTS = 32


class ConcurrentCommitError(RuntimeError):
    """Another writer committed first. None of this commit's changes became visible."""


@dataclass
class Table:
    """Table metadata: the DDL schema and the size in bytes of each part, oldest first."""

    schema: str
    parts: dict[str, int] = field(default_factory=dict)
    # Logically deleted files, by part.
    dropped_files: dict[str, list[str]] = field(default_factory=dict)
    # Layout metadata by part, if this is a ``KeyedTable``.
    runs: dict[str, dict] = field(default_factory=dict)

    def forget(self, *parts: str) -> None:
        """Remove parts from the table's metadata."""
        for part in parts:
            for metadata in (self.parts, self.dropped_files, self.runs):
                metadata.pop(part, None)


@dataclass
class Snapshot:
    """A store's tables as of one version. Version 0 means the store does not exist yet."""

    store: "Store"
    version: int = 0
    tables: dict[str, Table] = field(default_factory=dict)
    progress: dict = field(default_factory=dict)

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def table(self, name: str) -> DataFrame:
        """Read a table as a DataFrame."""
        locations = self.locations(name)
        return self._read(self.tables[name].schema, locations)

    def locations(self, name: str) -> list[str]:
        """Return the directories and individual files that make up a table."""
        if name not in self:
            raise LookupError(f"there is no table {name!r} at {self.store.location}")
        return self._locations(self.tables[name], self.tables[name].parts)

    def _locations(self, table: Table, parts: Iterable[str]) -> list[str]:
        locations = []
        for part in parts:
            part_dir = self.store.path(part)
            if dropped := {
                part_dir + file for file in table.dropped_files.get(part, ())
            }:
                files = self._plain(self._read(table.schema, [part]).inputFiles())
                locations += sorted(set(files) - dropped)
            else:
                locations.append(part_dir)
        return locations

    def _plain(self, urls: Iterable[str]) -> list[str]:
        return [
            filesystem.to_qualified_uri(self.store.spark, unquote(url)) for url in urls
        ]

    def _read(self, schema: str, parts: list[str]) -> DataFrame:
        return self.store.spark.read.schema(schema).parquet(
            *map(self.store.path, parts)
        )


class PendingCommit(Snapshot):
    """An uncommitted store version. It reads its own writes; others see them after ``commit``."""

    def append(self, name: str, rows: DataFrame, **parquet_options: str) -> DataFrame:
        """Append rows to a table and return the written rows. The first write sets the schema."""
        part = self.new_part(name)
        # Ledger data is mostly hex strings, which Spark's default codec compresses poorly.
        filesystem.write_parquet(
            rows, self.store.path(part), compression="zstd", **parquet_options
        )
        schema = rows.schema.toDDL()
        self.add_part(name, part, schema)
        return self._read(schema, [part])

    def replace(self, name: str, rows: DataFrame, **parquet_options: str) -> DataFrame:
        """Overwrite a table with ``rows``, which may read from it. Return the written rows."""
        if name in self:
            self.tables[name] = Table(self.tables[name].schema)
        return self.append(name, rows, **parquet_options)

    def append_all(self, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Append to several tables concurrently and return the written rows by table name."""
        written_dfs = map_concurrently(
            self.store.spark, lambda item: self.append(*item), tables.items()
        )
        return dict(zip(tables, written_dfs))

    def replace_all(self, tables: dict[str, DataFrame]) -> None:
        """Overwrite several tables concurrently."""
        map_concurrently(
            self.store.spark, lambda item: self.replace(*item), tables.items()
        )

    def take_out_files(
        self, name: str, row_filter: Callable[[DataFrame], DataFrame]
    ) -> DataFrame | None:
        """Logically delete the files with rows matching ``row_filter``, for a copy-on-write update.

        Return all rows of those files for the caller to modify and append, or ``None`` if no file
        matches. Other files are unaffected.
        """
        table = self.tables[name]
        with_path_df = self.table(name).selectExpr("*", "_metadata.file_path AS _file")
        file_rows = row_filter(with_path_df).select("_file").distinct().collect()
        files = self._plain(file for (file,) in file_rows)
        for part in list(table.parts):
            part_dir = self.store.path(part)
            if part_dir in files:
                table.forget(part)
            elif part_files := [
                file[len(part_dir) :]
                for file in files
                if file.startswith(f"{part_dir}/")
            ]:
                table.dropped_files.setdefault(part, []).extend(part_files)
                if not self._locations(table, [part]):
                    table.forget(part)
        return self._read(table.schema, files) if files else None

    def create(self, name: str, schema: str) -> None:
        """Create an empty table, replacing any existing table with that name."""
        self.tables[name] = Table(schema)

    def drop(self, *names: str) -> None:
        """Drop tables from this version, if they exist."""
        for name in names:
            self.tables.pop(name, None)

    def attach(self, name: str, location: str, schema: str) -> None:
        """Register external Parquet data with a table. The data is never copied or modified."""
        self.add_part(
            name, filesystem.to_qualified_uri(self.store.spark, location), schema
        )

    def commit(self) -> Snapshot:
        """Atomically publish all writes together with the job's progress."""
        for name in self.tables:
            self._gather_small_parts(name)
        tables = {name: asdict(table) for name, table in self.tables.items()}
        manifest_json = json.dumps(
            {"tables": tables, "progress": self.progress}, indent=1
        )
        version = self.version + 1
        try:
            filesystem.write_text_atomically(
                self.store.spark, self.store.version_path(version), manifest_json
            )
        except FileExistsError as error:
            raise ConcurrentCommitError(
                f"{self.store.location} changed during this job"
            ) from error
        return Snapshot(self.store, version, self.tables, self.progress)

    def new_part(self, name: str) -> str:
        """Return a unique path for a new part of a table, relative to the store."""
        return f"data/{name}/{uuid.uuid4().hex}"

    def add_part(self, name: str, part: str, schema: str) -> None:
        """Register an already written part in a table's metadata."""
        size_bytes = filesystem.size_in_bytes(self.store.spark, self.store.path(part))
        self.tables.setdefault(name, Table(schema)).parts[part] = size_bytes

    def _gather_small_parts(self, name: str) -> None:
        # Skip the first part: it is the last full rewrite, whose sort order is worth preserving.
        table = self.tables[name]
        small_parts = [
            part
            for part in list(table.parts)[1:]
            if table.parts[part] < SMALL_PART_BYTES
        ]
        if len(small_parts) >= MAX_SMALL_PARTS and not table.runs:
            num_files = (
                1 + sum(table.parts[part] for part in small_parts) // SMALL_PART_BYTES
            )
            rows = self._read(table.schema, self._locations(table, small_parts))
            table.forget(*small_parts)
            self.append(name, rows.coalesce(num_files))


class Store:
    """A collection of versioned Parquet tables under one root location."""

    def __init__(self, spark: SparkSession, location: str):
        enable_skew_join_optimization(spark)
        self.spark = spark
        self.location = filesystem.to_qualified_uri(spark, location)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Store":
        """Create a store in the cluster's shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "store"))

    def latest(self) -> Snapshot:
        """Return the latest committed snapshot."""
        version = self._latest_version()
        if version == 0:
            return Snapshot(self)
        manifest = json.loads(
            filesystem.read_text(self.spark, self.version_path(version))
        )
        tables = {name: Table(**table) for name, table in manifest["tables"].items()}
        return Snapshot(self, version, tables, manifest["progress"])

    def begin(self) -> PendingCommit:
        """Begin a commit based on the latest version."""
        latest = self.latest()
        return PendingCommit(self, latest.version, latest.tables, latest.progress)

    def begin_anew(self) -> PendingCommit:
        """Begin a commit that drops all tables and resets the progress.

        This starts a new generation, so streams do not resume from their old checkpoints.
        """
        version = self._latest_version()
        return PendingCommit(self, version, progress={"generation": version + 1})

    def write(self, name: str, rows: DataFrame) -> Snapshot:
        """Overwrite one table with ``rows`` and commit."""
        pending = self.begin()
        pending.replace(name, rows)
        return pending.commit()

    def unused_folders(self) -> list[str]:
        """Return the directories that the latest version does not reference.

        These hold overwritten or uncommitted data, or stream checkpoints of earlier generations.
        They are safe to delete once all jobs that started earlier have finished.
        """
        latest = self.latest()
        referenced_dirs = {
            self.path(part) for table in latest.tables.values() for part in table.parts
        }
        referenced_dirs.add(self.checkpoint_folder(latest))
        patterns = (self.path(pattern) for pattern in ("data/*/*", "checkpoints/*"))
        existing_dirs = {
            path for glob in patterns for path in filesystem.glob(self.spark, glob)
        }
        return sorted(existing_dirs - referenced_dirs)

    def checkpoint_folder(self, snapshot: Snapshot) -> str:
        """Return the streaming checkpoint directory for the snapshot's generation."""
        return self.path(f"checkpoints/{snapshot.progress.get('generation', 0)}")

    def path(self, part: str) -> str:
        """Resolve a part to a full URI. Internal paths are relative so the store can be moved."""
        return part if ":/" in part else f"{self.location}/{part}"

    def version_path(self, version: int) -> str:
        """Return the path of a version's manifest."""
        return self.path(f"versions/{version:010d}.json")

    def _latest_version(self) -> int:
        # Versions are contiguous, so an exponential search avoids listing a large directory.
        def is_missing(version: int) -> bool:
            return not filesystem.exists(self.spark, self.version_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )
