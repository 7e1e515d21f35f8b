"""Merge-on-read store tables that support upserts and deletes by key."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from chainframe.sources.store import PendingCommit, Snapshot


@dataclass(frozen=True)
class MergedTable:
    """A merge-on-read table with one row per key.

    ``combine`` aggregates rows by key and preserves their columns. It must be associative and
    commutative, like sum and max, so that the result does not depend on how rows are batched.

    Rewriting the table for each new block would cost far more than the block itself, so changes
    are appended as deltas and merged on read. They are compacted once they reach ``pending_share``
    of the base size, which keeps the bytes written proportional to the changes.
    """

    name: str
    combine: Callable[[DataFrame], DataFrame]
    pending_share: float = 0.25

    @classmethod
    def of_aggregates(cls, name: str, key: str, **aggregates: str) -> "MergedTable":
        """Define a table whose non-key columns are each aggregated by ``sum``, ``min`` or ``max``."""

        def combine(df: DataFrame) -> DataFrame:
            return df.groupBy(key).agg(
                *(expr(f"{f}({c}) AS {c}") for c, f in aggregates.items())
            )

        return cls(name, combine)

    def read(self, snapshot: Snapshot) -> DataFrame:
        """Return the current rows, one per key."""
        df = snapshot.table(self.name)
        return self.combine(df) if len(snapshot.tables[self.name].parts) > 1 else df

    def merge(self, pending: PendingCommit, df: DataFrame) -> None:
        """Merge ``df`` into the table, creating the table if it does not exist."""
        if self.name in pending and self._rewrite_is_due(pending):
            pending.replace(
                self.name, self.combine(pending.table(self.name).unionByName(df))
            )
        else:
            pending.append(self.name, self.combine(df))

    def _rewrite_is_due(self, snapshot: Snapshot) -> bool:
        base_size, *delta_sizes = snapshot.tables[self.name].parts.values()
        return sum(delta_sizes) >= base_size * self.pending_share
