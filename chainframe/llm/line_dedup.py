"""Incremental cross-document line deduplication using only Spark SQL functions.

Texts are split on line feeds. Each line is normalized by trimming ASCII whitespace and lowercasing
A-Z, then identified by a 128-bit hash. A normalized line of at least ``min_chars`` code points that
occurs in at least ``min_documents`` documents is kept only in the one with the largest ``doc_id``.
"""

import itertools
import json
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, greatest

from chainframe.llm.frames import (
    DOCUMENT_KEY,
    attach,
    key_columns,
    materialize_with_metrics,
)
from chainframe.llm.sorted_runs import read_sorted_run, write_sorted_run
from chainframe.llm.text import lower_ascii, strip_ascii
from chainframe.operators.joins import lookup_join
from chainframe.scratch import new_scratch_path
from chainframe.session import compute_task_count
from chainframe.sources.filesystem import glob, write_text_atomically, read_text

# Kept low: batches only need to be roughly equal, and each task's quantile sketch grows with it.
_BOUNDARY_ACCURACY = 20

_HASH_COLUMNS = ("high", "low")
_INDEX_ENTRY_SCHEMA = "high bigint, low bigint, documents bigint, keeper bigint"
_LINES_EXPR = r"split(coalesce(text, ''), '\n')"


def dedup_lines(
    documents: DataFrame, min_chars: int = 20, min_documents: int = 3, batches: int = 4
) -> DataFrame:
    """Deduplicate lines across an entire corpus using a new ``LineIndex``.

    Replaces ``text`` with the retained lines and adds ``n_lines`` (the original line count) and
    ``n_dropped``. Null or empty text counts as one empty line. Documents are counted by distinct
    ``doc_id``, so duplicate rows count once, and rows with a null ID are neither counted nor
    deduplicated. The corpus is indexed in ``batches`` ID ranges, highest IDs first; the number of
    batches does not affect the result.
    """
    spark = documents.sparkSession
    fractions = ", ".join(str(i / batches) for i in range(batches))
    line_hashes, (line_count, min_doc_id, quantiles) = materialize_with_metrics(
        compute_line_hashes(documents, min_chars),
        "count(*)",
        "min(doc_id)",
        f"percentile_approx(doc_id, array({fractions}), {_BOUNDARY_ACCURACY})",
    )
    buckets = compute_task_count(spark, line_count, least=20_000, most=4_000_000)
    index = LineIndex(spark, new_scratch_path(spark, "lines"), min_documents, buckets)
    remaining = line_hashes
    for lower_bound in sorted({min_doc_id, *(quantiles or [])[1:]}, reverse=True):
        index.add(
            remaining.filter(f"doc_id >= {lower_bound}"),
            batch_name=f"from {lower_bound}",
        )
        remaining = line_hashes.filter(f"doc_id < {lower_bound}")
    return index.clean(documents, line_hashes)


def compute_line_hashes(documents: DataFrame, min_chars: int = 20) -> DataFrame:
    """Return the document key, line number and hash of normalized lines meeting ``min_chars``."""
    return (
        documents.filter("doc_id IS NOT NULL")
        .selectExpr(*key_columns(), f"{_LINES_EXPR} AS lines")
        .selectExpr(*DOCUMENT_KEY, "posexplode_outer(lines) AS (number, line)")
        .selectExpr(*DOCUMENT_KEY, "number", f"{strip_ascii('line')} AS line")
        .filter(f"length(left(line, {min_chars})) >= {min_chars}")
        .selectExpr(*DOCUMENT_KEY, "number", f"{lower_ascii('line')} AS key")
        .selectExpr(
            *DOCUMENT_KEY, "number", "xxhash64(key) AS high", "xxhash64(1, key) AS low"
        )
    )


class LineIndex:
    """LSM-style index of each line's document count and largest ``doc_id``, stored as sorted runs.

    Each batch is written as a level-0 run. Once a level has ``runs_per_level`` runs, they are
    compacted into one run at the next level, so write amplification is logarithmic. All runs use
    the same bucketing, so a batch is joined to them bucket by bucket and only the batch is shuffled.

    The index is stored in ``folder`` and supports a single writer. Reopening it resumes from the
    latest manifest with the original settings. Compacted runs remain on disk but are not read.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_documents: int = 3,
        buckets: int = 1024,
        runs_per_level: int = 4,
    ):
        if runs_per_level < 2:
            raise ValueError("runs_per_level must be at least 2")
        self._spark = spark
        self._folder = folder
        self._runs_per_level = runs_per_level
        self._state = dict(
            min_documents=min_documents, buckets=buckets, batches=[], runs=[]
        )
        if manifests := glob(spark, f"{folder}/manifest-*.json"):
            self._state = json.loads(read_text(spark, max(manifests)))

    @property
    def levels(self) -> list[int]:
        """The level of each active run, oldest first."""
        return [run["level"] for run in self._state["runs"]]

    def add(self, line_hashes: DataFrame, batch_name: str) -> None:
        """Index a batch of ``compute_line_hashes`` output.

        Batches may arrive in any order but must not share documents. The call is idempotent per
        ``batch_name``, so an interrupted job can safely be rerun.
        """
        if batch_name in self._state["batches"]:
            return
        runs = [*self._state["runs"], self._write(self.news(line_hashes), level=0)]
        for level in itertools.count():
            level_runs = [run for run in runs if run["level"] == level]
            if len(level_runs) < self._runs_per_level:
                break
            higher_level_runs = [run for run in runs if run["level"] > level]
            runs = [*higher_level_runs, self._write(self._merge(level_runs), level + 1)]
        state = {
            **self._state,
            "batches": [*self._state["batches"], batch_name],
            "runs": runs,
        }
        manifest_path = f"{self._folder}/manifest-{len(state['batches']):08d}.json"
        write_text_atomically(self._spark, manifest_path, json.dumps(state))
        self._state = state

    def news(self, line_hashes: DataFrame) -> DataFrame:
        """Aggregate a batch into the index entries that need to be written.

        Skips lines that an existing run already records as duplicates with a larger ``keeper``.
        """
        entries = (
            line_hashes.groupBy(*_HASH_COLUMNS)
            .agg(
                expr("count(DISTINCT doc_id) AS documents"),
                expr("max(doc_id) AS keeper"),
            )
            .alias("batch")
        )
        if not self._state["runs"]:
            return entries.repartition(self._state["buckets"], *_HASH_COLUMNS)
        # Computed join keys make Spark shuffle only the batch, to match the runs' bucketing.
        same_hash = " AND ".join(
            f"greatest(batch.{k}, batch.{k}) = run.{k}" for k in _HASH_COLUMNS
        )
        is_superseded = expr(f"{same_hash} AND batch.keeper < run.keeper")
        for run in self._state["runs"]:
            duplicates = self._shared(self._read(run)).alias("run")
            entries = entries.join(duplicates.hint("merge"), is_superseded, "left_anti")
        return entries

    def clean(self, documents: DataFrame, line_hashes: DataFrame) -> DataFrame:
        """Remove the duplicate lines indexed so far from ``documents``, given their line hashes."""
        duplicates = self._shared(self._merge(self._state["runs"]))
        dropped_lines = (
            lookup_join(line_hashes, duplicates, _HASH_COLUMNS, "inner")
            .filter("doc_id <> keeper")
            .groupBy(*DOCUMENT_KEY)
            .agg(expr("collect_set(number) AS n_dropped"))
        )
        # n_lines and n_dropped initially hold the arrays they count, avoiding temporary columns.
        kept_indices = (
            "array_except(sequence(0, size(n_lines) - 1), coalesce(n_dropped, array()))"
        )
        return (
            attach(documents, dropped_lines, extra_bytes="16 + 4 * size(n_dropped)")
            .withColumn("n_lines", expr(_LINES_EXPR))
            .withColumns(
                {
                    "text": expr(
                        rf"array_join(transform({kept_indices}, i -> n_lines[i]), '\n')"
                    ),
                    "n_lines": expr("CAST(size(n_lines) AS BIGINT)"),
                    "n_dropped": expr("coalesce(array_size(n_dropped), 0L)"),
                }
            )
        )

    def _shared(self, entries: DataFrame) -> DataFrame:
        return entries.filter(f"documents >= {self._state['min_documents']}")

    def _merge(self, runs: list[dict]) -> DataFrame:
        if not runs:
            raise ValueError("the index holds no batch yet")
        if len(runs) == 1:
            return self._read(runs[0])
        # Spark 4.1 plans a union of bucketed Parquet scans as bucketed but does not execute it that
        # way, which would leave entries unmerged. Computed keys stop it relying on the bucketing.
        return (
            reduce(DataFrame.union, map(self._read, runs))
            .withColumns({key: greatest(key, key) for key in _HASH_COLUMNS})
            .repartition(self._state["buckets"], *_HASH_COLUMNS)
            .groupBy(*_HASH_COLUMNS)
            .agg(expr("sum(documents) AS documents"), expr("max(keeper) AS keeper"))
        )

    def _write(self, entries: DataFrame, level: int) -> dict:
        name = f"level{level}-{uuid.uuid4().hex}"
        write_sorted_run(
            entries, f"{self._folder}/{name}", _HASH_COLUMNS, self._state["buckets"]
        )
        return {"name": name, "level": level}

    def _read(self, run: dict) -> DataFrame:
        run_path = f"{self._folder}/{run['name']}"
        return read_sorted_run(
            self._spark,
            run_path,
            _INDEX_ENTRY_SCHEMA,
            _HASH_COLUMNS,
            self._state["buckets"],
        )
