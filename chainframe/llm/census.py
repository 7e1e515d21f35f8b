"""Compute corpus-wide aggregates per hash and return them to the documents containing that hash.

A corpus has about as many n-grams as words, too many to shuffle as rows, group and join back.
Instead, texts are hash-partitioned into blocks of bounded size. Each block pre-aggregates its
hashes and sends them as packed requests to the buckets that own them. Each bucket combines its
entries and responds in request order, so responses need no keys. This also limits skew: a hash
found in a third of all documents still costs only one entry per block.
"""

import math
from abc import ABC, abstractmethod

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chainframe.llm.arrays import pack_arrays, runs, unpack_arrays
from chainframe.llm.frames import settle
from chainframe.session import compute_task_count

BLOCK_BYTES = 4 << 20
_MIN_BLOCK_BYTES = 256 << 10
_MESSAGE_SCHEMA = "block int, bucket int, packed binary"


class HashAggregation(ABC):
    """Base class for per-hash aggregations, with pre-aggregate, combine and finalize steps."""

    # Dtype of the request entry for each hash. Entries in a bucket are combined by ``key``.
    entry: np.dtype
    # Dtype of the response for each hash.
    answer: np.dtype
    # Output schema of ``conclude``.
    schema: str
    # Estimated number of entries per word, used to choose the number of buckets.
    entries_per_word: float = 1.0

    @abstractmethod
    def ask(self, block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the block's sorted distinct 64-bit hashes and a request entry for each."""

    @abstractmethod
    def combine(self, entries: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Aggregate each run of entries with the same key into one response."""

    @abstractmethod
    def conclude(self, block: pa.Table, responses: np.ndarray) -> pa.Table:
        """Build the block's result from ``responses``, which are in request order."""


def run_hash_aggregation(
    aggregation: HashAggregation, texts_df: DataFrame, size_bytes: int
) -> DataFrame:
    """Run an aggregation over distinct rows totalling about ``size_bytes``. Reads them twice."""
    num_blocks = compute_task_count(
        texts_df.sparkSession, size_bytes, _MIN_BLOCK_BYTES, BLOCK_BYTES
    )
    num_buckets = math.ceil(num_blocks * aggregation.entries_per_word)
    blocked_df = texts_df.selectExpr(
        "*", f"CAST(pmod(xxhash64(*), {num_blocks}) AS INT) AS block"
    )
    responses_df = settle(
        blocked_df.groupBy("block")
        .applyInArrow(
            lambda block: _build_requests(aggregation, block, num_buckets),
            _MESSAGE_SCHEMA,
        )
        .groupBy("bucket")
        .applyInArrow(
            lambda messages: _answer_requests(aggregation, messages), _MESSAGE_SCHEMA
        )
    )
    return (
        blocked_df.groupBy("block")
        .cogroup(responses_df.groupBy("block"))
        .applyInArrow(
            lambda block, messages: _apply_responses(aggregation, block, messages),
            aggregation.schema,
        )
    )


def _build_requests(
    aggregation: HashAggregation, block: pa.Table, num_buckets: int
) -> pa.Table:
    hashes, entries = aggregation.ask(block)
    shift = np.uint64(32)
    bucket_ids = ((hashes >> shift) * np.uint64(num_buckets) >> shift).astype(np.int32)
    starts, counts = runs(bucket_ids)
    block_ids = pa.repeat(block["block"][0], len(starts))
    return pa.table(
        {
            "block": block_ids,
            "bucket": bucket_ids[starts],
            "packed": pack_arrays(entries, counts),
        }
    )


def _answer_requests(aggregation: HashAggregation, messages: pa.Table) -> pa.Table:
    entries, message_sizes = unpack_arrays(messages["packed"], aggregation.entry)
    keys = entries["key"].copy()
    order = np.argsort(keys)
    starts, counts = runs(keys[order])
    responses = np.empty(len(entries), aggregation.answer)
    responses[order] = np.repeat(
        aggregation.combine(entries.take(order), starts), counts
    )
    return messages.drop_columns("packed").append_column(
        "packed", pack_arrays(responses, message_sizes)
    )


def _apply_responses(
    aggregation: HashAggregation, block: pa.Table, messages: pa.Table
) -> pa.Table:
    responses, _ = unpack_arrays(
        messages.sort_by("bucket")["packed"], aggregation.answer
    )
    return aggregation.conclude(block, responses)
