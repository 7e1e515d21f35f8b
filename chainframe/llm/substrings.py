"""Deduplicate substrings by removing long word spans that also occur in an earlier document.

The corpus is matched against itself, so streaming all of it through every reference shard would be
quadratic. Each window of words is therefore routed to a single shard:

1. A window's *anchor* (its minimizer) is the smallest hash among its shorter n-grams, so equal
   windows have equal anchors. A hash aggregation finds the earliest document for every anchor that
   occurs in at least two documents.
2. That document's passages around those anchors go into a reference shard, which is indexed by a
   suffix automaton. Passages from later documents are streamed through it, and their matching
   statistics give the spans to remove.
3. A window missing from its anchor's earliest document may still occur in another one. These
   unmatched windows are retried, now anchored on all their words, until none remain, so no
   duplicate is missed.

The automata with the most streamed text are broadcast, up to a fixed word budget. The other shards
are co-located with their passages by a shuffle, and a hot shard is replicated across as many tasks
as it needs.
"""

import itertools
import pickle
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, desc, expr

from chainframe.llm.arrays import lists, owners, concat_ranges, runs
from chainframe.llm.automaton import SuffixAutomaton
from chainframe.llm.census import HashAggregation, run_hash_aggregation
from chainframe.llm.frames import (
    DOCUMENT_KEY,
    attach,
    distinct_documents,
    key_columns,
    settle,
    materialize_with_metrics,
)
from chainframe.llm.words import TokenizedTexts, ngram_hashes, iter_batch_slices

# Split streamed passages into chunks of this many windows so they finish at about the same time.
_WINDOWS_PER_CHUNK = 128

_PASSAGE_SCHEMA = (
    "doc_id long, variant long, first_word long, n_words long, text string"
)
_CLEANED_FIELDS = {
    "n_words": "long",
    "n_removed": "long",
    "removed_spans": "array<struct<first_word: long, n_words: long>>",
    "text": "string",
}


def remove_repeated_spans(
    documents: DataFrame,
    min_words: int = 50,
    shard_words: int = 50_000,
    broadcast_words: int = 1_000_000,
    streamed_words_per_task: int = 1_000_000,
) -> DataFrame:
    """Remove each span of at least ``min_words`` words that also occurs under a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared exactly. ``text`` is replaced by the remaining
    words joined with single spaces. Adds ``n_words`` (before removal), ``n_removed`` and the
    maximal ``removed_spans``. Matching uses the original input, and repeats within a single
    document are kept.

    Null or blank text becomes an empty string. Rows with the same id are not deduplicated against
    each other, and rows with a null id are excluded from matching. The last three arguments only
    tune performance (an automaton uses at most 68 bytes per word) and never change the result.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    distinct_df, pending_bytes = distinct_documents(
        documents.select("doc_id", "text").dropna()
    )
    pending_df = distinct_df.selectExpr(*key_columns(), "0L AS first_word", "text")
    matched_dfs = []
    for attempt in itertools.count():
        anchor_words = min_words if attempt else max(min_words // 2, 1)
        passages, (reference_words,) = materialize_with_metrics(
            run_hash_aggregation(
                _SharedPassages(min_words, anchor_words, seed=attempt),
                pending_df,
                pending_bytes,
            ),
            "sum(if(doc_id = owner, n_words, 0))",
        )
        num_shards = reference_words // shard_words + 1
        sharded_df = passages.selectExpr(
            "*", f"pmod(xxhash64(owner), {num_shards}) AS shard"
        )
        result_df, (pending_bytes,) = materialize_with_metrics(
            _match_streamed_passages(
                sharded_df, min_words, broadcast_words, streamed_words_per_task
            ),
            "sum(octet_length(text) + 64L)",
        )
        matched_dfs.append(result_df.filter("text IS NULL"))
        pending_df = result_df.filter("text IS NOT NULL").drop("n_words")
        if not pending_bytes:
            break

    spans = (
        reduce(DataFrame.union, matched_dfs)
        .groupBy(*DOCUMENT_KEY)
        .agg(expr("collect_list(struct(first_word, n_words)) AS removed_spans"))
    )
    remove_spans_udf = arrow_udf(
        _remove_spans,
        ", ".join(f"{name} {dtype}" for name, dtype in _CLEANED_FIELDS.items()),
    )
    return (
        attach(documents, spans, extra_bytes="32 * size(removed_spans)")
        .withColumn("text", remove_spans_udf("text", "removed_spans"))
        .withColumns({name: col("text")[name] for name in _CLEANED_FIELDS})
    )


class _SharedPassages(HashAggregation):
    """Find passages whose anchors occur in multiple documents; ``owner`` is the earliest one."""

    entry = np.dtype([("key", "u8"), ("first", "i8"), ("shared", "?")])
    answer = np.dtype([("first", "i8"), ("shared", "?")])
    schema = f"{_PASSAGE_SCHEMA}, owner long"

    def __init__(self, width: int, anchor_words: int, seed: int):
        self.width = width
        self.anchor_words = anchor_words
        self.seed = seed
        self.entries_per_word = 2 / (width - anchor_words + 2)

    def ask(self, block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        text_idx, _, anchors = self._anchored_windows(TokenizedTexts(block["text"]))
        run_starts, _ = runs(text_idx, anchors)
        run_starts = run_starts[np.argsort(anchors[run_starts])]
        anchors = anchors[run_starts]
        doc_ids = block["doc_id"].to_numpy()[text_idx[run_starts]]
        starts, _ = runs(anchors)
        min_doc_ids = np.minimum.reduceat(doc_ids, starts)
        is_shared = np.maximum.reduceat(doc_ids, starts) > min_doc_ids
        return anchors[starts], np.rec.fromarrays(
            [anchors[starts], min_doc_ids, is_shared], self.entry
        )

    def combine(self, entries: np.ndarray, starts: np.ndarray) -> np.ndarray:
        min_doc_ids = np.minimum.reduceat(entries["first"], starts)
        is_shared = np.maximum.reduceat(entries["first"], starts) > min_doc_ids
        is_shared |= np.logical_or.reduceat(entries["shared"], starts)
        # Most anchors are not shared, so zero out their ids to improve compression.
        return np.rec.fromarrays([min_doc_ids * is_shared, is_shared], self.answer)

    def conclude(self, block: pa.Table, aggregates: np.ndarray) -> pa.Table:
        words = TokenizedTexts(block["text"])
        text_idx, window_starts, anchors = self._anchored_windows(words)
        starts, counts = runs(text_idx, anchors)
        aggregates = aggregates[np.unique(anchors[starts], return_inverse=True)[1]]
        is_shared = aggregates["shared"]
        shared_idx = concat_ranges(starts[is_shared], counts[is_shared])
        text_idx = text_idx[shared_idx]
        window_starts = window_starts[shared_idx]
        owner_ids = np.repeat(aggregates["first"][is_shared], counts[is_shared])
        is_streamed = owner_ids != block["doc_id"].to_numpy()[text_idx]
        chunk_ids = is_streamed * (
            (window_starts - words.bounds[text_idx]) // _WINDOWS_PER_CHUNK
        )
        starts, counts = runs(
            text_idx,
            owner_ids,
            chunk_ids,
            window_starts - np.arange(len(window_starts)),
        )
        span_starts = window_starts[starts]
        span_lengths = counts + self.width - 1
        location_columns = _span_location_columns(
            block, words, text_idx[starts], span_starts, span_lengths
        )
        return pa.table(
            {
                **location_columns,
                "text": words.passages(span_starts, span_lengths),
                "owner": owner_ids[starts],
            }
        )

    def _anchored_windows(
        self, words: TokenizedTexts
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        min_hashes = ngram_hashes(words.hashes(), range(self.anchor_words), self.seed)
        ngrams_per_window = self.width - self.anchor_words + 1
        covered = 1
        while covered < ngrams_per_window:
            step = min(covered, ngrams_per_window - covered)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered += step
        text_idx, window_starts = words.windows(self.width)
        # Byte-swap to avoid skew: minima cluster near zero, and the aggregation buckets by high bits.
        return text_idx, window_starts, min_hashes[window_starts].byteswap()


def _span_location_columns(
    table: pa.Table,
    words: TokenizedTexts,
    text_idx: np.ndarray,
    span_starts: np.ndarray,
    span_lengths: np.ndarray,
) -> dict:
    """Return the document key, word offset and length columns for the given spans of ``words``."""
    return {
        **{name: table[name].take(text_idx) for name in DOCUMENT_KEY},
        "first_word": table["first_word"].to_numpy()[text_idx]
        + span_starts
        - words.bounds[text_idx],
        "n_words": span_lengths,
    }


def _match_streamed_passages(
    passages: DataFrame, width: int, broadcast_words: int, words_per_task: int
) -> DataFrame:
    """Split later documents' passages into matched spans (null text) and unmatched passages."""
    reference_df = passages.filter("doc_id = owner")
    streamed_df = passages.filter("doc_id <> owner")
    shard_stats = settle(
        passages.groupBy("shard").agg(
            expr("sum(if(doc_id = owner, n_words, 0)) AS held"),
            expr("sum(if(doc_id = owner, 0, n_words)) AS demand"),
        )
    )
    hot_shards = (
        shard_stats.filter(f"held <= {broadcast_words}")
        .orderBy(desc("demand"))
        .take(256)
    )
    running_totals = itertools.accumulate(row.held for row in hot_shards)
    broadcast_shards = [
        row.shard
        for row, total in zip(hot_shards, running_totals)
        if total <= broadcast_words
    ]
    is_broadcast = col("shard").isin(broadcast_shards)
    salt_counts = shard_stats.selectExpr(
        "shard", f"ceil(demand / {words_per_task}) AS lanes"
    ).filter("lanes > 1")
    return _match_by_broadcast(
        reference_df.filter(is_broadcast), streamed_df.filter(is_broadcast), width
    ).union(
        _match_by_shuffle(
            attach(passages.filter(~is_broadcast), salt_counts, {"shard": "shard"}),
            width,
        )
    )


def _match_by_broadcast(
    reference_df: DataFrame, streamed_df: DataFrame, width: int
) -> DataFrame:
    def build_automaton(table: pa.Table) -> pa.Table:
        automaton, doc_ids = _index(table)
        serialized = pickle.dumps((tuple(automaton), doc_ids))
        return pa.table({"shard": table["shard"][:1], "arrays": [serialized]})

    automata_df = reference_df.groupBy("shard").applyInArrow(
        build_automaton, "shard long, arrays binary"
    )
    automata = reference_df.sparkSession.sparkContext.broadcast(
        dict(automata_df.collect())
    )

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, count in zip(*runs(batch["shard"].to_numpy())):
                table = pa.table(batch.slice(start, count))
                arrays, doc_ids = pickle.loads(
                    automata.value[table["shard"][0].as_py()]
                )
                yield from _match_passages(
                    SuffixAutomaton(*arrays), doc_ids, table, width
                ).to_batches()

    return streamed_df.sortWithinPartitions("shard").mapInArrow(
        match_partition, _PASSAGE_SCHEMA
    )


def _match_by_shuffle(passages: DataFrame, width: int) -> DataFrame:
    def match_group(table: pa.Table) -> pa.Table:
        is_reference = table["doc_id"].to_numpy() == table["owner"].to_numpy()
        return _match_passages(
            *_index(table.filter(is_reference)), table.filter(~is_reference), width
        )

    all_salts = "sequence(0, coalesce(lanes, 1) - 1)"
    hashed_salt = (
        "array(pmod(xxhash64(doc_id, variant, first_word), coalesce(lanes, 1)))"
    )
    return (
        passages.selectExpr(
            "*", f"explode(if(doc_id = owner, {all_salts}, {hashed_salt})) AS lane"
        )
        .groupBy("shard", "lane")
        .applyInArrow(match_group, _PASSAGE_SCHEMA)
    )


def _index(reference: pa.Table) -> tuple[SuffixAutomaton, np.ndarray]:
    """Return a shard's suffix automaton and the ``doc_id`` of each passage, in ascending order."""
    reference = reference.sort_by("doc_id")
    words = TokenizedTexts(reference["text"])
    return (
        SuffixAutomaton.build(words.hashes(), words.counts),
        reference["doc_id"].to_numpy(),
    )


def _match_passages(
    automaton: SuffixAutomaton, doc_ids: np.ndarray, table: pa.Table, width: int
) -> pa.Table:
    words = TokenizedTexts(table["text"])
    match_lengths, states = automaton.matching_statistics(words.hashes(), words.counts)
    text_idx, window_starts = words.windows(width)
    last_word_idx = window_starts + width - 1
    earliest_doc_ids = doc_ids[automaton.first_passages(states[last_word_idx], width)]
    is_matched = (match_lengths[last_word_idx] >= width) & (
        earliest_doc_ids < table["doc_id"].to_numpy()[text_idx]
    )
    starts, counts = runs(text_idx, is_matched)
    span_starts = window_starts[starts]
    span_lengths = counts + width - 1
    is_matched = is_matched[starts]
    unmatched_texts = words.passages(
        span_starts[~is_matched], span_lengths[~is_matched]
    )
    texts = unmatched_texts.take(pa.array(np.cumsum(~is_matched) - 1, mask=is_matched))
    return pa.table(
        {
            **_span_location_columns(
                table, words, text_idx[starts], span_starts, span_lengths
            ),
            "text": texts,
        }
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [
            _remove_spans_from_chunk(texts[chunk], spans[chunk])
            for chunk in iter_batch_slices(texts)
        ]
    )


def _remove_spans_from_chunk(texts: pa.Array, spans: pa.Array) -> pa.Array:
    words = TokenizedTexts(texts)
    num_words = len(words.starts)
    span_starts, span_lengths = (
        field.to_numpy() for field in spans.flatten().flatten()
    )
    span_starts = span_starts + np.repeat(
        words.bounds[:-1], spans.value_lengths().fill_null(0).to_numpy()
    )
    start_counts, end_counts = (
        np.bincount(edges, minlength=num_words + 1)
        for edges in (span_starts, span_starts + span_lengths)
    )
    is_removed = np.cumsum(start_counts - end_counts)[:num_words] > 0

    removed_idx = np.flatnonzero(is_removed)
    text_idx = owners(words.counts)[removed_idx]
    starts, counts = runs(text_idx, removed_idx - np.arange(len(removed_idx)))
    merged_spans = pa.StructArray.from_arrays(
        [removed_idx[starts] - words.bounds[text_idx[starts]], counts],
        ["first_word", "n_words"],
    )
    columns = [
        words.counts,
        np.bincount(text_idx, minlength=len(texts)),
        lists(merged_spans, np.bincount(text_idx[starts], minlength=len(texts))),
        words.joined(~is_removed),
    ]
    return pa.StructArray.from_arrays(columns, list(_CLEANED_FIELDS))
