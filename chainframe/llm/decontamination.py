"""Detect benchmark contamination in training documents, allowing for word substitutions.

A *spaced seed* hashes the words at a mask's 1 positions and ignores those at its 0 positions. The
masks guarantee that a window within the substitution limit has at least one matching seed.
Benchmark and document seeds are joined, and each hit is verified against its surrounding words.

A Bloom filter of the benchmark seeds (at most 32 MB) drops nearly all corpus seeds before the join.
A benchmark that saturates the filter causes more false positives but does not change the result.

Benchmark items often share text, e.g. many questions about one passage. Each *site* (a seed plus
its context words) is therefore joined and verified once, regardless of how many items contain it.
"""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from chainframe.llm.arrays import counts_to_offsets, pack_arrays, unpack_arrays
from chainframe.llm.frames import (
    DOCUMENT_KEY,
    attach,
    key_columns,
    materialize_with_metrics,
)
from chainframe.llm.words import (
    ALPHANUMERIC,
    TokenizedTexts,
    ngram_hashes,
    iter_batch_slices,
)

# The Bloom filter has one 64-bit cell per seed, clamped to between 2^10 and 2^22 cells.
_FEWEST_CELL_BITS, _MOST_CELL_BITS = 10, 22
_PROBE_SHIFTS = (0, 6, 12, 18)
_SEEDS_PER_BATCH = 20_000

_SITE_ID_EXPR = "xxhash64(seed, context) AS site"


@dataclass(frozen=True)
class SpacedSeeds:
    """Overlap criteria and the seed masks that guarantee every overlap is found.

    An overlap is ``window`` aligned words with at most ``substitutions`` mismatches. Shorter items
    are compared over their full length, with the mismatch limit scaled proportionally and rounded
    down. Items under ``shortest_item`` words occur too often within sentences, so they only match
    whole lines or a whole text, and must match exactly.
    """

    masks: tuple[str, ...] = ("1111111", "111010111", "111010000111")
    window: int = 13
    substitutions: int = 2
    shortest_item: int = 8

    def __post_init__(self):
        placements = [
            {shift + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for mismatches in itertools.combinations(
            range(self.window), self.substitutions
        ):
            if not any(seed.isdisjoint(mismatches) for seed in placements):
                raise ValueError(f"the masks miss substitutions at {mismatches}")

    def allowance(self, n_words: int | np.ndarray) -> int | np.ndarray:
        """Return the number of substitutions allowed in an item shorter than the window."""
        return (n_words >= self.shortest_item) * (
            n_words * self.substitutions // self.window
        )


@dataclass(frozen=True)
class _SeedPattern:
    """A seed mask that applies to items of ``fewest`` to ``most`` words, inclusive."""

    mask: str
    fewest: int
    most: float
    whole_lines: bool = False


def _build_seed_patterns(seeds: SpacedSeeds) -> list[_SeedPattern]:
    """Build seed patterns that detect every overlap, for items of any length."""
    patterns = [_SeedPattern(mask, seeds.window, np.inf) for mask in seeds.masks]
    short_lengths = range(seeds.shortest_item, seeds.window)
    for max_substitutions, group in itertools.groupby(short_lengths, seeds.allowance):
        lengths = list(group)
        masks = _build_block_masks(lengths[0], max_substitutions)
        patterns += [_SeedPattern(mask, lengths[0], lengths[-1]) for mask in masks]
    exact_lengths = range(1, min(seeds.shortest_item, seeds.window))
    return patterns + [
        _SeedPattern("1" * n, n, n, whole_lines=True) for n in exact_lengths
    ]


def _build_block_masks(n_words: int, max_substitutions: int) -> list[str]:
    """Split words into ``max_substitutions + 3`` blocks and build a mask per 3-block subset."""
    n_blocks = min(max_substitutions + 3, n_words)
    masks = (
        "".join(
            "1" if i * n_blocks // n_words in blocks else "0" for i in range(n_words)
        )
        for blocks in itertools.combinations(
            range(n_blocks), n_blocks - max_substitutions
        )
    )
    return sorted({mask.strip("0") for mask in masks})


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


def find_benchmark_overlaps(
    documents: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return one row per document, ``benchmark`` item (``item_id``, ``text``) and alignment.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Each
    overlap spans ``n_words``, starting at ``first_word`` in the document and ``item_word`` in the
    item.
    """
    item_seeds_df, seed_filter = _build_benchmark_seeds(benchmark, seeds)
    return (
        _find_verified_hits(documents, item_seeds_df, seed_filter, seeds)
        .join(
            item_seeds_df.selectExpr(
                _SITE_ID_EXPR, "item_id", "position AS item_position"
            ),
            "site",
        )
        .groupBy(*DOCUMENT_KEY, "item_id", expr("position - item_position AS shift"))
        .agg(expr("min(first_word) AS first_word"), expr("max(end_word) AS end_word"))
        .selectExpr(
            *DOCUMENT_KEY,
            "item_id",
            "first_word",
            "first_word - shift AS item_word",
            "end_word - first_word AS n_words",
        )
    )


def flag_contamination(
    documents: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Add ``contaminated``, ``n_items`` (distinct matched IDs) and ``longest_overlap`` (in words).

    Null and blank texts never match, on either side. Documents and items with null IDs are handled
    like any other. If the benchmark is empty, no document is flagged.
    """
    stats_df = (
        find_benchmark_overlaps(documents, benchmark, seeds)
        .groupBy(*DOCUMENT_KEY)
        .agg(
            expr("count(DISTINCT struct(item_id)) AS n_items"),
            expr("max(n_words) AS longest_overlap"),
        )
    )
    flagged_df = attach(documents, stats_df).withColumn(
        "contaminated", col("n_items").isNotNull()
    )
    return flagged_df.withColumns(
        {c: coalesce(c, lit(0)) for c in ("n_items", "longest_overlap")}
    )


def decontaminate(
    documents: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return the uncontaminated rows unchanged, without generating document-item pairs."""
    hits_df = _find_verified_hits(
        documents, *_build_benchmark_seeds(benchmark, seeds), seeds
    )
    return attach(documents, hits_df.select(*DOCUMENT_KEY).distinct(), how="left_anti")


def _build_benchmark_seeds(
    benchmark: DataFrame, seeds: SpacedSeeds
) -> tuple[DataFrame, Broadcast]:
    """Return the benchmark's seed rows and a broadcast of their pattern IDs and Bloom filter."""
    items_df = benchmark.selectExpr(
        "CAST(item_id AS BIGINT) AS item_id", "text"
    ).distinct()
    item_seeds_df, (n_seeds, pattern_ids) = materialize_with_metrics(
        _extract_seed_rows(items_df, seeds), "count(*)", "collect_set(pattern)"
    )
    seed_filter = sorted(pattern_ids or []), _build_bloom_filter(item_seeds_df, n_seeds)
    return item_seeds_df, benchmark.sparkSession.sparkContext.broadcast(seed_filter)


def _find_verified_hits(
    documents: DataFrame,
    item_seeds_df: DataFrame,
    seed_filter: Broadcast,
    seeds: SpacedSeeds,
) -> DataFrame:
    """Return each ``position`` where a document overlaps a ``site``, with the overlap's span."""
    sites_df = item_seeds_df.selectExpr(
        "seed", "context AS item_context", _SITE_ID_EXPR
    ).distinct()
    doc_seeds_df = _extract_seed_rows(
        documents.selectExpr(*key_columns(), "text"), seeds, seed_filter
    )
    return doc_seeds_df.join(sites_df, "seed").mapInArrow(
        lambda batches: (_verify(batch, seeds) for batch in batches),
        "doc_id long, variant long, site long, position long, first_word long, end_word long",
    )


def _extract_seed_rows(
    df: DataFrame, seeds: SpacedSeeds, seed_filter: Broadcast | None = None
) -> DataFrame:
    """Return one row per seed, with its text's ID columns, its position and its context hashes.

    Benchmark items (no ``seed_filter``) use the patterns for their length. Documents use the
    patterns listed in ``seed_filter`` and keep only the seeds that pass its Bloom filter.
    """
    id_cols = [name for name in df.columns if name != "text"]
    patterns = _build_seed_patterns(seeds)

    def generate_seed_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pattern_ids, bloom_filter = (
            seed_filter.value if seed_filter else (range(len(patterns)), None)
        )
        needs_line_breaks = any(
            patterns[pattern_id].whole_lines for pattern_id in pattern_ids
        )
        for chunk in (
            batch[span]
            for batch in batches
            for span in iter_batch_slices(batch["text"])
        ):
            tokens = TokenizedTexts(chunk["text"], ALPHANUMERIC)
            word_hashes = tokens.hashes()
            is_break = (
                _find_line_breaks(chunk["text"], tokens) if needs_line_breaks else None
            )
            for pattern_id in pattern_ids:
                pattern = patterns[pattern_id]
                seed_hashes = ngram_hashes(
                    word_hashes, _mask_offsets(pattern.mask), seed=pattern_id
                )
                candidates = (
                    _probe_bloom_filter(seed_hashes, bloom_filter)
                    if seed_filter
                    else np.arange(len(seed_hashes))
                )
                for seed_start in np.array_split(
                    candidates, len(candidates) // _SEEDS_PER_BATCH + 1
                ):
                    text_idx = (
                        np.searchsorted(tokens.bounds, seed_start, side="right") - 1
                    )
                    seed_end = seed_start + len(pattern.mask)
                    is_valid = seed_end <= tokens.bounds[text_idx + 1]
                    if pattern.whole_lines:
                        is_valid &= is_break[seed_start] & is_break.take(
                            seed_end, mode="clip"
                        )
                    if not seed_filter:
                        n_words = tokens.counts[text_idx]
                        is_valid &= (pattern.fewest <= n_words) & (
                            n_words <= pattern.most
                        )
                    seed_start, text_idx = seed_start[is_valid], text_idx[is_valid]
                    text_start = tokens.bounds[text_idx]
                    text_end = tokens.bounds[text_idx + 1]
                    yield pa.record_batch(
                        {
                            **{name: chunk[name].take(text_idx) for name in id_cols},
                            "pattern": np.full(len(seed_start), pattern_id, np.int64),
                            "seed": seed_hashes[seed_start].view(np.int64),
                            "position": seed_start - text_start,
                            "context": _hash_contexts(
                                word_hashes,
                                seed_start,
                                text_start,
                                text_end,
                                seeds.window,
                            ),
                        }
                    )

    schema_fields = [
        f"{name} long" for name in [*id_cols, "pattern", "seed", "position"]
    ]
    return df.mapInArrow(
        generate_seed_batches, ", ".join([*schema_fields, "context binary"])
    )


def _find_line_breaks(texts: pa.Array, tokens: TokenizedTexts) -> np.ndarray:
    """Return a mask of the line or text boundaries before each word and after the last word."""
    data, sizes = unpack_arrays(texts.fill_null(""), np.uint8)
    newlines = np.flatnonzero((data == ord("\n")) | (data == ord("\r")))
    offsets = counts_to_offsets(sizes)
    text_idx = np.searchsorted(offsets, newlines, side="right") - 1
    is_break = np.zeros(len(tokens.starts) + 1, bool)
    is_break[tokens.bounds] = True
    is_break[
        np.searchsorted(
            tokens.starts, newlines - offsets[text_idx] + tokens.byte_bounds[text_idx]
        )
    ] = True
    return is_break


def _hash_contexts(
    word_hashes: np.ndarray,
    center: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
    radius: int,
) -> pa.Array:
    """Return 32-bit word hashes around each ``center``, zero-padded outside ``[start, end)``."""
    indices = center[:, None] + np.arange(-radius, radius)
    context = word_hashes.take(indices, mode="clip").astype(np.uint32) | np.uint32(1)
    context[(indices < start[:, None]) | (indices >= end[:, None])] = 0
    return pack_arrays(context.ravel(), np.full(len(center), 2 * radius))


def _build_bloom_filter(seeds_df: DataFrame, n_seeds: int) -> np.ndarray:
    """Build a blocked Bloom filter: a seed's high bits select a cell, its low bits four probes."""
    cell_bits = min(max(n_seeds.bit_length(), _FEWEST_CELL_BITS), _MOST_CELL_BITS)
    bits_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))" for shift in _PROBE_SHIFTS
    )
    nonzero_cells = (
        seeds_df.groupBy(expr(f"shiftrightunsigned(seed, {64 - cell_bits}) AS cell"))
        .agg(expr(f"bit_or({bits_expr}) AS bits"))
        .toArrow()
    )
    cells = np.zeros(1 << cell_bits, np.int64)
    cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return cells.view(np.uint64)


def _probe_bloom_filter(hashes: np.ndarray, bloom_filter: np.ndarray) -> np.ndarray:
    """Return the indices of the seed hashes that the Bloom filter may contain."""
    cells = bloom_filter.take(
        (hashes >> np.uint64(65 - len(bloom_filter).bit_length())).view(np.int64)
    )
    positions = np.arange(len(hashes))
    for shift in map(np.uint64, _PROBE_SHIFTS):
        matches = np.flatnonzero(
            cells >> (hashes >> shift & np.uint64(63)) & np.uint64(1)
        )
        positions = positions[matches]
        hashes = hashes[matches]
        cells = cells[matches]
    return positions


def _verify(hits: pa.RecordBatch, seeds: SpacedSeeds) -> pa.RecordBatch:
    """Return the seed hits whose context contains an overlap, with the overlap's start and end."""
    doc_context, item_context = (
        unpack_arrays(hits[name], np.uint32)[0].reshape(-1, 2 * seeds.window)
        for name in ("context", "item_context")
    )
    in_item = item_context != 0
    in_both = in_item & (doc_context != 0)
    is_equal = in_item & (doc_context == item_context)

    def rolling_sum(mask: np.ndarray) -> np.ndarray:
        return np.lib.stride_tricks.sliding_window_view(mask, seeds.window, axis=1).sum(
            axis=2
        )

    is_window_match = rolling_sum(is_equal) >= seeds.window - seeds.substitutions
    is_window_match &= rolling_sum(in_both) == seeds.window
    is_covered = (
        rolling_sum(np.pad(is_window_match, [(0, 0), (seeds.window - 1,) * 2])) > 0
    )
    # A context has fewer words than the window only when it contains the entire item.
    item_length = in_item.sum(axis=1)
    is_short_match = (item_length < seeds.window) & (in_both.sum(axis=1) == item_length)
    is_short_match &= is_equal.sum(axis=1) >= item_length - seeds.allowance(item_length)
    overlap_mask = is_equal & (is_covered | is_short_match[:, None])

    position = hits["position"].to_numpy()
    columns = {
        **{name: hits[name] for name in (*DOCUMENT_KEY, "site", "position")},
        "first_word": position - seeds.window + overlap_mask.argmax(axis=1),
        "end_word": position + seeds.window - overlap_mask[:, ::-1].argmax(axis=1),
    }
    return pa.record_batch(columns).filter(overlap_mask.any(axis=1))
