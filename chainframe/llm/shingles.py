"""Compute each document's word shingle set and its prefix, ordered by corpus-wide frequency."""

from fractions import Fraction

import numpy as np
import pyarrow as pa

from chainframe.llm.arrays import (
    counts_to_offsets,
    lists,
    mix,
    pack_arrays,
    concat_ranges,
    runs,
)
from chainframe.llm.census import HashAggregation
from chainframe.llm.words import LOWER_CASE, TokenizedTexts, ngram_hashes

# Number of hash partitions used to count the shingles that follow each prefix shingle.
SUFFIX_PARTS = 16


class PrefixFilter(HashAggregation):
    """Compute each shingle's document frequency and order every shingle set rarest first.

    Two sets whose similarity reaches ``threshold`` share a shingle among the first
    ``n - ceil(threshold * n) + 1`` of each. A shingle unique to one document counts toward that
    length but can never match, so it is omitted from ``prefix``. Most documents end up with an
    empty prefix and are pruned here; the rest keep their sorted ``shingles``. ``set_id`` is a
    128-bit digest of the set.

    Shingles are counted by their bucket plus 32 more hash bits. A rare collision inflates a count
    equally for all documents, so the ordering stays consistent and the join stays exact.
    """

    entry = np.dtype([("key", "u4"), ("documents", "u2")])
    answer = np.dtype("u4")
    schema = (
        "doc_id long, variant long, set_id binary, size long, shingles binary,"
        " prefix array<struct<shingle: long, position: long, suffix: array<int>>>"
    )

    def __init__(self, shingle_words: int, threshold: Fraction):
        self.shingle_words = shingle_words
        self.threshold = threshold

    def ask(self, block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        _, shingles = self._memberships(block)
        starts, counts = runs(shingles)
        columns = [shingles[starts].astype(np.uint32), np.minimum(counts, 0xFFFF)]
        return shingles[starts], np.rec.fromarrays(columns, self.entry)

    def combine(self, entries: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return np.add.reduceat(entries["documents"].astype(np.int64), starts).clip(
            0, 0xFFFFFFFF
        )

    def conclude(self, block: pa.Table, aggregates: np.ndarray) -> pa.Table:
        num_rows = block.num_rows
        text_idx, shingles = self._memberships(block)
        doc_freq = np.repeat(aggregates, runs(shingles)[1])
        set_sizes = np.bincount(text_idx, minlength=num_rows)
        digests = np.zeros((2, num_rows), np.uint64)
        np.add.at(digests[0], text_idx, shingles)
        np.add.at(digests[1], text_idx, mix(shingles))

        unique_counts = np.bincount(text_idx[doc_freq == 1], minlength=num_rows)
        min_overlap = -(
            -set_sizes * self.threshold.numerator // self.threshold.denominator
        )
        prefix_lengths = np.clip(
            set_sizes - min_overlap + 1 - unique_counts, 0, set_sizes
        )
        candidate_idx = np.flatnonzero(prefix_lengths[text_idx])
        candidate_idx = candidate_idx[
            np.argsort(text_idx[candidate_idx], kind="stable")
        ]
        text_idx = text_idx[candidate_idx]
        shingles = shingles[candidate_idx]
        doc_freq = doc_freq[candidate_idx]

        shared_idx = np.flatnonzero(doc_freq > 1)
        shared_idx = shared_idx[
            np.argsort(text_idx[shared_idx] << 32 | doc_freq[shared_idx], kind="stable")
        ]
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "variant": block["variant"],
                "set_id": pack_arrays(digests.T.ravel(), np.full(num_rows, 2)),
                "size": set_sizes,
                "shingles": pack_arrays(
                    shingles, np.bincount(text_idx, minlength=num_rows)
                ),
                "prefix": _build_prefixes(
                    text_idx[shared_idx],
                    shingles[shared_idx],
                    unique_counts,
                    prefix_lengths,
                ),
            }
        )

    def _memberships(self, block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (text index, shingle) pairs, sorted by shingle."""
        words = TokenizedTexts(block["text"], LOWER_CASE)
        word_hashes = words.hashes()
        text_idx, window_starts = words.windows(self.shingle_words)
        text_idx_parts = [text_idx]
        shingles = [ngram_hashes(word_hashes, range(self.shingle_words))[window_starts]]
        for word_count in range(1, self.shingle_words):
            short_idx = np.flatnonzero(words.counts == word_count)
            short_hashes = word_hashes[
                concat_ranges(words.bounds[short_idx], words.counts[short_idx])
            ]
            text_idx_parts.append(short_idx)
            shingles.append(ngram_hashes(short_hashes, range(word_count))[::word_count])
        text_idx = np.concatenate(text_idx_parts)
        shingles = np.concatenate(shingles)
        order = np.argsort(shingles, kind="stable")
        text_idx = text_idx[order]
        shingles = shingles[order]
        distinct_idx, _ = runs(text_idx, shingles)
        return text_idx[distinct_idx], shingles[distinct_idx]


def _build_prefixes(
    text_idx: np.ndarray,
    shingles: np.ndarray,
    unique_counts: np.ndarray,
    prefix_lengths: np.ndarray,
) -> pa.Array:
    """Return each text's first ``prefix_lengths`` shingles with positions and suffix counts."""
    num_rows = len(prefix_lengths)
    partition_ids = (shingles % np.uint64(SUFFIX_PARTS)).astype(np.int64)
    totals = np.bincount(
        text_idx * SUFFIX_PARTS + partition_ids, minlength=num_rows * SUFFIX_PARTS
    )
    totals = totals.reshape(num_rows, SUFFIX_PARTS).astype(np.int32)
    prefix_idx = concat_ranges(
        counts_to_offsets(totals.sum(axis=1))[:-1], prefix_lengths
    )
    cum_counts = np.zeros((len(prefix_idx) + 1, SUFFIX_PARTS), np.int32)
    np.cumsum(
        partition_ids[prefix_idx, None] == np.arange(SUFFIX_PARTS),
        axis=0,
        out=cum_counts[1:],
    )
    suffix_counts = (totals + cum_counts[counts_to_offsets(prefix_lengths)[:-1]])[
        text_idx[prefix_idx]
    ] - cum_counts[1:]
    fields = {
        "shingle": shingles[prefix_idx].view(np.int64),
        "position": concat_ranges(unique_counts, prefix_lengths),
        "suffix": lists(suffix_counts.ravel(), np.full(len(prefix_idx), SUFFIX_PARTS)),
    }
    return lists(
        pa.StructArray.from_arrays(list(fields.values()), list(fields)), prefix_lengths
    )
