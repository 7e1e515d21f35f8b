"""Vectorized word tokenization and hashing that avoids creating a Python object per word."""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chainframe.llm.arrays import (
    GOLDEN_GAMMA,
    counts_to_offsets,
    mix,
    owners,
    pack_arrays,
    concat_ranges,
    runs,
    unpack_arrays,
)

SPACE = ord(" ")


def _build_translation_table(separators: bytes, fold_case: bool) -> bytes:
    table = bytes.maketrans(separators, b" " * len(separators))
    return table.lower() if fold_case else table


# Tokenization modes: byte translation tables that map separators to spaces and optionally
# lowercase A-Z.
CASE_SENSITIVE = _build_translation_table(string.whitespace.encode(), fold_case=False)
LOWER_CASE = _build_translation_table(string.whitespace.encode(), fold_case=True)
ALPHANUMERIC = _build_translation_table(
    bytes(b for b in range(128) if not chr(b).isalnum()), fold_case=True
)

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


class TokenizedTexts:
    """A batch of texts split into words, indexed consecutively across the batch.

    Word i is ``data[starts[i]:ends[i]]`` and is followed by a space. Text j has ``counts[j]``
    words and starts at word index ``bounds[j]`` and byte offset ``byte_bounds[j]``.
    """

    def __init__(
        self,
        texts: pa.Array | pa.ChunkedArray,
        translation_table: bytes = CASE_SENSITIVE,
    ):
        padded_texts = pc.binary_join_element_wise(
            pc.fill_null(texts, "").cast(pa.string()), "", " "
        )
        raw_bytes, byte_lengths = unpack_arrays(padded_texts, np.uint8)
        self.data = np.frombuffer(
            raw_bytes.tobytes().translate(translation_table) + b" " * 8, np.uint8
        )
        boundaries = np.flatnonzero(np.diff(self.data != SPACE, prepend=False))
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.byte_bounds = counts_to_offsets(byte_lengths)
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)
        self.counts = np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, processing eight bytes at a time."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        head_chunks = uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix(head_chunks + lengths.view(np.uint64) * GOLDEN_GAMMA)

        long_word_idx = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, tail_counts)
        offsets = 8 * concat_ranges(1, tail_counts)
        tail_chunks = uint64_view[self.starts[word_idx] + offsets]
        tail_chunks &= _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
        tail_hashes = mix(mix(tail_chunks) + offsets.view(np.uint64) * GOLDEN_GAMMA)
        hashes[long_word_idx] += np.add.reduceat(
            tail_hashes, counts_to_offsets(tail_counts)[:-1]
        )
        return hashes

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each ``width``-word window within a text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return owners(counts), concat_ranges(self.bounds[:-1], counts)

    def passages(self, span_starts: np.ndarray, span_lengths: np.ndarray) -> pa.Array:
        """Return the text of each span, given its first word index and its length in words."""
        byte_starts = self.starts[span_starts]
        byte_lengths = self.ends[span_starts + span_lengths - 1] - byte_starts
        return pack_arrays(
            self.data[concat_ranges(byte_starts, byte_lengths)], byte_lengths
        ).view(pa.string())

    def joined(self, keep_mask: np.ndarray) -> pa.Array:
        """Rebuild each text from the words selected by ``keep_mask``, joined with single spaces."""
        bounds = counts_to_offsets(keep_mask)[self.bounds]
        starts = self.starts[keep_mask]
        ends = self.ends[keep_mask] + 1
        ends[bounds[1:][np.diff(bounds) > 0] - 1] -= 1
        boundaries = np.column_stack([starts, ends]).ravel()
        run_lengths = np.diff(boundaries, prepend=0, append=len(self.data))
        byte_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 1, run_lengths)
        return pack_arrays(
            self.data[byte_mask], np.diff(counts_to_offsets(ends - starts)[bounds])
        ).view(pa.string())


def ngram_hashes(
    word_hashes: np.ndarray, offsets: range | list[int], seed: int = 0
) -> np.ndarray:
    """For each word, return a combined hash of the words at the given ascending offsets from it.

    Text boundaries are ignored, so callers should select the positions returned by
    ``TokenizedTexts.windows``.
    """
    padded = np.concatenate([word_hashes, np.zeros(offsets[-1], np.uint64)])
    multiplier = GOLDEN_GAMMA + np.uint64(2 * seed)
    combined = np.zeros(len(word_hashes), np.uint64)
    for offset in offsets:
        combined *= multiplier
        combined += padded[offset : offset + len(word_hashes)]
    return mix(combined)


def iter_batch_slices(texts: pa.Array, target_bytes: int = 1 << 19) -> Iterator[slice]:
    """Split a batch into slices of whole texts, about ``target_bytes`` each, to bound task memory."""
    byte_lengths = pc.fill_null(pc.binary_length(texts), 0).to_numpy()
    starts, counts = runs(counts_to_offsets(byte_lengths)[:-1] // target_bytes)
    return (
        slice(start, start + count)
        for start, count in zip(starts.tolist(), counts.tolist())
    )
