"""Vectorized text processing on flat NumPy arrays, avoiding Python loops over a batch's words."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Patterns that match a single word byte. Non-ASCII bytes always count as word bytes.
NON_WHITESPACE_PATTERN = rb"[^\x20\x09-\x0D]"
NON_PUNCTUATION_PATTERN = rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"

# A chunk's intermediate arrays use about 20 times as much memory as its text.
CHUNK_BYTES = 2 << 20

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
HASH_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def chunk_batches(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int = CHUNK_BYTES,
    max_rows: int = 1 << 16,
    columns: Sequence[str] = ("text",),
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about `max_bytes` of text in `columns`."""
    for batch in batches:
        sizes = sum(
            pc.binary_length(batch[name]).fill_null(0).to_numpy() for name in columns
        )
        split_points = (
            np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // max_bytes)) + 1
        )
        for start, stop in pairwise([0, *split_points.tolist(), len(batch)]):
            for offset in range(start, stop, max_rows):
                yield batch.slice(offset, min(max_rows, stop - offset))


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(values))


def search_sorted(
    keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up `queries` in the sorted, non-empty `keys` and return the indices and a match mask."""
    index = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    return index, keys[index] == queries


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array by splitting `values` at `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_column(table: pa.Table, column: str) -> np.ndarray:
    """Flatten a list column into a single NumPy array."""
    return pc.list_flatten(table[column]).to_numpy()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    mixed = values ^ (values >> 30)
    mixed *= HASH_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= HASH_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


class HashedWords:
    """A batch of texts tokenized into words, each ASCII-lowercased and hashed to 64 bits."""

    def __init__(self, texts: pa.Array, word_byte_pattern: bytes) -> None:
        data, bounds = to_utf8_buffers(texts)
        self.lowered = data.tobytes().lower()
        lookup_table = bytes(
            bool(re.fullmatch(word_byte_pattern, bytes([byte]))) for byte in range(256)
        )
        is_word_byte = np.frombuffer(self.lowered.translate(lookup_table), bool)
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        np.logical_and(is_word_byte[1:], is_word_byte[:-1], out=continues_word[1:-1])
        continues_word[bounds] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.lengths = (
            np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1 - self.starts
        )
        self.offsets = np.searchsorted(self.starts, bounds)
        self.counts = np.diff(self.offsets)
        self.hashes = self._hash()

    def _hash(self) -> np.ndarray:
        """Hash each word by summing the hashes of its 8-byte blocks."""
        blocks = np.ndarray(
            len(self.lowered), "<u8", self.lowered + bytes(8), strides=(1,)
        )

        def hash_blocks(starts: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
            bytes_left = bytes_left.view(np.uint64)
            return mix64(
                (blocks[starts] << (64 - 8 * np.minimum(bytes_left, 8)))
                + bytes_left * GOLDEN_RATIO_64
            )

        hashes = hash_blocks(self.starts, self.lengths)
        long_words = np.flatnonzero(self.lengths > 8)
        extra_blocks = (self.lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, extra_blocks)
        offsets = 8 * concat_ranges(np.ones_like(long_words), extra_blocks)
        extra_hashes = hash_blocks(
            self.starts[word_indices] + offsets, self.lengths[word_indices] - offsets
        )
        np.add.at(hashes, word_indices, extra_hashes)
        return hashes

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.offsets[1:], self.counts) - np.arange(len(self.hashes))

    def grams(self, n: int) -> np.ndarray:
        """Hash the n-gram starting at each word, truncated at the end of its text."""
        remaining = self.remaining()
        ngram_hashes = self.hashes.copy()
        for step in range(1, n):
            ngram_hashes *= GOLDEN_RATIO_64
            ngram_hashes[:-step] += self.hashes[step:] * (remaining[:-step] > step)
        return mix64(ngram_hashes)

    def spell(self, word_indices: np.ndarray) -> pa.Array:
        """Return the bytes of the words at the given indices, or null for negative indices."""
        unique_indices, inverse = np.unique(
            np.maximum(word_indices, 0), return_inverse=True
        )
        spans = zip(
            self.starts[unique_indices].tolist(), self.lengths[unique_indices].tolist()
        )
        words = pa.array(
            [self.lowered[start : start + length] for start, length in spans],
            pa.binary(),
        )
        return words.take(pa.array(inverse, mask=word_indices < 0))
