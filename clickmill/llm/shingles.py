"""Compute digests, prefix filters and segments for the shingle (word n-gram) sets of a corpus.

Within a task, a *posting* is an integer that packs a 52-bit shingle hash followed by the index of
its document in the chunk. Postings are shuffled as arrays to avoid one shuffle row per posting.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from clickmill.llm.arrays import (
    NON_WHITESPACE_PATTERN,
    HashedWords,
    chunk_batches,
    flatten_column,
    to_list_array,
    mix64,
    concat_ranges,
    find_runs,
)
from clickmill.llm.frames import document_key, text_hash

OWNER_BITS = 12
OWNER_MASK = (1 << OWNER_BITS) - 1

SIGNATURE_WORDS = 4

# Target number of postings per hash range when counting shingles.
POSTINGS_PER_RANGE = 1 << 20

# Each row is a shingle frequency request, a response, or chunk metadata (`digests` and `sizes`).
TALLY = pa.schema(
    {
        "range": pa.int64(),
        "chunk": pa.int64(),
        "postings": pa.list_(pa.int64()),
        "counts": pa.list_(pa.int32()),
        "digests": pa.list_(pa.binary()),
        "sizes": pa.list_(pa.int64()),
    }
)


class ShingleSets:
    """Distinct shingles per text in a chunk. A text shorter than `shingle_words` is one shingle."""

    def __init__(self, texts: pa.Array, shingle_words: int) -> None:
        words = HashedWords(texts, NON_WHITESPACE_PATTERN)
        is_shingle = words.remaining() >= shingle_words
        is_shingle[words.offsets[:-1][words.counts > 0]] = True
        hashes = words.grams(shingle_words).view(np.int64) & ~OWNER_MASK
        postings = np.sort((hashes | words.owners())[is_shingle])
        self.postings = postings[find_runs(postings)[0]]
        self.shingles, self.owners = (
            self.postings & ~OWNER_MASK,
            self.postings & OWNER_MASK,
        )
        self.sizes = np.bincount(self.owners, minlength=len(texts))

    def digests(self) -> pa.Array:
        """Return a 16-byte digest per set. Equal sets have equal digests."""
        halves = np.zeros((2, len(self.sizes)), np.uint64)
        for salt, half in enumerate(halves, 1):
            np.add.at(half, self.owners, mix64((self.shingles + salt).view(np.uint64)))
        return pa.array([digest.tobytes() for digest in halves.T], pa.binary())

    def signatures(self) -> pa.Array:
        """Return parity bitmaps whose Hamming distance is a lower bound on differing shingles."""
        num_bits = 64 * SIGNATURE_WORDS
        num_sets = len(self.sizes)
        bit_indices = self.owners * num_bits + (self.shingles >> OWNER_BITS) % num_bits
        parities = np.bincount(bit_indices, minlength=num_sets * num_bits) & 1
        return to_list_array(
            np.arange(num_sets + 1) * SIGNATURE_WORDS,
            np.packbits(parities).view(np.int64),
        )


def compute_set_signatures(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return each row's `doc` key with the `n_shingles`, `digest` and `signature` of its set."""

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk, sets in _sets_by_chunk(batches, shingle_words):
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "text_hash": chunk["text_hash"],
                    "n_shingles": sets.sizes,
                    "digest": sets.digests(),
                    "signature": sets.signatures(),
                }
            )

    schema = "doc_id long, text_hash long, n_shingles long, digest binary, signature array<long>"
    signatures_df = docs.select("doc_id", "text", text_hash()).mapInArrow(
        compute_signatures, schema
    )
    return signatures_df.select(
        document_key(col("text_hash")), "n_shingles", "digest", "signature"
    )


def shared_prefixes(
    docs: DataFrame, shingle_words: int, threshold: Fraction, postings: int
) -> DataFrame:
    """Return each set's prefix in ascending frequency order, excluding shingles unique to one row.

    Two sets with similarity of at least `threshold` must share a shingle in these prefixes. Most
    prefixes contain only unique shingles, and those sets are omitted. The rest are returned with
    their `digest`, the number of `unshared` shingles and the remaining `prefix`. `postings` is the
    sum of all set sizes. Each chunk requests a shingle's frequency once, regardless of how many of
    its documents contain it.
    """
    range_count = postings // POSTINGS_PER_RANGE + 1

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, sets in _sets_by_chunk(batches, shingle_words):
            yield from _emit_frequency_requests(
                sets, chunk["row"][0].as_py(), range_count
            )

    def build_chunk_prefixes(responses: pa.Table) -> pa.Table:
        return _build_prefixes(responses, threshold)

    # Sort so that a retried task produces the same chunks.
    sorted_df = docs.sortWithinPartitions(xxhash64("text")).select(
        "text", monotonically_increasing_id().alias("row")
    )
    return (
        sorted_df.mapInArrow(emit_requests, from_arrow_schema(TALLY))
        .groupBy("range")
        .applyInArrow(_find_shared_shingles, from_arrow_schema(TALLY))
        .groupBy("chunk")
        .applyInArrow(
            build_chunk_prefixes, "digest binary, unshared long, prefix array<long>"
        )
        .dropDuplicates(["digest"])
    )


def split_into_segments(
    texts: DataFrame, shingle_words: int, num_fragments: int
) -> DataFrame:
    """Partition the `shingles` of each (`id`, `text`) row into `num_fragments` hash ranges.

    `segment` is `id * num_fragments + fragment`, and `n_shingles` is the size of the whole set.
    Empty segments are omitted.
    """

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, sets in _sets_by_chunk(batches, shingle_words):
            ids = chunk["id"].to_numpy()[sets.owners]
            segments = ids * num_fragments + _hash_range_index(
                sets.shingles, num_fragments
            )
            order = np.argsort(segments)
            starts, _ = find_runs(segments[order])
            yield pa.record_batch(
                {
                    "segment": segments[order[starts]],
                    "n_shingles": sets.sizes[sets.owners[order[starts]]],
                    "shingles": to_list_array(
                        np.append(starts, len(order)), sets.shingles[order]
                    ),
                }
            )

    schema = "segment long, n_shingles long, shingles array<long>"
    return texts.select("id", "text").mapInArrow(split_batches, schema)


def _sets_by_chunk(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[tuple[pa.RecordBatch, ShingleSets]]:
    for chunk in chunk_batches(batches, max_rows=OWNER_MASK + 1):
        yield chunk, ShingleSets(chunk["text"], shingle_words)


def _hash_range_index(shingles: np.ndarray, count: int) -> np.ndarray:
    return ((shingles >> 32) + (1 << 31)) * count >> 32


def _build_count_batch(**columns: object) -> pa.RecordBatch:
    num_rows = len(columns["range"])
    arrays = [
        columns.get(field.name, pa.nulls(num_rows, field.type)) for field in TALLY
    ]
    return pa.record_batch(arrays, schema=TALLY)


def _emit_frequency_requests(
    sets: ShingleSets, chunk: int, range_count: int
) -> Iterator[pa.RecordBatch]:
    """Emit each shingle's first posting as a request, and the rest in the chunk's metadata row."""
    first_indices, counts = find_runs(sets.shingles)
    range_ids = _hash_range_index(sets.shingles[first_indices], range_count)
    starts, _ = find_runs(range_ids)
    offsets = np.append(starts, len(first_indices))
    yield _build_count_batch(
        range=range_ids[starts],
        chunk=np.full(len(starts), chunk),
        postings=to_list_array(offsets, sets.postings[first_indices]),
        counts=to_list_array(offsets, counts.astype(np.int32)),
    )
    yield _build_count_batch(
        range=[hash((chunk,)) % range_count],
        chunk=[chunk],
        postings=[np.delete(sets.postings, first_indices)],
        digests=[sets.digests().to_pylist()],
        sizes=[sets.sizes],
    )


def _find_shared_shingles(rows: pa.Table) -> pa.Table:
    """Sum the counts in one hash range and return, per chunk, shingles found in multiple rows."""
    requests = rows.filter(pc.field("counts").is_valid())
    postings = flatten_column(requests, "postings")
    order = np.argsort(postings)
    starts, lengths = find_runs(postings[order] & ~OWNER_MASK)
    totals = np.add.reduceat(
        flatten_column(requests, "counts")[order], starts, dtype=np.int64
    )
    counts = np.empty(len(postings), np.int32)
    counts[order] = np.repeat(np.minimum(totals, np.iinfo(np.int32).max), lengths)
    shared_indices = np.flatnonzero(counts > 1)
    ends = np.cumsum(pc.list_value_length(requests["postings"]).to_numpy())
    offsets = np.searchsorted(shared_indices, np.append(0, ends))
    responses = _build_count_batch(
        range=requests["range"].to_numpy(),
        chunk=requests["chunk"].to_numpy(),
        postings=to_list_array(offsets, postings[shared_indices]),
        counts=to_list_array(offsets, counts[shared_indices]),
    )
    metadata_rows = rows.filter(pc.field("counts").is_null()).cast(TALLY)
    return pa.Table.from_batches([responses, *metadata_rows.to_batches()], TALLY)


def _build_prefixes(rows: pa.Table, threshold: Fraction) -> pa.Table:
    responses = rows.filter(pc.field("counts").is_valid())
    shared_shingles = flatten_column(responses, "postings") & ~OWNER_MASK
    postings = flatten_column(rows, "postings")
    sizes = flatten_column(rows, "sizes")
    shared_counts = np.bincount(postings & OWNER_MASK, minlength=len(sizes))
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    prefix_lengths = np.clip(shared_counts - min_overlap + 1, 0, shared_counts)

    postings = postings[prefix_lengths[postings & OWNER_MASK] > 0]
    shingles = postings & ~OWNER_MASK
    owners = postings & OWNER_MASK
    shingle_order = np.argsort(shared_shingles)
    counts = flatten_column(responses, "counts")[
        shingle_order[np.searchsorted(shared_shingles[shingle_order], shingles)]
    ]
    order = np.lexsort((shingles, counts, owners))
    starts, _ = find_runs(owners[order])
    doc_indices = np.flatnonzero(prefix_lengths)
    prefixes = shingles[order[concat_ranges(starts, prefix_lengths[doc_indices])]]
    return pa.table(
        {
            "digest": pc.list_flatten(rows["digests"]).take(doc_indices),
            "unshared": (sizes - shared_counts)[doc_indices],
            "prefix": to_list_array(
                np.append(0, np.cumsum(prefix_lengths[doc_indices])), prefixes
            ),
        }
    )
