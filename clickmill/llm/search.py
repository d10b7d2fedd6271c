"""Exact BM25 top-k search over a sharded inverted index, with block-max WAND pruning.

Every shard is scored with corpus-wide statistics, so scores are comparable and merging the
per-shard top k gives the exact result. Queries are partitioned into blocks of bounded size, and a
task searches one shard for one query block; nothing that grows with the data is broadcast. Shards
are searched in passes, so only one pass's replicas of shards and blocks are on disk at a time, and
each query's current k-th score becomes its pruning threshold for the next pass.

WAND fully scores a document only if the upper bounds of its terms reach the current k-th best
score, and block-max WAND (Ding and Suel, 2011) takes those bounds from small blocks of each posting
list. Here the blocks are aligned to document indices (Dimopoulos et al., 2013), so vectorized
operations find all pivots at once instead of advancing a cursor per term. Short posting lists are
scanned in full. Long ones, which hold most of a query's postings, are read only at the pivots.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    inline,
    lit,
    octet_length,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from clickmill.llm.arrays import (
    CHUNK_BYTES,
    NON_PUNCTUATION_PATTERN,
    HashedWords,
    chunk_batches,
    search_sorted,
    flatten_column,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
)
from clickmill.llm.frames import select_corpus_columns, store, text_hash
from clickmill.session import with_defaults

# Each row holds the posting lists for a subset of a shard's terms. Part 0 also lists its documents.
PARTS_SCHEMA = """
    shard long, part long, terms array<long>, frequencies array<int>,
    postings binary, doc_ids array<long>, lengths array<long>
"""
POSTINGS_PER_PART = 1 << 15

SHARD_BYTES = 48 << 20

# By default a whole shard is one Arrow batch, which both the JVM and Python would hold off-heap.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# Per-document overhead added when sizing shards, so many tiny documents cannot overfill a shard.
BYTES_PER_DOCUMENT = 1_024

BLOCK_DOCUMENTS = 16

# A posting list is long if it covers at least 1 / LONG_LIST_SHARE of its shard's documents.
LONG_LIST_SHARE = 8

# Round scores so that a shard's floating-point summation order cannot break a tie.
SCORE_DECIMALS = 6

MERGE_FAN_IN = 256

# A pass covers at most 1 / PASS_SHARE of the shards, unless that would leave cores idle.
PASS_SHARE = 8

# Number of queries whose long-list upper bounds are computed in one matrix multiplication.
QUERIES_PER_BATCH = 256

_CELL = ("shard", "block")

HITS_SCHEMA = """
    shard long, block long, query long, query_id long,
    hits array<struct<negated_score: double, unnamed: boolean, doc_id: long>>
"""


@dataclass(frozen=True)
class InvertedIndex:
    """Materialized index rows matching `PARTS_SCHEMA`, and the number of shards."""

    parts: DataFrame
    shards: int


@dataclass(frozen=True)
class Bm25:
    """BM25 scorer for a corpus with the given document and word counts."""

    documents: int
    words: int
    k1: float
    b: float

    def weights(self, frequencies: np.ndarray) -> np.ndarray:
        return np.log1p((self.documents - frequencies + 0.5) / (frequencies + 0.5))

    def impacts(self, counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        norms = self.k1 * (
            1 - self.b + self.b * lengths * self.documents / max(self.words, 1)
        )
        return counts * (self.k1 + 1) / (counts + norms)


def build_index(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> InvertedIndex:
    """Build a full-text index, hash-partitioning the documents into shards of about `shard_bytes`.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A null
    or empty text is indexed as a document with no terms. Duplicate rows are indexed once.
    """
    docs = select_corpus_columns(docs)
    doc_bytes = coalesce(octet_length("text"), lit(0)).cast("long") + BYTES_PER_DOCUMENT
    num_shards = (docs.agg(F.sum(doc_bytes)).first()[0] or 0) // shard_bytes + 1
    parts = (
        docs.select("*", text_hash())
        .withColumn("shard", pmod(xxhash64("doc_id", "text_hash"), lit(num_shards)))
        .groupBy("shard")
        .applyInArrow(_invert_shard, PARTS_SCHEMA)
    )
    with with_defaults(docs.sparkSession, {BATCH_BYTES_SETTING: CHUNK_BYTES}):
        return InvertedIndex(store(parts), num_shards)


def search(
    index: InvertedIndex,
    queries: DataFrame,
    k: int = 10,
    k1: float = 1.2,
    b: float = 0.75,
    block_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return the `rank`, `doc_id` and `score` of the top `k` documents for each query.

    `queries` must have `query_id` and `text` columns. Each distinct query term counts once. Only
    documents that match a term are returned, so a null or empty query, or an empty index, yields
    no rows. Ties are broken by `doc_id`, nulls last. Query rows are deduplicated.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    lengths = index.parts.select(explode("lengths").alias("length"))
    num_docs, num_words = lengths.agg(count("*"), F.sum("length")).first()
    bm25 = Bm25(num_docs, num_words or 0, k1, b)
    query_index = build_index(
        queries.select(col("query_id").alias("doc_id"), "text"), block_bytes
    )
    query_parts = store(_with_document_frequencies(query_index.parts, index.parts))

    def search_cogroup(shard: pa.Table, block: pa.Table) -> pa.Table:
        _release_unused_memory()
        return _search_shard(shard, block, bm25, k)

    def explode_range(values: range) -> Column:
        return explode(sequence(lit(values[0]).cast("long"), lit(values[-1])))

    top_hits = None
    cores = queries.sparkSession.sparkContext.defaultParallelism
    for shard_ids in _plan_search_passes(index.shards, query_index.shards, cores):
        shard_parts = index.parts.filter(
            col("shard").between(shard_ids[0], shard_ids[-1])
        )
        query_blocks = _with_score_thresholds(
            query_parts.withColumnRenamed("shard", "block"), top_hits, k
        )
        sides = (
            shard_parts.withColumn("block", explode_range(range(query_index.shards))),
            query_blocks.withColumn("shard", explode_range(shard_ids)),
        )
        # Search is CPU-heavy for its input size, so partitions must not be coalesced by size.
        num_partitions = 4 * len(shard_ids) * query_index.shards
        left, right = (
            side.repartition(num_partitions, *_CELL).groupBy(*_CELL) for side in sides
        )
        pass_hits = left.cogroup(right).applyInArrow(search_cogroup, HITS_SCHEMA)
        top_hits = store(
            _merge_top_k(
                pass_hits if top_hits is None else pass_hits.union(top_hits),
                index.shards,
                k,
            )
        )
    hits = top_hits.select("query_id", posexplode("hits").alias("at", "hit"))
    return hits.select(
        "query_id",
        (col("at") + 1).alias("rank"),
        "hit.doc_id",
        (-col("hit.negated_score")).alias("score"),
    )


class IndexShard:
    """An in-memory shard with block maxima for long posting lists. Short lists stay compressed."""

    def __init__(self, parts: pa.Table, bm25: Bm25) -> None:
        self.parts, self.bm25 = parts, bm25
        self.terms = flatten_column(parts, "terms")
        self.frequencies = flatten_column(parts, "frequencies")
        self.lengths = flatten_column(parts, "lengths")
        self.doc_ids = pc.list_flatten(parts["doc_ids"]).combine_chunks()
        self.id_ranks = pc.rank(self.doc_ids, tiebreaker="first").to_numpy()

        num_blocks = -(-len(self.doc_ids) // BLOCK_DOCUMENTS)
        frequent_terms = np.flatnonzero(
            self.frequencies * LONG_LIST_SHARE >= len(self.doc_ids)
        )
        self.long_rows = np.full(len(self.terms), -1)
        self.long_rows[frequent_terms] = np.arange(len(frequent_terms))
        # Store one row per document so that scoring a document reads contiguous memory.
        self.long_lists = np.zeros((num_blocks * BLOCK_DOCUMENTS, len(frequent_terms)))
        for terms, doc_indices, impacts in self._unpacked(self.long_rows >= 0):
            self.long_lists[doc_indices, self.long_rows[terms]] = impacts
        block_impacts = self.long_lists.reshape(
            num_blocks, BLOCK_DOCUMENTS, len(frequent_terms)
        )
        self.block_maxima = block_impacts.max(axis=1)
        self.fully_scored = 0

    def top(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top `k` document indices and scores for the given shard-local term indices."""
        return next(self.tops(terms, weights, [np.arange(len(terms))], np.zeros(1), k))

    def tops(
        self,
        terms: np.ndarray,
        weights: np.ndarray,
        queries: Sequence[np.ndarray],
        thresholds: np.ndarray,
        k: int,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each query's top `k` document indices and scores, dropping any below its threshold.

        Each query is an array of indices into `terms`.
        """
        columns = self.long_rows[terms]
        short_lists = self._weighed_lists(terms[columns < 0], weights[columns < 0])
        for start in range(0, len(queries), QUERIES_PER_BATCH):
            batch = queries[start : start + QUERIES_PER_BATCH]
            # Terms with short posting lists map to -1, an extra last column that is then dropped.
            long_weights = np.zeros((len(batch), self.long_lists.shape[1] + 1))
            for query_weights, query in zip(long_weights, batch):
                query_weights[columns[query]] = weights[query]
            long_weights = long_weights[:, :-1]
            bounds = long_weights @ self.block_maxima.T
            for query, query_weights, block_bounds, threshold in zip(
                batch, long_weights, bounds, thresholds[start:]
            ):
                partial_scores = self._read_lists(
                    *short_lists, terms[query[columns[query] < 0]]
                )
                yield self._best(
                    partial_scores, query_weights, block_bounds, threshold, k
                )

    def _unpacked(self, term_mask: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Decode each part and yield (terms, document indices, impacts) for the selected terms."""
        for postings in _decode_postings(self.parts):
            selected = np.flatnonzero(term_mask[postings[0]])
            terms, doc_indices, counts = (column[selected] for column in postings)
            yield terms, doc_indices, self.bm25.impacts(
                counts, self.lengths[doc_indices]
            )

    def _weighed_lists(self, terms: np.ndarray, weights: np.ndarray) -> list[pa.Array]:
        """Return per-term document indices and score contributions, populated only for `terms`."""
        term_mask = np.bincount(terms, minlength=len(self.terms)) > 0
        term_weights = np.bincount(terms, weights, len(self.terms))
        offsets = lengths_to_offsets(self.frequencies * term_mask)
        doc_indices = np.empty(offsets[-1], np.int32)
        term_scores = np.empty(offsets[-1])
        stop = 0
        for part_terms, part_docs, impacts in self._unpacked(term_mask):
            start, stop = stop, stop + len(part_terms)
            doc_indices[start:stop], term_scores[start:stop] = (
                part_docs,
                term_weights[part_terms] * impacts,
            )
        return [
            _to_binary_array(values, offsets) for values in (doc_indices, term_scores)
        ]

    def _best(
        self,
        partial_scores: np.ndarray,
        weights: np.ndarray,
        bounds: np.ndarray,
        threshold: float,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Score pivots in growing batches, highest partial score first, as the threshold rises."""
        tolerance = 10.0**-SCORE_DECIMALS
        min_partial_scores = max(threshold - tolerance, 0.0) - bounds
        pivots = np.flatnonzero(
            partial_scores.reshape(-1, BLOCK_DOCUMENTS) > min_partial_scores[:, None]
        )
        # Empty slices are views, which would retain a full score array for each query with no hits.
        top_docs = np.empty(0, pivots.dtype)
        scores = np.empty(0)
        batch_size = 4 * k
        while len(pivots):
            if len(pivots) > batch_size:
                pivots = pivots[np.argpartition(partial_scores[pivots], -batch_size)]
            candidates = pivots[-batch_size:]
            pivots = pivots[:-batch_size]
            columns = np.flatnonzero(weights)
            impacts = self.long_lists.take(candidates[:, None] * len(weights) + columns)
            raw_scores = partial_scores[candidates] + impacts @ weights[columns]
            rounded_scores = raw_scores.round(SCORE_DECIMALS)
            if (
                meets_threshold := (rounded_scores >= threshold) & (raw_scores > 0)
            ).any():
                top_docs = np.concatenate([top_docs, candidates[meets_threshold]])
                scores = np.concatenate([scores, rounded_scores[meets_threshold]])
                order = np.lexsort((self.id_ranks[top_docs], -scores))[:k]
                top_docs, scores = top_docs[order], scores[order]
                threshold = scores[-1] if len(top_docs) == k else threshold
                pivots = pivots[
                    partial_scores[pivots] + bounds[pivots // BLOCK_DOCUMENTS]
                    >= threshold - tolerance
                ]
            self.fully_scored += len(candidates)
            batch_size *= 8
        return top_docs, scores

    def _read_lists(
        self, doc_indices: pa.Array, term_scores: pa.Array, terms: np.ndarray
    ) -> np.ndarray:
        scores = np.zeros(len(self.long_lists))
        indices = pa.array(terms)
        np.add.at(
            scores,
            _joined(doc_indices, indices, np.int32),
            _joined(term_scores, indices, np.float64),
        )
        return scores


def _release_unused_memory() -> None:
    """Release freed memory that the Arrow and NumPy allocators would retain in reused workers."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap each list in `values` as a binary value so Arrow copies it in bulk, not per element."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _joined(binary_array: pa.Array, indices: pa.Array, kind: type) -> np.ndarray:
    """Concatenate the lists at `indices` in a `_to_binary_array` result, as dtype `kind`."""
    _, offsets, data = binary_array.take(indices).buffers()
    num_bytes = np.frombuffer(offsets, np.int64)[len(indices)]
    return np.frombuffer(data or b"", np.uint8)[:num_bytes].view(kind)


def _invert_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index a shard chunk by chunk, then merge each term's posting lists, one part at a time.

    Documents are renumbered by length so that impacts within a block are similar.
    """
    _release_unused_memory()
    index_by_key: dict[tuple[int | None, int], int] = {}
    inverted_chunks = []
    for chunk in chunk_batches(batches):
        shard = chunk["shard"][0].as_py()
        doc_offset = len(index_by_key)
        keys = zip(chunk["doc_id"].to_pylist(), chunk["text_hash"].to_pylist())
        is_new = [
            len(index_by_key) == index_by_key.setdefault(key, len(index_by_key))
            for key in keys
        ]
        inverted_chunks.append(_invert_chunk(chunk["text"].filter(is_new), doc_offset))
    _release_unused_memory()
    lengths, hashes, sizes, doc_indices, counts = map(
        np.concatenate, zip(*inverted_chunks)
    )
    del inverted_chunks
    _release_unused_memory()

    length_order = np.argsort(lengths, kind="stable")
    new_indices = np.argsort(length_order).astype(np.int32)
    doc_ids = pa.array([doc_id for doc_id, _ in index_by_key], pa.int64())
    term_order = np.argsort(hashes)
    hashes = hashes[term_order]
    starts = lengths_to_offsets(sizes)[term_order]
    sizes = sizes[term_order]
    term_starts, _ = find_runs(hashes)
    part_starts = term_starts[
        find_runs(lengths_to_offsets(sizes)[term_starts] // POSTINGS_PER_PART)[0]
    ]
    for part, (start, stop) in enumerate(pairwise([0, *part_starts[1:], len(hashes)])):
        run_starts, _ = find_runs(hashes[start:stop])
        postings = concat_ranges(starts[start:stop], sizes[start:stop])
        part_docs = length_order[: 0 if part else None]
        arrays = {
            "terms": hashes[start + run_starts],
            "frequencies": np.add.reduceat(
                sizes[start:stop], run_starts, dtype=np.int32
            ),
            "doc_ids": doc_ids.take(part_docs),
            "lengths": lengths[part_docs],
        }
        compressed = _compress_postings(
            new_indices[doc_indices[postings]], counts[postings]
        )
        row = {
            name: to_list_array([0, len(values)], values)
            for name, values in arrays.items()
        }
        yield pa.record_batch(
            {"shard": [shard], "part": [part], "postings": [compressed], **row}
        )


def _invert_chunk(texts: pa.Array, doc_offset: int) -> tuple[np.ndarray, ...]:
    """Return a chunk's document lengths, term hashes, posting list sizes and flattened postings."""
    words = HashedWords(texts, NON_PUNCTUATION_PATTERN)
    encoded = pa.array(words.hashes.view(np.int64)).dictionary_encode()
    occurrences = np.sort(
        encoded.indices.to_numpy().astype(np.int64) << 32 | words.owners() + doc_offset
    )
    starts, counts = find_runs(occurrences)
    _, sizes = find_runs(occurrences[starts] >> 32)
    int32_arrays = (
        values.astype(np.int32) for values in (sizes, occurrences[starts], counts)
    )
    return words.counts, encoded.dictionary.to_numpy(), *int32_arrays


def _compress_postings(doc_indices: np.ndarray, counts: np.ndarray) -> bytes:
    """Compress two int32 columns, byte-shuffling them first because most byte planes are zero."""
    planes = np.column_stack([doc_indices, counts]).astype("<i4").view(np.uint8).T
    return pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _decode_postings(parts: pa.Table) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (terms, document indices, counts) per part, with terms numbered across all parts."""
    term_offset = 0
    for frequencies, compressed in zip(parts["frequencies"], parts["postings"]):
        sizes = frequencies.values.to_numpy()
        terms = np.repeat(np.arange(term_offset, term_offset + len(sizes)), sizes)
        planes = np.frombuffer(
            pa.decompress(compressed.as_buffer(), 8 * len(terms), "zstd"), np.uint8
        )
        yield terms, *planes.reshape(8, len(terms)).T.copy().view("<i4").T
        term_offset += len(sizes)


def _with_document_frequencies(
    query_parts: DataFrame, index_parts: DataFrame
) -> DataFrame:
    """Add corpus-wide document frequencies. Each term has at most one row per shard or block."""
    doc_frequencies = (
        index_parts.select(
            inline(arrays_zip("terms", "frequencies")).alias("term", "local")
        )
        .groupBy("term")
        .agg(F.sum("local").alias("total"))
    )
    query_terms = query_parts.select(
        "shard", "part", posexplode("terms").alias("at", "term")
    )
    entry = struct("at", coalesce("total", lit(0)).alias("total"))
    part_frequencies = (
        query_terms.join(doc_frequencies, "term", "left")
        .groupBy("shard", "part")
        .agg(sort_array(collect_list(entry))["total"].alias("corpus_frequencies"))
    )
    return query_parts.drop("lengths").join(part_frequencies, ["shard", "part"])


def _plan_search_passes(
    num_shards: int, num_blocks: int, cores: int
) -> Iterator[range]:
    """Yield the range of shards to search in each pass.

    Each shard is replicated per query block, up to about the size of the index per pass. The first
    pass has no score thresholds, so passes start just large enough to keep all cores busy and then
    double in size.
    """
    pass_size, start = -(-cores // num_blocks), 0
    max_pass_size = max(pass_size, num_shards // max(num_blocks, PASS_SHARE))
    while start < num_shards:
        yield range(start, min(start + pass_size, num_shards))
        start = start + pass_size
        pass_size = min(2 * pass_size, max_pass_size)


def _with_score_thresholds(
    query_blocks: DataFrame, top_hits: DataFrame | None, k: int
) -> DataFrame:
    """Add score thresholds (`floors`) to each block's first part, for queries with `k` hits."""
    if top_hits is None:
        return query_blocks
    threshold = struct("query", (-col("hits")[k - 1]["negated_score"]).alias("score"))
    thresholds = (
        top_hits.filter(size("hits") == k)
        .groupBy("block")
        .agg(collect_list(threshold).alias("floors"), lit(0).cast("long").alias("part"))
    )
    return query_blocks.join(thresholds, ["block", "part"], "left")


def _search_shard(parts: pa.Table, block: pa.Table, bm25: Bm25, k: int) -> pa.Table:
    if not len(parts) or not len(block):
        return pa.table({})
    shard = IndexShard(parts, bm25)
    if not len(shard.terms):
        return pa.table({})
    term_order = np.argsort(shard.terms)
    term_indices, is_indexed = search_sorted(
        shard.terms[term_order], flatten_column(block, "terms")
    )
    term_indices = term_order[term_indices[is_indexed]]
    weights = bm25.weights(flatten_column(block, "corpus_frequencies")[is_indexed])
    queries, query_terms = _terms_by_query(block, is_indexed)
    if not len(queries):
        return pa.table({})
    thresholds = np.zeros(len(pc.list_flatten(block["doc_ids"])))
    if "floors" in block.column_names:
        query_indices, kth_scores = pc.list_flatten(block["floors"]).flatten()
        thresholds[query_indices.to_numpy()] = kth_scores.to_numpy()
    results = list(
        shard.tops(term_indices, weights, query_terms, thresholds[queries], k)
    )

    top_docs, scores = map(np.concatenate, zip(*results))
    doc_ids = shard.doc_ids.take(top_docs)
    hits = {"negated_score": -scores, "unnamed": doc_ids.is_null(), "doc_id": doc_ids}
    offsets = lengths_to_offsets([len(doc_indices) for doc_indices, _ in results])
    return pa.table(
        {
            "shard": pa.repeat(parts["shard"][0], len(queries)),
            "block": pa.repeat(parts["block"][0], len(queries)),
            "query": queries,
            "query_id": pc.list_flatten(block["doc_ids"]).take(queries),
            "hits": to_list_array(offsets, pa.record_batch(hits).to_struct_array()),
        }
    ).filter(np.diff(offsets) > 0)


def _terms_by_query(
    block: pa.Table, is_indexed: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the queries that contain indexed terms, and each query's indices into those terms."""
    term_indices = np.cumsum(is_indexed) - 1
    packed_pairs = np.empty(
        flatten_column(block, "frequencies")[is_indexed].sum(), np.int64
    )
    stop = 0
    for terms, queries, _ in _decode_postings(block):
        selected = np.flatnonzero(is_indexed[terms])
        start, stop = stop, stop + len(selected)
        packed_pairs[start:stop] = (
            queries[selected].astype(np.int64) << 32 | term_indices[terms[selected]]
        )
    packed_pairs.sort()
    offsets = np.searchsorted(
        packed_pairs, np.arange(len(pc.list_flatten(block["doc_ids"])) + 1) << 32
    )
    queries = np.flatnonzero(np.diff(offsets))
    packed_pairs &= 2**32 - 1
    return queries, np.split(packed_pairs, offsets[queries[1:]])


def _merge_top_k(hits: DataFrame, num_shards: int, k: int) -> DataFrame:
    """Merge per-shard top-k hits by tree aggregation, so groups don't grow with the shard count."""
    top_k = F.slice(sort_array(flatten(collect_list("hits"))), 1, k).alias("hits")
    while num_shards > 1:
        merge_key = expr(f"shard DIV {MERGE_FAN_IN}").alias("shard")
        hits = hits.groupBy(merge_key, "block", "query", "query_id").agg(top_k)
        num_shards = -(-num_shards // MERGE_FAN_IN)
    return hits
