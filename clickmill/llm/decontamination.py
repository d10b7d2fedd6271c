"""Find the passages that training documents share with the items of a benchmark.

Both sides are fingerprinted by winnowing (Schleimer et al., 2003), which keeps only the minimum
k-gram hash in each window of words. The selection depends only on the words in the window, so a
window shared by two texts yields the same fingerprint in both and there are no false negatives.

Each fingerprint carries as context the words of every window that could contain it. The two sides
are joined on fingerprint, and each match is extended left and right by comparing the contexts, so
the result is exact without shuffling the full texts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    flatten,
    inline,
    lit,
    monotonically_increasing_id,
    position,
    repeat,
    sequence,
    size,
    sort_array,
    struct,
    substr,
    substring_index,
    transform,
    when,
    zip_with,
)

from clickmill.llm.arrays import (
    NON_PUNCTUATION_PATTERN,
    HashedWords,
    chunk_batches,
    to_list_array,
    find_runs,
)
from clickmill.llm.frames import (
    MAX_BLOOM_WORDS,
    build_bloom_words,
    document_key,
    select_corpus_columns,
    salted_join,
    store,
    text_hash,
    row_struct,
    workspace,
)

FINGERPRINT = (
    "struct<fingerprint: long, length: int, origin: long, context: array<binary>>"
)

# A single-hash Bloom filter of the benchmark drops most corpus fingerprints before the shuffle.
FILTER_WORDS_PER_FINGERPRINT = 64


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """For each row of `docs`, find the words that are part of a `benchmark` passage.

    A passage is `window` consecutive words of an item, or all words of a shorter item. Words are
    runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. `gram` is the
    number of words per fingerprint and affects only performance.

    Returns `doc_id`, `n_words`, `hit_words` (sorted zero-based positions), `item_ids` (sorted and
    distinct) and `text_hash`, which disambiguates duplicate ids. A null text or item has no words.
    An item with a null `item_id` still matches but is not listed. Texts are never truncated, and
    other columns are ignored. There is one output row per input row, including duplicates, so
    empty input gives empty output. An empty benchmark matches nothing.
    """
    if not 1 <= gram <= window:
        raise ValueError("A fingerprint needs from one word to a whole window")
    spark = docs.sparkSession
    item_id_type = benchmark.schema["item_id"].dataType.simpleString()
    with workspace(spark) as materialize:
        items = benchmark.select("item_id", "text").mapInArrow(
            partial(_winnow_items, window, gram),
            f"item_id {item_id_type}, print {FINGERPRINT}",
        )
        item_fingerprints = materialize(
            items.select("item_id", "print.*").drop("origin").distinct()
        )
        length_counts = dict(item_fingerprints.groupBy("length").count().collect())
        bloom = spark.sparkContext.broadcast(
            _build_bloom_filter(item_fingerprints, sum(length_counts.values()))
        )
        winnowed_docs = materialize(
            select_corpus_columns(docs)
            .select("*", text_hash())
            .mapInArrow(
                partial(
                    _winnow_documents, sorted(length_counts) or [window], gram, bloom
                ),
                f"doc_id long, text_hash long, n_words long, prints array<{FINGERPRINT}>",
            )
            .withColumn("row", monotonically_increasing_id())
        )
        doc_fingerprints = winnowed_docs.select("row", inline("prints"))
        lookup = item_fingerprints.selectExpr(
            "fingerprint", "item_id", "context AS item_context"
        )
        key_counts = doc_fingerprints.groupBy("fingerprint").agg(
            F.count("*").alias("size")
        )
        spans = _extend_matches(
            salted_join(doc_fingerprints, lookup, "fingerprint", "row", key_counts)
        )
        overlaps = spans.groupBy("row").agg(
            _covered_positions(collect_set(struct("first", "last"))).alias("hit_words"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
        overlap_cols = (
            coalesce(name, array()).alias(name) for name in ("hit_words", "item_ids")
        )
        joined = winnowed_docs.drop("prints").join(overlaps, "row", "left")
        return store(joined.select("doc_id", "n_words", *overlap_cols, "text_hash"))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """Return the rows of `docs`, unchanged, for which `find_overlaps` finds no match."""
    overlaps = find_overlaps(docs, benchmark, window, gram).filter(
        size("hit_words") > 0
    )
    contaminated = overlaps.select(document_key(col("text_hash")))
    keyed_docs = docs.select(row_struct(docs), document_key())
    return keyed_docs.join(contaminated, "doc", "anti").select("row.*")


def winnow(hashes: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Return the distinct positions of the rightmost minimum in each `width` window at `starts`."""
    min_hashes = hashes.copy()
    min_offsets = np.zeros(len(hashes), np.int32)
    for offset in range(1, width):
        is_new_min = hashes[offset:] <= min_hashes[:-offset]
        np.maximum(
            min_offsets[:-offset],
            is_new_min * np.int32(offset),
            out=min_offsets[:-offset],
        )
        np.minimum(min_hashes[:-offset], hashes[offset:], out=min_hashes[:-offset])
    positions = starts + min_offsets[starts]
    return positions[find_runs(positions)[0]]


def _compute_fingerprints(
    words: HashedWords,
    starts: np.ndarray,
    length: int,
    gram: int,
    bloom: np.ndarray | None = None,
) -> tuple[np.ndarray, pa.StructArray]:
    """Return the text indices and fingerprints for the windows of `length` words at `starts`."""
    margin = max(length - gram, 0)
    hashes = words.grams(length - margin)
    positions = winnow(hashes, starts, margin + 1)
    fingerprints = (hashes[positions] + np.uint64(length)).view(np.int64)
    if bloom is not None:
        in_bloom = (
            bloom[(fingerprints >> 6) & (len(bloom) - 1)] >> (fingerprints & 63) & 1
            == 1
        )
        positions = positions[in_bloom]
        fingerprints = fingerprints[in_bloom]
    text_idx = np.searchsorted(words.offsets, positions, "right") - 1
    word_idx = positions[:, None] + np.arange(-margin, length)
    in_text = (word_idx >= words.offsets[text_idx, None]) & (
        word_idx < words.offsets[text_idx + 1, None]
    )
    context = words.spell(np.where(in_text, word_idx, -1).ravel())
    fields = {
        "fingerprint": fingerprints,
        "length": np.full(len(positions), length, np.int32),
        "origin": positions - margin - words.offsets[text_idx],
        "context": to_list_array(
            np.arange(len(positions) + 1) * (margin + length), context
        ),
    }
    return text_idx, pa.record_batch(fields).to_struct_array()


def _winnow_items(
    window: int, gram: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_batches(batches, max_bytes=1 << 18):
        words = HashedWords(chunk["text"], NON_PUNCTUATION_PATTERN)
        lengths = np.minimum(words.counts, window)[words.owners()]
        for length in np.unique(lengths).tolist():
            starts = np.flatnonzero((lengths == length) & (words.remaining() >= length))
            text_idx, fingerprints = _compute_fingerprints(words, starts, length, gram)
            yield pa.record_batch(
                {"item_id": chunk["item_id"].take(text_idx), "print": fingerprints}
            )


def _winnow_documents(
    lengths: Sequence[int],
    gram: int,
    bloom: Broadcast,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Fingerprint the documents once for each window length in the benchmark."""
    for chunk in chunk_batches(batches, max_bytes=1 << 19):
        words = HashedWords(chunk["text"], NON_PUNCTUATION_PATTERN)
        remaining = words.remaining()
        results = [
            _compute_fingerprints(
                words, np.flatnonzero(remaining >= length), length, gram, bloom.value
            )
            for length in lengths
        ]
        text_idx = np.concatenate([text_idx for text_idx, _ in results])
        order = np.argsort(text_idx, kind="stable")
        fingerprints = pa.concat_arrays(
            [fingerprints for _, fingerprints in results]
        ).take(order)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "text_hash": chunk["text_hash"],
                "n_words": words.counts,
                "prints": to_list_array(
                    np.searchsorted(text_idx[order], np.arange(len(chunk) + 1)),
                    fingerprints,
                ),
            }
        )


def _build_bloom_filter(fingerprints: DataFrame, count: int) -> np.ndarray:
    num_words = min(
        1 << (FILTER_WORDS_PER_FINGERPRINT * count).bit_length(), MAX_BLOOM_WORDS
    )
    nonzero_words = build_bloom_words(
        fingerprints, col("fingerprint"), num_words
    ).toArrow()
    bloom = np.zeros(num_words, np.int64)
    bloom[nonzero_words["word_index"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bloom


def _extend_matches(matches: DataFrame) -> DataFrame:
    """Extend each match to its span of equal words, `first` to `last`, if that covers a window."""
    match_flags = zip_with(
        "context", "item_context", lambda a, b: when(a == b, "=").otherwise(" ")
    )
    run_start = position(repeat(lit("="), "length"), "marks") - 1
    run_length = F.length(substring_index(substr("marks", run_start + 1), " ", 1))
    first = col("origin") + run_start
    return (
        matches.withColumn("marks", array_join(match_flags, ""))
        .filter(run_start >= 0)
        .select(
            "row",
            "item_id",
            first.alias("first"),
            (first + run_length - 1).alias("last"),
        )
    )


def _covered_positions(spans: Column) -> Column:
    covered = transform(spans, lambda span: sequence(span["first"], span["last"]))
    return sort_array(array_distinct(flatten(covered)))
