"""Identify a text's language by selecting the language model that compresses it best.

Each language has a tree of byte contexts for prediction by partial matching (PPM; Cleary and
Witten, 1984). A byte is encoded in the longest context in which it was observed, after one escape
per longer context. The escape count is the number of distinct bytes in the context (method C),
and bytes ruled out by a longer context are excluded from the shorter ones. The counts are frozen
after training, so code lengths are exact and independent of row order.

An n-gram is stored as an integer: a leading 1, then its context bytes, then the predicted byte.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    desc,
    explode,
    floor,
    log2,
    when,
)

from clickmill.llm.arrays import (
    chunk_batches,
    search_sorted,
    find_runs,
    to_utf8_buffers,
)
from clickmill.llm.frames import row_struct, workspace

UNDETERMINED = "und"

PREDICTION = pa.struct(
    [
        ("lang_pred", pa.string()),
        ("score", pa.float64()),
        ("bits_per_byte", pa.float64()),
    ]
)

# A task aggregates and flushes its counts when its buffer exceeds this many entries.
MAX_BUFFERED_COUNTS = 1 << 20

# Pruning bins counts on a log2 scale, with this many bins per doubling, and keeps only whole bins.
STEPS_PER_DOUBLING = 8


@dataclass(frozen=True)
class LanguageModel:
    """Sorted n-grams of up to `order` context bytes and their counts, for each language."""

    order: int
    counts: Mapping[str, tuple[np.ndarray, np.ndarray]]


class ContextTree:
    """PPM context tree for one language. Every suffix of a counted n-gram must also be counted."""

    def __init__(self, order: int, grams: np.ndarray, counts: np.ndarray) -> None:
        self.order = order
        self.grams = grams
        self.counts = counts
        starts, self.distinct = find_runs(grams >> 8)
        self.contexts = grams[starts] >> 8
        self.totals = np.add.reduceat(counts, starts)
        parent_counts = np.zeros_like(counts)
        for length in range(2, order + 2):
            level_mask = grams >> 8 * length == 1
            parent_counts[level_mask] = counts[
                np.searchsorted(grams, _encode_ngram(grams[level_mask], length - 1))
            ]
        self.excluded = np.add.reduceat(parent_counts, starts)

    def code_lengths(self, windows: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each window's last byte, given the preceding bytes."""
        bits = np.zeros(len(windows))
        pending = np.arange(len(windows))
        excluded_counts = num_excluded_symbols = np.zeros(len(windows), np.int64)
        for length in range(self.order + 1, 0, -1):
            grams = _encode_ngram(windows[pending], length)
            context_idx, has_context = search_sorted(self.contexts, grams >> 8)
            gram_idx, has_byte = search_sorted(self.grams, grams)
            escapes = self.distinct[context_idx]
            weight = np.where(has_byte, self.counts[gram_idx], escapes)
            total = np.where(
                has_context,
                self.totals[context_idx] - excluded_counts + escapes,
                weight,
            )
            bits[pending] += np.log2(total / weight)
            excluded_counts = (self.excluded[context_idx] * has_context)[~has_byte]
            num_excluded_symbols = (escapes * has_context)[~has_byte]
            pending = pending[~has_byte]
        bits[pending] += np.log2(256 - num_excluded_symbols)
        return bits


def train_language_model(
    docs: DataFrame, order: int = 3, max_grams: int = 2_000_000
) -> LanguageModel:
    """Train a model by counting the byte n-grams in the full `text` of each row with a `lang`.

    The model holds at most `max_grams` n-grams, split equally among the languages. Beyond that the
    rarest n-grams are pruned, so the trees are deep only where the data supports it. Rows
    without a language or text are ignored, and duplicate rows are counted each time.
    """
    if not 0 <= order <= 6:
        raise ValueError("The order must be from 0 to 6")
    labelled = docs.filter(col("lang").isNotNull()).select("lang", "text")
    suffixes = [
        col("window") % 256**length + 256**length for length in range(1, order + 2)
    ]
    counts = (
        labelled.mapInArrow(
            partial(_count_windows, order), "lang string, window long, count long"
        )
        .select("lang", explode(array(*suffixes)).alias("gram"), "count")
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
    )
    with workspace(docs.sparkSession) as materialize:
        table = (
            _prune_rare_ngrams(materialize(counts), max_grams).toArrow().sort_by("gram")
        )
    per_language = {}
    for lang in sorted(table["lang"].unique().to_pylist()):
        lang_table = table.filter(pc.equal(table["lang"], lang))
        per_language[lang] = (
            lang_table["gram"].to_numpy(),
            lang_table["count"].to_numpy(),
        )
    return LanguageModel(order, per_language)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each row's language from its full `text`, replacing any existing prediction columns.

    `lang_pred` is the language with the shortest code length, with ties broken alphabetically.
    `score` is its probability among the known languages, and `bits_per_byte` is its code length
    divided by the text's size. They are `und`, 0 and null if the text is null or has no letters,
    or if the model has no languages. Other columns and duplicate rows are preserved, and empty
    input gives empty output.
    """
    broadcast_counts = docs.sparkSession.sparkContext.broadcast(dict(model.counts))
    order = model.order

    @arrow_udf("lang_pred string, score double, bits_per_byte double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        trees = {
            lang: ContextTree(order, *counts)
            for lang, counts in broadcast_counts.value.items()
        }
        for texts in batches:
            chunks = chunk_batches([pa.record_batch({"text": texts})])
            predictions = [_predict(chunk["text"], trees, order) for chunk in chunks]
            yield pa.concat_arrays([pa.array([], PREDICTION), *predictions])

    scorable_text = when(col("text").rlike(r"\p{L}"), col("text"))
    # Mark the UDF nondeterministic so a downstream filter does not make Spark evaluate it twice.
    prediction = predict.asNondeterministic()(scorable_text).alias("new")
    return docs.select(row_struct(docs, *PREDICTION.names), prediction).select(
        "row.*", "new.*"
    )


def filter_by_language_confidence(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.65,
    max_bits_per_byte: float = 8.0,
) -> DataFrame:
    """Keep the rows with a confident prediction and set `lang` to the predicted language.

    A row is dropped if its language is undetermined, if its score is below `min_score`, or if even
    the best language exceeds `max_bits_per_byte`, as happens with an unknown script.
    """
    predicted = identify_languages(docs.select(row_struct(docs), "text"), model)
    is_confident = (col("score") >= min_score) & (
        col("bits_per_byte") <= max_bits_per_byte
    )
    relabelled = col("row").withField("lang", col("lang_pred"))
    return (
        predicted.filter(is_confident).select(relabelled.alias("row")).select("row.*")
    )


def _prune_rare_ngrams(counts: DataFrame, max_grams: int) -> DataFrame:
    """Drop each language's rarest n-grams to fit its share of `max_grams`.

    A suffix is at least as frequent as its n-gram, so a count cutoff keeps the trees suffix-closed.
    """
    lang_budget = max_grams // max(counts.select("lang").distinct().count(), 1)
    binned = counts.withColumn("step", floor(log2("count") * STEPS_PER_DOUBLING))
    running_total = F.sum("count").over(
        Window.partitionBy("lang").orderBy(desc("step"))
    )
    bins = binned.groupBy("lang", "step").count().withColumn("grams", running_total)
    # Safe to broadcast: each retained bin has at least one n-gram, so at most `max_grams` remain.
    retained_bins = broadcast(bins.filter(col("grams") <= lang_budget))
    return binned.join(retained_bins, ["lang", "step"], "semi").drop("step")


def _encode_ngram(windows: np.ndarray, length: int) -> np.ndarray:
    return windows & (256**length - 1) | 256**length


def _byte_windows(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each byte packed with the `order` preceding bytes, along with the text offsets.

    Texts are left-padded with 0xFF, which never occurs in UTF-8.
    """
    data, offsets = to_utf8_buffers(texts)
    strided_view = np.ndarray(
        len(data), ">i8", bytes(7) + data.tobytes() + bytes(1), strides=(1,)
    )
    windows = strided_view.astype(np.int64)
    for position in range(order):
        indices = offsets[:-1] + position
        windows[indices[indices < offsets[1:]]] |= -(256 ** (position + 1))
    windows &= 256 ** (order + 1) - 1
    return windows, offsets


def _count_windows(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffers: dict[str, list[pa.Table]] = defaultdict(list)

    def flush_counts() -> Iterator[pa.RecordBatch]:
        while buffers:
            lang, tables = buffers.popitem()
            groups = pa.concat_tables(tables).group_by("window", use_threads=False)
            totals = groups.aggregate([("count", "sum")])
            columns = [
                pa.repeat(lang, len(totals)),
                totals["window"],
                totals["count_sum"],
            ]
            yield from pa.table(columns, ["lang", "window", "count"]).to_batches()

    for chunk in chunk_batches(batches):
        for lang in chunk["lang"].unique():
            windows, _ = _byte_windows(
                chunk["text"].filter(pc.equal(chunk["lang"], lang)), order
            )
            windows.sort()
            starts, counts = find_runs(windows)
            buffers[lang.as_py()].append(
                pa.table({"window": windows[starts], "count": counts})
            )
        if (
            sum(len(table) for tables in buffers.values() for table in tables)
            > MAX_BUFFERED_COUNTS
        ):
            yield from flush_counts()
    yield from flush_counts()


def _predict(
    texts: pa.Array, trees: Mapping[str, ContextTree], order: int
) -> pa.StructArray:
    windows, offsets = _byte_windows(texts, order)
    sizes = np.diff(offsets)
    is_scorable = (sizes > 0) & bool(trees)
    best_lang_idx = np.full(len(texts), len(trees))
    score, bits_per_byte = np.zeros((2, len(texts)))
    if is_scorable.any():
        encoded = pa.array(windows).dictionary_encode()
        distinct_windows = encoded.dictionary.to_numpy()
        indices = encoded.indices.to_numpy().astype(np.intp)
        costs = (
            tree.code_lengths(distinct_windows).take(indices) for tree in trees.values()
        )
        bits = np.array(
            [np.add.reduceat(cost, offsets[:-1][is_scorable]) for cost in costs]
        )
        best_lang_idx[is_scorable] = bits.argmin(axis=0)
        score[is_scorable] = 1 / np.exp2(bits.min(axis=0) - bits).sum(axis=0)
        bits_per_byte[is_scorable] = bits.min(axis=0) / sizes[is_scorable]
    labels = pa.array([*trees, UNDETERMINED]).take(best_lang_idx)
    columns = [labels, pa.array(score), pa.array(bits_per_byte, mask=~is_scorable)]
    return pa.StructArray.from_arrays(columns, fields=list(PREDICTION))
