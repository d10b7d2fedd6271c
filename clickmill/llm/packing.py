"""Pack training examples into sequences under token, segment and loss-token limits.

This is vector bin packing: each segment has the size (tokens, 1, loss tokens). The dot-product
heuristic (Panigrahy et al., 2011) fills one sequence at a time. Among the segments that fit, it
picks the one whose size has the largest weighted dot product with the remaining capacity. A
sequence with little loss-token capacity left therefore favors long prompts with short
completions, and vice versa.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import astuple, dataclass
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, monotonically_increasing_id, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickmill.llm.arrays import chunk_batches
from clickmill.llm.tokens import CHUNK_BYTES, Encoder, Vocabulary

SEQUENCES_SCHEMA = """
    n_tokens long, n_loss_tokens long, ids binary,
    segments array<struct<
        doc_id: long, doc_tokens: long, start: long, length: long, loss_tokens: long, offset: long
    >>
"""
ID_BYTES = 4

EXAMPLES_PER_TASK = 8_192

# Number of new segments per candidate pool. Bounds the heuristic's run time and memory.
POOL_PIECES = 1_024

SEQUENCES_PER_BATCH = 256


@dataclass(frozen=True)
class SequenceLimits:
    """Maximum number of tokens, segments and loss tokens per sequence."""

    tokens: int = 4_096
    segments: int = 64
    loss_tokens: int = 4_096

    def __post_init__(self) -> None:
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError("Every limit must be at least 1")


class Segment(NamedTuple):
    """A contiguous slice of one example. Its last `loss_tokens` tokens count toward the loss."""

    doc_id: int | None
    doc_tokens: int
    start: int
    length: int
    loss_tokens: int
    ids: bytes


def pack_examples(
    examples: DataFrame,
    vocabulary: Vocabulary,
    limits: SequenceLimits = SequenceLimits(),
    prompt: str | None = None,
) -> DataFrame:
    """Tokenize and pack rows of `doc_id` and `text`, returning one row per sequence.

    An example consists of the token ids of the optional `prompt` column, then those of `text` and
    the EOS token. Only prompt tokens are excluded from the loss. An example is split only if it
    exceeds a limit on its own, and each token belongs to exactly one segment. Null text is treated
    as empty. Rows with a null `doc_id` and duplicate rows are packed like any others. Ties between
    segments are broken by row hash. Other columns are ignored, and empty input yields no sequences.

    Returns `sequence_id` (unique but not consecutive), `n_tokens`, `n_loss_tokens`, the unpadded
    `ids` as little-endian uint32 values, and the ordered `segments`. A segment covers `length`
    tokens from `start` in its example and begins at `offset` in the sequence. Its last
    `loss_tokens` tokens count toward the loss.
    """
    get_encoder = vocabulary.share(examples.sparkSession)
    capacity = np.array(astuple(limits))
    schema = to_arrow_schema(StructType.fromDDL(SEQUENCES_SCHEMA))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = map(
            _sequence_to_row,
            _pack_sequences(
                _encode_segments(batches, get_encoder(), capacity), capacity
            ),
        )
        while batch := list(islice(rows, SEQUENCES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch, schema)

    # Partition and sort by hash to mix the sources and keep the order stable across task retries.
    row_hash = xxhash64("doc_id", "prompt", "text")
    return (
        examples.select(
            col("doc_id").cast("long"),
            (col(prompt) if prompt else lit("")).alias("prompt"),
            "text",
        )
        .withColumn("order", row_hash)
        .repartition(examples.count() // EXAMPLES_PER_TASK + 1, "order")
        .sortWithinPartitions("order")
        .mapInArrow(pack_partition, SEQUENCES_SCHEMA)
        .select(monotonically_increasing_id().alias("sequence_id"), "*")
    )


def dot_product_packing(sizes: np.ndarray, capacity: np.ndarray) -> list[list[int]]:
    """Pack `sizes` into bins and return each bin's row indices. Every row must fit an empty bin."""
    sizes_by_dim = np.array(sizes.T, order="C")
    weighted_sizes = sizes_by_dim / np.square(capacity, dtype=float)[:, None]
    bins, num_unassigned = [], len(sizes)
    while num_unassigned:
        remaining_capacity, bin_rows = capacity.copy(), []
        while (fits := (sizes_by_dim <= remaining_capacity[:, None]).all(axis=0)).any():
            best_row = int(np.argmax((remaining_capacity @ weighted_sizes) * fits))
            bin_rows.append(best_row)
            remaining_capacity -= sizes[best_row]
            sizes_by_dim[:, best_row] = capacity + 1
        bins.append(bin_rows)
        num_unassigned -= len(bin_rows)
    return bins


def _encode_segments(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, capacity: np.ndarray
) -> Iterator[Segment]:
    max_tokens, _, max_loss_tokens = capacity.tolist()
    for chunk in chunk_batches(batches, CHUNK_BYTES, columns=("prompt", "text")):
        prompts, texts = encoder.encode(chunk["prompt"]), encoder.encode_documents(
            chunk["text"]
        )
        prompt_rows, text_rows = (
            np.split(ids, offsets[1:-1]) for ids, offsets in (prompts, texts)
        )
        for doc_id, prompt_ids, text_ids in zip(
            chunk["doc_id"].to_pylist(), prompt_rows, text_rows
        ):
            ids, start = np.concatenate([prompt_ids, text_ids]).astype("<u4"), 0
            while start < len(ids):
                prompt_remaining = max(len(prompt_ids) - start, 0)
                length = min(
                    len(ids) - start, max_tokens, prompt_remaining + max_loss_tokens
                )
                loss_tokens = max(length - prompt_remaining, 0)
                token_ids = ids[start : start + length]
                yield Segment(
                    doc_id, len(ids), start, length, loss_tokens, token_ids.tobytes()
                )
                start += length


def _pack_sequences(
    pieces: Iterator[Segment], capacity: np.ndarray
) -> Iterator[list[Segment]]:
    """Pack segments in pools, repacking the shortest eighth of the sequences with the next pool."""
    carryover: list[list[Segment]] = []
    while new_segments := list(islice(pieces, POOL_PIECES)):
        pool = [
            segment for sequence in carryover for segment in sequence
        ] + new_segments
        sizes = np.array([(segment.length, 1, segment.loss_tokens) for segment in pool])
        bins = sorted(
            dot_product_packing(sizes, capacity), key=lambda rows: sizes[rows, 0].sum()
        )
        sequences = [[pool[row] for row in rows] for rows in bins]
        carryover = sequences[: len(sequences) // 8]
        yield from sequences[len(carryover) :]
    yield from carryover


def _sequence_to_row(pieces: list[Segment]) -> dict:
    segments, offset = [], 0
    for segment in pieces:
        segments.append({**segment._asdict(), "offset": offset})
        offset += segment.length
    return {
        "n_tokens": offset,
        "n_loss_tokens": sum(segment.loss_tokens for segment in pieces),
        "ids": b"".join(segment.ids for segment in pieces),
        "segments": segments,
    }
