"""Encode text as token ids using a vocabulary file from the `tokenizers` library."""

from __future__ import annotations

import os
import string
from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import AddedToken, Tokenizer

from clickmill.llm.arrays import to_list_array, lengths_to_offsets, to_utf8_buffers

# Each chunk scans the entire word cache once, so chunks are larger here than elsewhere.
CHUNK_BYTES = 4 << 20

# About 35 bytes per cache entry. Eviction keeps the oldest, since frequent words appear early.
MAX_REMEMBERED_WORDS = 1_500_000

WORDS_PER_CALL = 256

# Delimits words in a batched tokenizer call. Words containing it are encoded individually.
SEPARATOR = "\x01"


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file and its end-of-document token id.

    With `by_word`, each executor encodes a distinct word only once, which is several times faster.
    The ids are identical provided the tokenizer adds no prefix to the text, and always splits at
    the start of whitespace and where ASCII punctuation follows a letter or digit.
    """

    path: str
    end_id: int
    by_word: bool = False

    @classmethod
    def named(
        cls, name: str, end_id: int, by_word: bool = False, directory: str | None = None
    ) -> Vocabulary:
        """Create a vocabulary from file `name` in `directory` (default: `$TOKENIZER_DIR`)."""
        return cls(
            os.path.join(directory or os.environ["TOKENIZER_DIR"], name),
            end_id,
            by_word,
        )

    def share(self, spark: SparkSession) -> Callable[[], Encoder]:
        """Broadcast the tokenizer file and return a getter for the current worker's encoder."""
        broadcast = spark.sparkContext.broadcast(
            {"definition": Path(self.path).read_text("utf-8")}
        )
        encoder_cls = WordEncoder if self.by_word else Encoder
        end_id = self.end_id

        def get_encoder() -> Encoder:
            # Workers reuse broadcast values across tasks, which also preserves the word cache.
            if "encoder" not in broadcast.value:
                broadcast.value["encoder"] = encoder_cls(
                    broadcast.value["definition"], end_id
                )
            return broadcast.value["encoder"]

        return get_encoder


class Encoder:
    """Encodes whole texts without adding special tokens. Nulls are treated as empty strings."""

    def __init__(self, definition: str, end_id: int) -> None:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = self._load(definition)
        self.end_id = end_id

    @staticmethod
    def _load(definition: str) -> Tokenizer:
        tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of text boundaries."""
        encoded = self._one_by_one(_decode_utf8(texts))
        return encoded.values.to_numpy(), encoded.offsets.to_numpy().astype(np.int64)

    def encode_documents(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Like `encode`, but append the end-of-document token to each text."""
        ids, offsets = self.encode(texts)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )

    def _one_by_one(self, texts: list[str]) -> pa.ListArray:
        return pa.array(
            [_encode_text(self.tokenizer, text) for text in texts], pa.list_(pa.int32())
        )


class WordEncoder(Encoder):
    """Splits texts at the tokenizer's own word boundaries and caches each word's token ids."""

    def __init__(self, definition: str, end_id: int) -> None:
        super().__init__(definition, end_id)
        self.joining = self._load(definition)
        self.joining.add_special_tokens([AddedToken(SEPARATOR, normalized=False)])
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        punctuation = set(string.punctuation) - set(
            chain.from_iterable(token.content for token in added_tokens)
        )
        self.is_mark = _build_byte_lookup("".join(punctuation).encode())
        self.words = pa.array([], pa.binary())
        self.ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = to_utf8_buffers(texts)
        if not len(data):
            return np.empty(0, np.int32), text_offsets
        word_offsets = self._cuts(data, text_offsets).astype(np.int32)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.binary(), len(word_offsets) - 1, buffers
        ).dictionary_encode()
        encoded = self._look_up(words.dictionary).take(words.indices)
        offsets = encoded.offsets.to_numpy()[
            np.searchsorted(word_offsets, text_offsets)
        ]
        return encoded.values.to_numpy(), offsets.astype(np.int64)

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        text = data.tobytes()

        def match_bytes(table: bytes) -> np.ndarray:
            return np.frombuffer(text.translate(table), bool)

        is_visible = data > 0x20
        # In UTF-8, all non-ASCII whitespace has one of these as its second-to-last byte.
        is_visible[1:] &= (data[1:] < 0x80) | ~match_bytes(
            _build_byte_lookup(b"\x80\x81\x9a\xa0\xc2")
        )[:-1]
        is_alphanumeric = match_bytes(
            _build_byte_lookup((string.ascii_letters + string.digits).encode())
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (
            is_visible[:-1] & match_bytes(_build_byte_lookup(b" \t\r\n"))[1:]
        )
        is_boundary[1:-1] |= is_alphanumeric[:-1] & match_bytes(self.is_mark)[1:]
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct words, calling the tokenizer only on cache misses."""
        word_indices = pc.index_in(self.words, value_set=words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(word_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self.words) + np.arange(len(misses))

        new_words = words.take(misses)
        batch_starts = range(0, len(new_words), WORDS_PER_CALL)
        new_ids = [
            self._joined(_decode_utf8(new_words.slice(start, WORDS_PER_CALL)))
            for start in batch_starts
        ]
        ids = pa.concat_arrays([self.ids, *new_ids])
        cache_size = (
            len(ids) if len(ids) <= MAX_REMEMBERED_WORDS else MAX_REMEMBERED_WORDS // 2
        )
        self.words, self.ids = (
            pa.concat_arrays([self.words, new_words])[:cache_size],
            ids[:cache_size],
        )
        return ids.take(cache_indices)

    def _joined(self, words: list[str]) -> pa.ListArray:
        """Encode a batch of words in one tokenizer call to amortize the per-call overhead."""
        ids = _encode_text(self.joining, SEPARATOR.join(words) + SEPARATOR)
        is_separator = ids == self.joining.token_to_id(SEPARATOR)
        lengths = np.diff(np.flatnonzero(is_separator), prepend=-1) - 1
        if len(lengths) != len(words):
            return self._one_by_one(words)
        return to_list_array(lengths_to_offsets(lengths), ids[~is_separator])


def _encode_text(tokenizer: Tokenizer, text: str) -> np.ndarray:
    return np.array(
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.int32
    )


def _decode_utf8(texts: pa.Array) -> list[str]:
    """Decode texts, replacing invalid bytes with U+FFFD, since Spark does not validate UTF-8."""
    raw = texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)
    return [text.decode(errors="replace") for text in raw]


def _build_byte_lookup(members: bytes) -> bytes:
    return bytes(byte in members for byte in range(256))
