"""Tests that packing preserves all tokens and respects all limits. The examples are synthetic."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from clickmill.llm import packing
from clickmill.llm.packing import SequenceLimits, dot_product_packing, pack_examples
from clickmill.llm.tokens import Vocabulary
from tests.frames import make_df
from tests.llm.corpora import EDGE_CASE_DOCS, make_corpus, random_text, collect_dicts

END_ID = 2


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.named("word_bpe_49k.json", END_ID, by_word=True)


def expected_tokens(vocabulary, examples):
    """Count the expected (document ID, position, token ID, document length, loss mask) tuples."""
    tokenizer = Tokenizer.from_file(vocabulary.path)
    token_counts = Counter()
    for doc_id, prompt, text in examples:
        prompt_encoding, response_encoding = tokenizer.encode_batch(
            [prompt or "", text or ""], add_special_tokens=False
        )
        token_ids = [*prompt_encoding.ids, *response_encoding.ids, END_ID]
        token_counts.update(
            (doc_id, i, token_id, len(token_ids), i >= len(prompt_encoding))
            for i, token_id in enumerate(token_ids)
        )
    return token_counts


def packed_tokens(sequences, limits):
    token_counts = Counter()
    assert len({row["sequence_id"] for row in sequences}) == len(sequences)
    for row in sequences:
        token_ids, segments, offset = (
            np.frombuffer(row["ids"], "<u4").tolist(),
            row["segments"],
            0,
        )
        for segment in segments:
            doc_id, doc_length, start, length, num_loss_tokens, segment_offset = (
                segment.values()
            )
            assert segment_offset == offset and length > 0
            segment_tokens = enumerate(token_ids[offset : offset + length])
            token_counts.update(
                (doc_id, start + i, token_id, doc_length, i >= length - num_loss_tokens)
                for i, token_id in segment_tokens
            )
            offset += length
        assert offset == len(token_ids) == row["n_tokens"] <= limits.tokens
        assert (
            sum(s["loss_tokens"] for s in segments)
            == row["n_loss_tokens"]
            <= limits.loss_tokens
        )
        assert len(segments) <= limits.segments
    return token_counts


def test_packing_preserves_all_tokens_with_little_padding(
    spark, vocabulary, monkeypatch
):
    monkeypatch.setattr(packing, "POOL_PIECES", 200)
    monkeypatch.setattr(packing, "EXAMPLES_PER_TASK", 500)
    docs = [*((n, random_text(n, n * 37 % 100)) for n in range(900)), *EDGE_CASE_DOCS]
    limits = SequenceLimits(1_024, 64, 1_024)
    sequences = collect_dicts(
        pack_examples(make_corpus(spark, docs), vocabulary, limits)
    )
    actual = packed_tokens(sequences, limits)
    assert actual == expected_tokens(
        vocabulary, [(doc_id, None, text) for doc_id, text in docs]
    )
    assert actual.total() > 0.98 * limits.tokens * len(sequences)


def test_instruction_packing_respects_token_segment_and_loss_limits(spark, vocabulary):
    rng = random.Random(2)
    limits = SequenceLimits(tokens=128, segments=4, loss_tokens=48)
    lengths = (0, 1, 2, 5, 20, 60)
    length_pairs = (rng.choices(lengths, k=2) for _ in range(200))
    examples = [
        (n, random_text(n, prompt_length), random_text(-n, response_length))
        for n, (prompt_length, response_length) in enumerate(length_pairs)
    ]
    examples += [(None, None, None), (1, "a question", None)]
    examples_df = make_df(spark, "doc_id long, question string, text string", examples)
    sequences = collect_dicts(
        pack_examples(examples_df, vocabulary, limits, prompt="question")
    )
    assert packed_tokens(sequences, limits) == expected_tokens(vocabulary, examples)


def test_dot_product_packing_pairs_complementary_segments():
    # Packing by token count alone would pair the first two, leaving two that cannot share a bin.
    sizes = np.array([(50, 1, 5), (50, 1, 5), (45, 1, 45), (45, 1, 45)])
    bins = dot_product_packing(sizes, np.array([100, 4, 50]))
    assert sorted(map(sorted, bins)) == [[0, 2], [1, 3]]


def test_empty_input_produces_no_sequences(spark, vocabulary):
    assert collect_dicts(pack_examples(make_corpus(spark, []), vocabulary)) == []
