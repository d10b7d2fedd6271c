"""Tests for the encoders and ORC token store, using full-text tokenization as the reference."""

from __future__ import annotations

import random
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pytest
from pyarrow import orc
from tokenizers import Tokenizer

from clickmill.llm import tokens
from clickmill.llm.token_store import read_tokens, write_tokens
from clickmill.llm.tokens import Encoder, Vocabulary, WordEncoder
from clickmill.sources import files
from tests.frames import collect_tuples
from tests.llm.corpora import EDGE_CASE_DOCS, make_corpus, id_order, random_text

END_ID = 2

# Synthetic fragments that combine to cover every kind of boundary where text could be split.
TEXT_FRAGMENTS = [
    *" \t\n\r\x0b\x01\x1c\x85\xa0\u1680\u2003\u2028\u205f\u3000",
    *"aZ7'.,!-_<|>éàßΣİ東🙂\u0301",
    *("  ", "'s", "'ll", "word", "<|endoftext|>", "<|startoftext|>"),
]


@pytest.mark.parametrize("kind", [Encoder, WordEncoder])
@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_full_text_tokenization(monkeypatch, kind, name):
    monkeypatch.setattr(tokens, "MAX_REMEMBERED_WORDS", 3_000)
    path = Vocabulary.named(name, END_ID).path
    rng = random.Random(5)
    encoder = kind(Path(path).read_text("utf-8"), END_ID)
    reference_tokenizer = Tokenizer.from_file(path)
    for count in (0, 700, 700, 700):
        texts = [
            None,
            "",
            *("".join(rng.choices(TEXT_FRAGMENTS, k=20)) for _ in range(count)),
        ]
        ids, offsets = encoder.encode_documents(pa.array(["skipped", *texts])[1:])
        for text, start, stop in zip(texts, offsets[:-1], offsets[1:], strict=True):
            expected = reference_tokenizer.encode(
                text or "", add_special_tokens=False
            ).ids
            assert ids[start:stop].tolist() == [*expected, END_ID], repr(text)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.named("byte_bpe_50k.json", END_ID, by_word=True)


@pytest.mark.parametrize(
    "docs",
    [[], [*((n * 7 % 50, random_text(n, n)) for n in range(50)), *EDGE_CASE_DOCS]],
)
def test_round_trip_preserves_text_and_sorts_by_doc_id(
    spark, configure, vocabulary, tmp_path, docs
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    write_tokens(make_corpus(spark, docs), vocabulary, str(tmp_path))
    rows = collect_tuples(read_tokens(spark, str(tmp_path)).orderBy("start"))
    decode = Tokenizer.from_file(vocabulary.path).decode

    assert [row[0] for row in rows] == sorted(
        (doc_id for doc_id, _ in docs), key=id_order
    )
    assert [row[1] for row in rows] == [0, *accumulate(len(row[3]) for row in rows)][
        :-1
    ]
    assert all(count == len(ids) and ids[-1] == END_ID for *_, count, ids in rows)
    decoded_docs = sorted(repr((doc_id, decode(ids[:-1]))) for doc_id, *_, ids in rows)
    assert decoded_docs == sorted(repr((doc_id, text or "")) for doc_id, text in docs)
    stored_id_columns = (
        orc.read_table(file)["ids"] for file in sorted(tmp_path.glob("documents/*.orc"))
    )
    assert [ids for column in stored_id_columns for ids in column.to_pylist()] == [
        row[3] for row in rows
    ]


def test_lookups_skip_stripes_and_row_groups(spark, vocabulary, tmp_path):
    docs_df = spark.range(0, 40_000, 2).selectExpr(
        "id AS doc_id", "sha2(string(id), 512) AS text"
    )
    write_tokens(
        docs_df, vocabulary, str(tmp_path), stripe_bytes=1 << 16, index_rows=1_000
    )
    assert (
        max(orc.ORCFile(file).nstripes for file in tmp_path.glob("documents/*.orc")) > 1
    )

    def count_scanned_rows(doc_id):
        df = spark.read.orc(files.qualify_path(spark, f"{tmp_path}/documents"))
        df = df.filter(df.doc_id == doc_id)
        df.collect()
        scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert 0 < count_scanned_rows(10_002) <= 1_000
    # Odd IDs are absent but within a row group's min/max range, so only the Bloom filter can skip it.
    assert min(count_scanned_rows(doc_id) for doc_id in (10_001, 20_001)) == 0
    lookup_df = read_tokens(spark, str(tmp_path)).filter("doc_id = 4")
    assert (
        "EqualTo(doc_id,4)" in lookup_df._jdf.queryExecution().executedPlan().toString()
    )
