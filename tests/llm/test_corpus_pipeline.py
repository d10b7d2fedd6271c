"""Tests for the corpus pipeline stages, using the smallest sample plus synthetic documents."""

from __future__ import annotations

import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.frames import make_df
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    EDGE_CASE_DOCS,
    keeps_clashing_columns,
    collect_dicts,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def run_on(spark, data_root, tmp_path, monkeypatch):
    """Provide a function that runs the pipeline on documents and returns each stage's output."""
    stage_dfs = []
    original_store = corpus_pipeline.store

    def store_spy(df):
        stage_dfs.append(original_store(df))
        return stage_dfs[-1]

    def run(rows):
        docs_df = make_df(spark, DOCUMENTS_SCHEMA, rows).select(
            "*", *(lit(x).alias(x) for x in CLASHING_COLUMNS)
        )
        docs_df.write.parquet(f"{tmp_path}/documents.parquet")
        shutil.copy(data_root / "sf0.001/benchmark.parquet", tmp_path)
        monkeypatch.setattr(corpus_pipeline, "store", store_spy)
        assert corpus_pipeline.run(spark, str(tmp_path)) is stage_dfs[-1]
        assert all(stage_df.dtypes == docs_df.dtypes for stage_df in stage_dfs[:-1])
        return [collect_dicts(stage_df) for stage_df in stage_dfs]

    return run


def test_each_stage_removes_only_its_target_documents(run_on, data_root):
    sample = pq.read_table(data_root / "sf0.001/documents.parquet").to_pylist()
    benchmark_words = (
        pq.read_table(data_root / "sf0.001/benchmark.parquet")["text"][0]
        .as_py()
        .split()[:12]
    )
    words = [
        x
        for row in sample
        if row["lang"] == "en"
        for x in row["text"].split()
        if x.isalpha()
    ]

    def make_text(offset, words_per_line):
        doc_words = words[offset::7][:240]
        return "\n".join(
            " ".join(doc_words[i : i + words_per_line])
            for i in range(0, len(doc_words), words_per_line)
        )

    texts = {
        1_000: make_text(0, 20),
        1_001: "東京の天気は晴れです",
        1_002: make_text(0, 20),
        1_003: make_text(0, 60),
        1_004: " ".join([make_text(1, 20), *benchmark_words]),
        1_005: make_text(2, 20) + "\n" + make_text(0, 20).split("\n")[0].upper(),
    }
    synthetic_rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in [*texts.items(), *EDGE_CASE_DOCS]
    ]
    stage_outputs = run_on(
        [*(tuple(row.values()) for row in sample), *synthetic_rows, synthetic_rows[0]]
    )

    assert [
        sorted(x["doc_id"] for x in rows if x["doc_id"] in texts)
        for rows in stage_outputs
    ] == [
        [1_000, 1_000, 1_002, 1_003, 1_004, 1_005],
        [1_000, 1_000, 1_003, 1_004, 1_005],
        [1_000, 1_004, 1_005],
        [1_000, 1_005],
        [1_000, 1_005],
    ]
    cleaned_docs = {
        row["doc_id"]: (row["text"], row["lang"], row["n_chars"])
        for row in stage_outputs[3]
    }
    assert cleaned_docs[1_000] == (texts[1_000], "en", len(texts[1_000]))
    assert cleaned_docs[1_005] == (make_text(2, 20), "en", len(make_text(2, 20)))
    assert len(cleaned_docs) > 0.75 * len(sample) and keeps_clashing_columns(
        stage_outputs[3]
    )
    assert {segment["doc_id"] for segment in stage_outputs[4]} == set(cleaned_docs)


def test_empty_input_produces_no_rows_in_any_stage(run_on):
    assert run_on([]) == [[]] * len(corpus_pipeline.STAGES)
