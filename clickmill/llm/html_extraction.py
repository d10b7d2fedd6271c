"""Extract the main text of web pages with wrappers inferred from pages of the same host.

Pages are shuffled once to partition them by host. Each task then aligns a cohort of pages with
adjacent URLs to infer a wrapper, and uses it to extract their text. Large hosts are split across
tasks and cohorts, so every page is aligned without waiting for the rest of its host.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, pmod, xxhash64

from clickmill.llm.arrays import chunk_batches
from clickmill.llm.frames import num_slices, with_slice_counts
from clickmill.llm.markup import read_page
from clickmill.llm.url_filter import url_host
from clickmill.llm.wrappers import Wrapper

EXTRACTED_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.binary(), "text": pa.string()}
)

# A cohort ends at whichever limit is reached first. Leftover pages join the host's last cohort.
COHORT_PAGES = 64
COHORT_BYTES = 8 << 20


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the article from each page's `html`, returning `page_id`, `url` and `text`.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and comments are
    removed. Character references are decoded, whitespace within a block is collapsed to one space,
    and blocks are separated by a blank line. A host's only page is extracted using its own markup.

    Null or empty HTML gives empty text. Pages without a host are aligned with each other. There is
    one output row per input row, including null ids and duplicates, so empty input gives empty
    output. Pages are never truncated, and other columns are ignored.
    """
    pages_with_host = pages.select(
        url_host(col("url")).cast("binary").alias("host"),
        col("page_id").cast("long"),
        col("url").cast("binary"),
        coalesce("html", lit("")).cast("binary").alias("html"),
    )
    host_counts = pages_with_host.groupBy("host").agg(count("*").alias("size"))
    slices = num_slices(pages.sparkSession, col("size"), COHORT_PAGES)
    return (
        with_slice_counts(pages_with_host, host_counts, "host", slices)
        .withColumn("slice", pmod(xxhash64("page_id", "url", "html"), col("slices")))
        .repartition("host", "slice")
        .sortWithinPartitions("host", "slice", "url", "page_id", "html")
        .mapInArrow(_extract_batches, "page_id long, url binary, text string")
        .withColumn("url", col("url").cast("string"))
    )


def _extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for chunk in chunk_batches(batches, columns=("html",))
        for row in chunk.to_pylist()
    )
    for _, host_rows in groupby(rows, lambda row: (row["host"], row["slice"])):
        for cohort in _split_into_cohorts(host_rows):
            pages = [read_page(row["html"].decode(errors="replace")) for row in cohort]
            texts = map(Wrapper(pages).main_text, pages)
            extracted = [{**row, "text": text} for row, text in zip(cohort, texts)]
            yield pa.RecordBatch.from_pylist(extracted, EXTRACTED_SCHEMA)


def _split_into_cohorts(rows: Iterable[dict]) -> Iterator[list[dict]]:
    pending: list[dict] = []
    current: list[dict] = []
    current_bytes = 0
    for row in rows:
        current.append(row)
        current_bytes += len(row["html"])
        if len(current) >= COHORT_PAGES or current_bytes >= COHORT_BYTES:
            if pending:
                yield pending
            pending, current, current_bytes = current, [], 0
    yield pending + current
