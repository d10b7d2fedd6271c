"""Small test corpora with edge-case rows. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Hashable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.frames import make_df

Doc = tuple[int | None, str | None]

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_COLUMNS = (
    "row",
    "doc",
    "id",
    "size",
    "digest",
    "text_hash",
    "slices",
    "lines",
    "order",
    "a.b",
)


def random_text(seed: int, num_words: int, vocabulary: int = 5_000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def replace_words(text: str, *positions: int, mark: str = "edit") -> str:
    """Replace the word at each given position with `mark` followed by that position."""
    return " ".join(
        f"{mark}{n}" if n in positions else word
        for n, word in enumerate(text.split(" "))
    )


EDGE_CASE_DOCS: list[Doc] = [
    (9_001, None),
    (9_002, ""),
    (9_003, " \t\r\n\x0b\x0c"),
    (9_004, "?! ... ---"),
    (9_005, "One"),
    (9_006, "ÉCOLE école\u00a0Straße 東京 🙂 \x00\x01 " + "x" * 3_000),
    (9_007, random_text(1, 60_000)),
    (9_008, "a repeated row"),
    (9_008, "a repeated row"),
    (9_008, "the same id with another text"),
    (None, "a text without an id"),
    (None, None),
    (-(2**63), "the least id"),
    (2**63 - 1, "the greatest id"),
]


def make_corpus(spark: SparkSession, docs: Iterable[Doc]) -> DataFrame:
    """Create a documents DataFrame with `CLASHING_COLUMNS` added, each set to its own name."""
    df = make_df(spark, "doc_id long, text string", docs)
    return df.select("*", *(lit(name).alias(name) for name in CLASHING_COLUMNS))


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def keeps_clashing_columns(rows: Iterable[dict]) -> bool:
    return all(row[name] == name for row in rows for name in CLASHING_COLUMNS)


def tokenize_words(
    text: str | None, word_pattern: str = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
) -> list[str]:
    return re.findall(word_pattern, (text or "").encode().lower().decode())


def id_order(doc_id: int | None) -> tuple[bool, int]:
    return doc_id is None, doc_id or 0


def connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, set]:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components
