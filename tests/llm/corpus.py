"""Synthetic documents for testing the corpus operators."""

import random
import re
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

SYLLABLES = "ba ke li mo nu ra se ti vo zu ña é ö".split()

# Null and empty texts, unusual whitespace, a null ID, a duplicate row, and two texts with the same ID.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\v\f"),
    (9004, "One"),
    (9005, "\ufeffÉté\u00a0à 𝒳 \x00 二つ\x1cTHE end"),
    (None, "a text without an id"),
    (9006, "twice the very same row"),
    (9006, "twice the very same row"),
    (9007, "one of two texts under an id"),
    (9007, "and here stands the other"),
]

# Column names that the operators use internally, and one that needs quoting.
COLLIDING_COLUMNS = (
    "key",
    "_key",
    "row",
    "_result",
    "_salt",
    "_found",
    "_plan",
    "_number",
    "bytes",
    "label",
    "draw",
    "a.b",
)


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    """Split `text` on ASCII whitespace, lowercasing only A-Z."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def documents(
    spark: SparkSession, rows, schema: str = "doc_id long, text string"
) -> DataFrame:
    """Build a three-partition DataFrame from `rows`, with an extra column for each name in `COLLIDING_COLUMNS`."""
    return (
        make_df(spark, schema, rows)
        .repartition(3)
        .select("*", *[F.lit(name).alias(name) for name in COLLIDING_COLUMNS])
    )


def collect_results(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect `columns` as tuples, asserting that the extra columns added by `documents` were preserved."""
    rows = df.toArrow().to_pylist()
    assert all(row[name] == name for row in rows for name in COLLIDING_COLUMNS)
    return [tuple(row[name] for name in columns) for row in rows]


def has_same_rows(actual, expected) -> bool:
    return Counter(map(repr, actual)) == Counter(map(repr, expected))


def find_component_ids(ids: list[int], has_edge) -> list[int]:
    """Return the minimum ID in each node's connected component. `has_edge(i, j)` tests adjacency by index."""
    edges = [(i, j) for i in range(len(ids)) for j in range(i) if has_edge(i, j)]
    component_ids = list(ids)
    while any(component_ids[i] != component_ids[j] for i, j in edges):
        for i, j in edges:
            component_ids[i] = component_ids[j] = min(
                component_ids[i], component_ids[j]
            )
    return component_ids
