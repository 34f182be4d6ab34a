"""Small synthetic test corpora and pure-Python reference implementations of the operators."""

from __future__ import annotations

import random
from collections.abc import Iterable
from itertools import combinations
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    *"id key version size count levels tokens row digest slot".split(),
    "odd.`name",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "two words",
    "It's  late.\n\n\nWe'll see:\tΟΔΟΣ, İstanbul, 12.5%... \u00a0 and\u2003 so\u0085 on  ",
    "ends <|endoftext|>\n\n<|endoftext|> and <|startoftext|>starts <|ENDOFTEXT|>",
    "e\u0301 \u0301 😀👍🏽 汉字没有空格。 \x00\x1c \ufeff\U000e0001",
    "a" * 5000,
]


def random_words(rng: random.Random, n_words: int) -> list[str]:
    letters = "abcdefghiklmnoprstuwłé"
    return ["".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(n_words)]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    words = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = random_words(rng, rng.randint(1, 2))
    return words


def create_documents_df(spark: SparkSession, texts: Iterable) -> DataFrame:
    """Create a DataFrame from texts or (ID, text) pairs, adding columns to test name collisions."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    ids, texts = zip(*rows) if rows else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return with_conflicting_columns(spark.createDataFrame(table).coalesce(2))


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    return rows.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def by_id(rows: DataFrame) -> dict:
    """Collect rows into a dict keyed by the first column, which must be unique."""
    collected = rows.collect()
    assert len({row[0] for row in collected}) == len(collected)
    return {row[0]: row for row in collected}


def shingles(text: str | None, n_words: int) -> frozenset:
    words = (text or "").encode().lower().split()
    starts = range(min(len(words), max(1, len(words) - n_words + 1)))
    return frozenset(tuple(words[start : start + n_words]) for start in starts)


def reference_components(ids: Iterable, edges: Iterable[tuple]) -> dict:
    components = {node: {node} for node in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_jaccard_components(sets: dict, threshold_percent: int) -> dict:
    """Map each key to its connected component using all-pairs Jaccard similarity."""

    def is_similar(left: frozenset, right: frozenset) -> bool:
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= threshold_percent * (
            len(left) + len(right) - overlap
        )

    return reference_components(
        sets,
        (pair for pair in combinations(sets, 2) if is_similar(*map(sets.get, pair))),
    )
