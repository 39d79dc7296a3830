"""Builders for small test corpora. All words and edge-case texts are synthetic."""

from __future__ import annotations

import re
import string
from collections.abc import Iterable
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "One",
    "two words",
    "É é a\u00a0b c\u2028d \x00 \x1c\x85 🎁 İ ß",
    "\n\nfirst line\r\n\r\n  \nfirst line\r\nlast line\n",
    "x" * 20_000,
    "ha " * 3000,
]

# Names that operators use for their intermediate columns.
COLLIDING_COLUMNS = (
    "key",
    "found",
    "measures",
    "line",
    "position",
    "count",
    "hash",
    "target",
    "digest",
    "row",
    "item",
    "rank",
)

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)


def generate_text(rng: Random, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices("bcdfghaeiou", k=rng.randint(4, 7)))
        for _ in range(num_words)
    )


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    """Randomly insert or replace words in ``text``, often using stop words shared with other edits."""
    tokens = text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(tokens))
        tokens[index : index + rng.randint(0, 1)] = rng.choice(
            [["the"], ["of", "it"], [generate_text(rng, 1)]]
        )
    return " ".join(tokens)


def words(text: str | None, lower: bool = True) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER if lower else {})
    )


def shingles(tokens: list[str], width: int = 5) -> set[tuple[str, ...]]:
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, 1))
        if tokens
    }


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, source])`` tuples, with extra columns to expose name collisions."""
    table = pa.Table.from_pylist(
        [dict(zip(_DOCUMENT_SCHEMA.names, row)) for row in rows], _DOCUMENT_SCHEMA
    )
    return spark.createDataFrame(table).withColumns(
        {name: lit(name) for name in COLLIDING_COLUMNS}
    )


def read_sample_rows(
    data_dir: str,
    table: str = "documents",
    columns: tuple[str, ...] = ("doc_id", "text"),
) -> list[tuple]:
    rows = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def assert_columns_untouched(rows: list) -> None:
    assert all(row[name] == name for row in rows for name in COLLIDING_COLUMNS)
