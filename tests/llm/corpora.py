"""Small synthetic corpora and edge-case rows that every operator must handle."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import data_dir
from tillgate.session import create_local_dataframe

# Column names that the operators use internally.
COLLIDING_COLUMNS = (
    "text_hash",
    "block",
    "score",
    "piece",
    "offset",
    "node",
    "label",
    "kept",
    "spans",
    "site",
    "whole",
    "hash",
)


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate deterministic text from synthetic lowercase words."""
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "bacedifoku")
    return " ".join(
        "w" + str(rng.randrange(vocabulary)).translate(digits_to_letters)
        for _ in range(num_words)
    )


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Return the text with up to ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def words_of(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def with_colliding_columns(
    df: DataFrame, column_names: Iterable[str] = COLLIDING_COLUMNS
) -> DataFrame:
    return df.withColumns({name: F.lit("clash") for name in column_names})


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a three-partition DataFrame from ``(doc_id, text)`` rows and add columns with colliding names."""
    return with_colliding_columns(
        create_local_dataframe(spark, rows, "doc_id long, text string").repartition(3)
    )


def make_edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return null, empty, blank, non-ASCII and very long texts; null, negative and duplicate IDs; and a duplicate row."""
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "ONE",
        "naïve 日本語 😀 \x00 text",
        generate_text(901, 30_000),
    ]
    return [
        *enumerate(texts, first_id),
        (None, generate_text(902, 60)),
        (None, generate_text(903, 60)),
        (-5, generate_text(904, 60)),
        (-5, generate_text(904, 60)),
        (-6, generate_text(905, 60)),
        (-6, generate_text(906, 60)),
    ]


def load_fixture_rows(table: str, *columns: str, scale: str = "sf0.001") -> list[tuple]:
    rows = pq.read_table(
        f"{data_dir(scale)}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]
