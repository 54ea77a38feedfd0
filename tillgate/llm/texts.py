"""Helpers for reading documents in size-bounded blocks, splitting them into words and dropping rejected ones."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillgate.llm.arrays import (
    flatten_bytes,
    lengths_to_offsets,
    slices_by_weight,
    hash_spans,
)

# Composite key that identifies a document even when its id is null or duplicated.
DOCUMENT_KEY = ("doc_id", "text_hash")


class Words(NamedTuple):
    """Word hashes, word lengths in bytes and word counts per text for a block of texts."""

    hashes: np.ndarray
    lengths: np.ndarray
    per_text: np.ndarray


def text_or_empty(text: Column) -> Column:
    return F.coalesce(text.cast("string"), F.lit(""))


def text_hash(text: Column) -> Column:
    return F.xxhash64(text_or_empty(text))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id``, ``text_hash`` and ``text`` to avoid column name collisions. Null text becomes empty."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        text_hash(F.col("text")).alias("text_hash"),
        text_or_empty(F.col("text")).alias("text"),
    )


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``rejected`` on ``doc_id`` and ``text_hash``, keeping all columns of ``docs``."""
    same_id = F.col("docs.doc_id").eqNullSafe(F.col("rejected.doc_id"))
    same_text = text_hash(F.col("docs.text")) == F.col("rejected.text_hash")
    return docs.alias("docs").join(
        rejected.select(*DOCUMENT_KEY).alias("rejected"), same_id & same_text, "anti"
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count, for stages whose cost Spark cannot estimate from data size."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = 1 << 18
) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks with at most ``max_bytes`` of ``text``. An oversized text gets its own block."""
    for batch in batches:
        if batch.num_rows:
            for block_slice in slices_by_weight(
                flatten_bytes(batch.column("text"))[1], max_bytes
            ):
                yield batch[block_slice]


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode texts to Python strings, using the replacement character for invalid UTF-8."""
    return [
        text.decode(errors="replace")
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace and hash the words, lowercasing ASCII letters only."""
    data, lengths = flatten_bytes(texts)
    offsets = lengths_to_offsets(lengths)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = in_word[1:] != in_word[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary[:-1] & in_word)
    ends = np.flatnonzero(is_boundary[1:] & in_word) + 1
    lowered = data | ((data >= ord("A")) & (data <= ord("Z"))).view(
        np.uint8
    ) * np.uint8(0x20)
    return Words(
        hash_spans(lowered, starts, ends),
        ends - starts,
        np.diff(np.searchsorted(starts, offsets)),
    )
