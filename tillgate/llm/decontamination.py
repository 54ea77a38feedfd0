"""Detection of benchmark items in a corpus, including copies with changed numbers, names or units.

Items and documents are tokenized as templates (see :mod:`tillgate.llm.templates`), and their sliding token windows are
joined on hash. Windows that match at the same relative offset form an alignment. An alignment is kept only if its slot
mapping is consistent: a value repeated in the item is also repeated in the document, and distinct names stay distinct.

A size-capped Bloom filter of the benchmark windows prunes document windows before the join. It has no false negatives,
so a larger benchmark only lets more rows reach the join.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillgate.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    hash_windows,
    window_starts,
)
from tillgate.llm.templates import NAME, TYPE_MASK, TemplateTokenizer, Tokens
from tillgate.llm.texts import (
    DOCUMENT_KEY,
    decode_texts,
    select_keyed_texts,
    iter_text_blocks,
)
from tillgate.operators.joins import skew_join
from tillgate.session import write_intermediate_table

# Approximate Bloom filter bits per window, and the maximum filter size (16 MB).
_BITS_PER_WINDOW, _MAX_FILTER_BITS = 256, 1 << 27
_WINDOW_SCHEMA = "doc_id long, text_hash long, is_template boolean, hash long, place long, slots array<long>"


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 8,
    min_matched: int = 13,
    min_item_tokens: int = 5,
) -> DataFrame:
    """Find leaked benchmark items, returning one row per document and item.

    ``benchmark`` has ``item_id`` and ``text``. The output has ``doc_id``, ``text_hash``, ``item_id``, ``coverage`` and
    ``reparameterised``. An item has leaked if consistent matches of ``window`` tokens cover at least ``min_matched`` of
    its tokens, or all of a shorter item; ``coverage`` is the fraction covered. Case, whitespace and punctuation are
    ignored. Windows that are mostly slots are too generic, so they only match verbatim.

    Null or blank texts and items with fewer than ``min_item_tokens`` tokens never match. Duplicate rows count once.
    Ids may be null or duplicated, other columns are ignored, and empty input returns no rows.
    """
    if not 1 <= min_item_tokens <= window:
        raise ValueError(
            "The shortest item has at least 1 token and no more than a window."
        )
    tokenizer = TemplateTokenizer()
    items = select_keyed_texts(
        benchmark.select(F.col("item_id").alias("doc_id"), "text")
    ).distinct()
    item_windows = write_intermediate_table(
        _build_item_windows(items, tokenizer, window, min_item_tokens)
    )
    doc_windows = _build_document_windows(
        select_keyed_texts(docs), item_windows, tokenizer
    )

    group_cols = [*DOCUMENT_KEY, "item_id", "item_hash", "is_template", "n_tokens"]
    slot_pairs = F.zip_with(
        "item_slots",
        "slots",
        lambda item, doc: F.struct(item.alias("item"), doc.alias("doc")),
    )
    alignments = (
        skew_join(doc_windows, item_windows, ["hash", "is_template"])
        .groupBy(*group_cols, F.col("place") - F.col("item_place"))
        .agg(
            _union_arrays(
                F.sequence("item_place", F.col("item_place") + F.col("width") - 1)
            ).alias("covered"),
            _union_arrays(slot_pairs).alias("fills"),
        )
        .filter(_is_consistent(F.col("fills")))
        .select(
            *group_cols,
            "covered",
            F.exists("fills", lambda slot: slot["item"] != slot["doc"]).alias(
                "is_changed"
            ),
        )
    )
    return (
        alignments.withColumn("token", F.explode("covered"))
        .groupBy(*group_cols)
        .agg(
            F.size(F.collect_set("token")).alias("matched"),
            F.bool_or("is_changed").alias("is_changed"),
        )
        .filter(F.col("matched") >= F.least("n_tokens", F.lit(min_matched)))
        .withColumns(
            {
                "coverage": F.col("matched") / F.col("n_tokens"),
                "is_verbatim": ~F.col("is_changed"),
            }
        )
        .groupBy(*DOCUMENT_KEY, "item_id")
        .agg(F.max(F.struct("coverage", "is_verbatim")).alias("best"))
        .select(
            *DOCUMENT_KEY,
            "item_id",
            "best.coverage",
            (~F.col("best.is_verbatim")).alias("reparameterised"),
        )
    )


def flag_documents(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the highest-coverage leak for each row of ``docs``.

    The leak is reported as ``item_id``, ``coverage`` and ``reparameterised``, with ties broken by lowest ``item_id``.
    Clean documents have a null ``item_id`` and zero coverage.
    """
    ranked_leak = F.struct(
        (-F.col("coverage")).alias("rank"), "item_id", "coverage", "reparameterised"
    )
    leaks_by_doc = leaks.groupBy(*DOCUMENT_KEY).agg(
        F.count("*").alias("n_items"), F.min(ranked_leak).alias("fullest")
    )
    return skew_join(
        select_keyed_texts(docs).drop("text"),
        leaks_by_doc,
        DOCUMENT_KEY,
        "left",
        nulls_match=True,
    ).select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        "fullest.item_id",
        F.coalesce("fullest.coverage", F.lit(0.0)).alias("coverage"),
        F.coalesce("fullest.reparameterised", F.lit(False)).alias("reparameterised"),
    )


def _union_arrays(arrays: Column) -> Column:
    """Aggregate arrays into their distinct union.

    An alignment has at most one match per item window, so the aggregate is bounded by the item's size.
    """
    return F.array_distinct(F.flatten(F.collect_set(arrays)))


def _is_consistent(slot_pairs: Column) -> Column:
    def is_unique(slots: Column, side: str) -> Column:
        return F.size(F.array_distinct(slots[side])) == F.size(slots)

    name_pairs = F.filter(
        slot_pairs, lambda slot: slot["item"].bitwiseAND(TYPE_MASK) == NAME
    )
    return is_unique(slot_pairs, "item") & is_unique(name_pairs, "doc")


def _build_item_windows(
    items: DataFrame, tokenizer: TemplateTokenizer, window: int, min_item_tokens: int
) -> DataFrame:
    """Build the literal and template windows of each item. Items shorter than ``window`` get one narrower window."""

    def generate_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, is_template, tokens in _tokenize_batches(batches, tokenizer):
            cumulative_slots = lengths_to_offsets(tokens.values > 0)
            for width in range(min_item_tokens, window + 1):
                starts = window_starts(tokens.per_text, width)
                n_tokens = tokens.per_text.repeat(tokens.per_text)[starts]
                is_informative = (
                    2 * (cumulative_slots[starts + width] - cumulative_slots[starts])
                    <= width
                )
                keep_mask = is_informative & (np.minimum(n_tokens, window) == width)
                hashes = hash_windows(tokens.hashes, width)
                window_batch = _build_window_batch(
                    block, is_template, tokens, hashes, starts[keep_mask], width
                )
                window_batch = window_batch.append_column(
                    "width", pa.array(np.full(window_batch.num_rows, width))
                )
                yield window_batch.append_column(
                    "n_tokens", pa.array(n_tokens[keep_mask])
                )

    renames = {
        "doc_id": "item_id",
        "text_hash": "item_hash",
        "place": "item_place",
        "slots": "item_slots",
    }
    return items.mapInArrow(
        generate_windows, f"{_WINDOW_SCHEMA}, width long, n_tokens long"
    ).withColumnsRenamed(renames)


def _build_document_windows(
    texts: DataFrame, item_windows: DataFrame, tokenizer: TemplateTokenizer
) -> DataFrame:
    """Build document windows for each item window width, keeping those that pass the benchmark's Bloom filter."""
    n_windows, widths = item_windows.agg(F.count("*"), F.collect_set("width")).first()
    bloom_broadcast = texts.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_windows, n_windows)
    )

    def generate_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bloom = bloom_broadcast.value

        def is_set(bits: np.ndarray) -> np.ndarray:
            return (
                bloom.take((bits >> 6).view(np.int64) & len(bloom) - 1) >> (bits & 63)
                & 1
                == 1
            )

        for block, is_template, tokens in _tokenize_batches(batches, tokenizer):
            text_ends = tokens.per_text.cumsum()
            for width in widths:
                hashes = hash_windows(tokens.hashes, width)
                starts = np.flatnonzero(is_set(hashes))
                is_within_text = (
                    starts + width <= text_ends[text_ends.searchsorted(starts, "right")]
                )
                starts = starts[is_set(hashes[starts] >> 32) & is_within_text]
                if len(starts):
                    yield _build_window_batch(
                        block, is_template, tokens, hashes, starts, width
                    )

    return texts.mapInArrow(generate_windows, _WINDOW_SCHEMA)


def _build_bloom_filter(windows: DataFrame, n_windows: int) -> np.ndarray:
    """Build a Bloom filter as an array of 64-bit words. Each 32-bit half of a window's hash sets one bit."""
    n_words = (
        min(1 << ((n_windows + 1) * _BITS_PER_WINDOW).bit_length(), _MAX_FILTER_BITS)
        // 64
    )
    words = (
        windows.select(
            F.explode(F.array("hash", F.shiftrightunsigned("hash", 32))).alias("bit")
        )
        .groupBy(F.shiftrightunsigned("bit", 6).bitwiseAND(n_words - 1))
        .agg(F.bit_or(F.expr("shiftleft(1L, int(bit & 63))")))
        .toArrow()
    )
    bloom = np.zeros(n_words, np.int64)
    bloom[words.column(0).to_numpy()] = words.column(1).to_numpy()
    return bloom.view(np.uint64)


def _tokenize_batches(
    batches: Iterable[pa.RecordBatch], tokenizer: TemplateTokenizer
) -> Iterator[tuple[pa.RecordBatch, bool, Tokens]]:
    for block in iter_text_blocks(batches):
        literal, template = tokenizer.read(decode_texts(block.column("text")))
        yield block, False, literal
        yield block, True, template


def _build_window_batch(
    block: pa.RecordBatch,
    is_template: bool,
    tokens: Tokens,
    hashes: np.ndarray,
    starts: np.ndarray,
    width: int,
) -> pa.RecordBatch:
    offsets = lengths_to_offsets(tokens.per_text)
    row_indices = offsets.searchsorted(starts, "right") - 1
    slot_values = tokens.values[starts[:, None] + np.arange(width)].view(np.int64)
    return pa.record_batch(
        {
            **{name: block.column(name).take(row_indices) for name in DOCUMENT_KEY},
            "is_template": np.full(len(starts), is_template),
            "hash": hashes[starts].view(np.int64),
            "place": starts - offsets[row_indices],
            "slots": to_list_array(
                slot_values[slot_values != 0], np.count_nonzero(slot_values, axis=1)
            ),
        }
    )
