"""Stupid-backoff scores from n-gram count tables that are partitioned by hash.

See Brants et al., "Large Language Models in Machine Translation" (EMNLP 2007). For every order, the documents are
exploded into n-grams, the n-grams are counted in shards of their hash, each shard's count table is joined to the
n-grams that fall into it, and the counts are summed into a score per document.

A row for every n-gram would shuffle many times the corpus. So documents travel in blocks: a block sends each of its
distinct n-grams once, and all that it sends to one shard share a row. This also pre-aggregates frequent words. Such
rows are built and read a batch at a time, so they stay cheap when a larger corpus has more shards and shorter rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillgate.llm.arrays import (
    to_binary_array,
    column,
    flatten_bytes,
    decode_varints,
    lengths_to_offsets,
    lengths_to_segment_ids,
    compress_uint64,
    iter_rows,
    concat_ranges,
    find_runs,
    encode_varints,
    decompress_uint64,
    hash_windows,
    window_starts,
)
from tillgate.llm.texts import (
    select_keyed_texts,
    get_shuffle_partitions,
    split_words,
    iter_text_blocks,
)
from tillgate.operators.frames import union_by_name
from tillgate.session import scratch_tables, write_intermediate_table

# Roles of a block's n-grams in a shard. Counted rows sort first, so the count table is complete before the join.
_COUNTED, _SCORED = 0, 1

_BLOCK_SCHEMA = "doc_ids array<long>, lengths binary, vocabulary_gaps binary, tokens binary, n_tokens long"
_NGRAMS_SCHEMA = (
    "shard long, block long, roles array<int>, hashes binary, counts binary"
)
_JOINED_COUNTS_SCHEMA = "block long, shard long, counts binary"
_SCORES_SCHEMA = "doc_id long, n_tokens long, n_backoffs long, log_score double"


def score_documents(
    docs: DataFrame,
    training: DataFrame | None = None,
    *,
    order: int = 3,
    backoff: float = 0.4,
    block_bytes: int = 4 << 20,
    shard_size: int = 1_000_000,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_backoffs``, ``log_score`` and ``perplexity`` for each row of ``docs``.

    A word's score is ``count(context, word) / count(context)`` for the longest context of fewer than ``order`` words
    that it was seen after, multiplied by ``backoff`` for each context word dropped. An out-of-vocabulary word backs off
    once more and gets a count of 1. ``log_score`` is the sum of the natural logs, and ``perplexity`` is ``exp`` of
    their negated mean. Text is tokenized with :func:`split_words`, and n-grams are identified by 64-bit hashes.

    The counts cover every n-gram in ``training``. If it is omitted, each document is scored against all *other* rows of
    ``docs`` (leave-one-out), since its own n-grams would prevent any backoff. Duplicates thus boost each other's score.

    Null or blank text has no tokens, a ``log_score`` of 0 and a null ``perplexity``. Ids may be null or duplicated,
    other columns are ignored, and empty input returns no rows. A task holds ``block_bytes`` of text and about
    ``shard_size`` n-grams in memory at a time; neither setting affects the result.
    """
    if order < 1 or not 0 < backoff <= 1:
        raise ValueError(
            "The order must be at least 1, and the backoff factor above 0 and at most 1."
        )
    leave_one_out = training is None
    if leave_one_out:
        blocks = _encode_blocks(docs, [_COUNTED, _SCORED], block_bytes)
    else:
        blocks = _encode_blocks(docs, [_SCORED], block_bytes).union(
            _encode_blocks(training, [_COUNTED], block_bytes)
        )

    with scratch_tables(docs.sparkSession) as save:
        blocks = save(blocks.withColumn("block", F.monotonically_increasing_id()))
        total_tokens = (
            blocks.filter(F.array_contains("roles", _COUNTED))
            .agg(F.sum("n_tokens"))
            .first()[0]
            or 0
        )
        n_partitions = get_shuffle_partitions(docs)
        shards = n_partitions * max(
            math.ceil(total_tokens / shard_size / n_partitions), 1
        )
        # Shuffle one order at a time, starting with the largest while disk usage is lowest.
        counts = union_by_name(
            save(_join_corpus_counts(blocks, size, shards, shard_size))
            for size in range(order, 0, -1)
        )

        def score_group(block: pa.Table, joined_counts: pa.Table) -> pa.Table:
            return _score_block(
                block.to_pylist()[0],
                joined_counts,
                order,
                backoff,
                total_tokens,
                leave_one_out,
            )

        blocks_to_score = blocks.filter(F.array_contains("roles", _SCORED)).groupBy(
            "block"
        )
        scores = write_intermediate_table(
            blocks_to_score.cogroup(counts.groupBy("block")).applyInArrow(
                score_group, _SCORES_SCHEMA
            )
        )
    return scores.withColumn(
        "perplexity", F.exp(-F.try_divide("log_score", "n_tokens"))
    )


def _encode_blocks(docs: DataFrame, roles: list[int], block_bytes: int) -> DataFrame:
    """Dictionary-encode documents into blocks of token ids, each with its own vocabulary of word hashes."""

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, block_bytes):
            words = split_words(block.column("text"))
            vocabulary, token_ids = np.unique(words.hashes, return_inverse=True)
            yield pa.record_batch(
                {
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, block.num_rows], block.column("doc_id")
                    ),
                    "lengths": [compress_uint64(words.per_text)],
                    "vocabulary_gaps": [
                        compress_uint64(np.diff(vocabulary, prepend=np.uint64(0)))
                    ],
                    "tokens": [compress_uint64(token_ids)],
                    "n_tokens": [len(token_ids)],
                }
            )

    return (
        select_keyed_texts(docs)
        .select("doc_id", "text")
        .mapInArrow(encode, _BLOCK_SCHEMA)
        .withColumn("roles", F.lit(roles))
    )


def _join_corpus_counts(
    blocks: DataFrame, size: int, shards: int, shard_size: int
) -> DataFrame:
    """Return the corpus counts of each scored block's distinct n-grams, per shard and in hash order."""
    n_partitions = get_shuffle_partitions(blocks)
    return (
        blocks.drop("doc_ids")
        .mapInArrow(partial(_explode_ngrams, size=size, shards=shards), _NGRAMS_SCHEMA)
        .repartitionById(n_partitions, (F.col("shard") % n_partitions).cast("int"))
        .withColumn("role", F.explode("roles"))
        .drop("roles")
        .sortWithinPartitions("shard", "role")
        .mapInArrow(
            partial(_count_and_join, shard_size=shard_size), _JOINED_COUNTS_SCHEMA
        )
        .withColumn("size", F.lit(size))
    )


def _explode_ngrams(
    batches: Iterable[pa.RecordBatch], size: int, shards: int
) -> Iterator[pa.RecordBatch]:
    for block in iter_rows(batches):
        words, lengths = _decode_block(block)
        hashes, counts = np.unique(
            hash_windows(words, size)[window_starts(lengths, size)], return_counts=True
        )
        if not len(hashes):
            continue
        shard_ids = ((hashes >> 32) * np.uint64(shards) >> 32).astype(np.int64)
        starts, sizes = find_runs(shard_ids)
        yield pa.record_batch(
            {
                "shard": shard_ids[starts],
                "block": np.full(len(starts), block["block"]),
                "roles": pa.repeat(
                    pa.scalar(block["roles"], pa.list_(pa.int32())), len(starts)
                ),
                "hashes": to_binary_array(hashes.view(np.uint8), 8 * sizes),
                "counts": to_binary_array(
                    counts.astype(np.int32).view(np.uint8), 4 * sizes
                ),
            }
        )


class _CountTable:
    """N-gram counts for one shard. Memory usage scales with distinct n-grams rather than total occurrences."""

    def __init__(self, buffer_size: int) -> None:
        # A trailing zero-count sentinel keeps every binary search result in bounds.
        self._hashes = [np.array([2**64 - 1], np.uint64)]
        self._counts = [np.zeros(1, np.int64)]
        self._buffer_size, self._buffered = buffer_size, 0

    def add(self, hashes: np.ndarray, counts: np.ndarray) -> None:
        self._hashes.append(hashes)
        self._counts.append(counts)
        self._buffered += len(hashes)
        if self._buffered > self._buffer_size:
            self._merge()

    def counts_of(self, hashes: np.ndarray) -> np.ndarray:
        if self._buffered:
            self._merge()
        indices = np.searchsorted(self._hashes[0], hashes)
        return self._counts[0][indices] * (self._hashes[0][indices] == hashes)

    def _merge(self) -> None:
        hashes = np.concatenate(self._hashes)
        counts = np.concatenate(self._counts)
        sort_indices = np.argsort(hashes)
        hashes = hashes[sort_indices]
        starts, _ = find_runs(hashes)
        self._hashes, self._counts, self._buffered = (
            [hashes[starts]],
            [np.add.reduceat(counts[sort_indices], starts)],
            0,
        )


def _count_and_join(
    batches: Iterable[pa.RecordBatch], shard_size: int
) -> Iterator[pa.RecordBatch]:
    table = _CountTable(shard_size)
    current_shard = None
    for batch in batches:
        shard_ids = column(batch, "shard")
        roles = column(batch, "role")
        for start, length in zip(*find_runs(shard_ids, roles), strict=True):
            if shard_ids[start] != current_shard:
                table = _CountTable(shard_size)
                current_shard = shard_ids[start]
            rows = batch.slice(start, length)
            hashes, sizes = flatten_bytes(rows.column("hashes"))
            if roles[start] == _COUNTED:
                table.add(
                    hashes.view(np.uint64),
                    flatten_bytes(rows.column("counts"))[0].view(np.int32),
                )
            else:
                varint_bytes, widths = encode_varints(
                    table.counts_of(hashes.view(np.uint64))
                )
                counts = to_binary_array(
                    varint_bytes,
                    np.add.reduceat(widths, lengths_to_offsets(sizes // 8)[:-1]),
                )
                yield rows.select(["block", "shard"]).append_column("counts", counts)


def _score_block(
    block: dict,
    joined_counts: pa.Table,
    order: int,
    backoff: float,
    total_tokens: int,
    leave_one_out: bool,
) -> pa.Table:
    words, lengths = _decode_block(block)
    doc_indices = lengths_to_segment_ids(lengths)
    sorted_counts = joined_counts.sort_by("shard")

    # Score every word as out-of-vocabulary first, then overwrite with each longer known n-gram that ends at it.
    context_counts = np.maximum(total_tokens - lengths[doc_indices] * leave_one_out, 1)
    ratios = 1 / context_counts
    matched_orders = np.zeros(len(words), np.int64)
    for size in range(1, min(order, lengths.max()) + 1):
        starts, ngram_ids = _sort_ngrams(words, lengths, size)
        encoded_counts = sorted_counts.column("counts").filter(
            sorted_counts.column("size").to_numpy() == size
        )
        counts = decode_varints(flatten_bytes(encoded_counts.combine_chunks())[0])[
            ngram_ids
        ]
        if leave_one_out:
            _, in_doc_counts = find_runs(ngram_ids, doc_indices[starts])
            counts -= in_doc_counts.repeat(in_doc_counts)
        match_ends = starts[counts > 0] + size - 1
        ratios[match_ends], matched_orders[match_ends] = (
            counts[counts > 0] / context_counts[match_ends],
            size,
        )
        context_counts = np.zeros(len(words) + 1, np.int64)
        context_counts[starts + size] = counts

    backoffs = np.bincount(
        doc_indices,
        np.minimum(concat_ranges(1, lengths), order) - matched_orders,
        len(lengths),
    )
    return pa.table(
        {
            "doc_id": pa.array(block["doc_ids"], pa.int64()),
            "n_tokens": lengths,
            "n_backoffs": backoffs.astype(np.int64),
            "log_score": np.bincount(doc_indices, np.log(ratios), len(lengths))
            + backoffs * math.log(backoff),
        }
    )


def _sort_ngrams(
    words: np.ndarray, lengths: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's n-gram start offsets sorted by hash and then position, and the dense rank of each hash."""
    starts = window_starts(lengths, size)
    hashes = hash_windows(words, size)[starts]
    sort_indices = hashes.argsort()
    ngram_ids = lengths_to_segment_ids(find_runs(hashes[sort_indices])[1])
    return np.sort(ngram_ids << 32 | starts[sort_indices]) & 0xFFFFFFFF, ngram_ids


def _decode_block(block: dict) -> tuple[np.ndarray, np.ndarray]:
    """Decode a block into its word hashes and per-document word counts."""
    return decompress_uint64(block["vocabulary_gaps"]).cumsum()[
        decompress_uint64(block["tokens"])
    ], decompress_uint64(block["lengths"]).astype(np.int64)
