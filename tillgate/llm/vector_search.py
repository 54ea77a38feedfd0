"""Exact top-k search by inner product over a vector-approximation file (VA-file).

See Weber, Schek and Blott, "A Quantitative Analysis and Performance Study for Similarity-Search Methods in
High-Dimensional Spaces" (VLDB 1998). Each dimension is split into equal-frequency bins, and a vector is approximated
by its grid cell. Scanning the cells gives a lower and an upper bound for every score. Exact vectors are then scored
in descending order of upper bound, until all remaining bounds are below the k-th best score.

The file is a table of pages, each with its own bin edges. Queries are processed in blocks, and a task keeps each
block's running top-k across pages, so pruning improves as it scans. Components are integers, which makes ties exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillgate.llm.arrays import (
    column,
    iter_rows,
    concat_ranges,
    find_runs,
    slices_by_weight,
)
from tillgate.llm.texts import get_shuffle_partitions
from tillgate.operators.frames import union_by_name
from tillgate.operators.ranking import top_n_per_group
from tillgate.session import write_intermediate_table

# Number of exact vectors scored per query before its k-th best score is rechecked.
_READ_BATCH_SIZE = 8
# Bounds are widened by this fraction of the maximum possible score to allow for floating-point error.
_ROUNDING_TOLERANCE = 1e-12

_PAGES_SCHEMA = "n_marks long, ids binary, marks binary, cells binary, exact binary"


def quantize_embedding(embedding: Column, scale: int = 256) -> Column:
    """Quantize each component to ``floor(scale * x)``.

    Returns null if the vector is null, contains a null or non-finite component, or has a norm so large that a score
    could overflow 64 bits.
    """
    scaled = F.transform(embedding, lambda component: component.cast("double") * scale)
    squared_norm = F.aggregate(
        scaled, F.lit(0.0), lambda acc, component: acc + component * component
    )
    return F.when(
        squared_norm < 9e18, F.transform(scaled, lambda component: F.floor(component))
    )


def build_approximation_file(
    vectors: DataFrame, *, bits: int = 5, page_components: int = 1 << 17
) -> DataFrame:
    """Build index pages from rows of ``vec_id`` and integer ``vector``, with ``2 ** bits`` bins per dimension.

    Rows with a null id or vector are dropped, and duplicate rows remain separate candidates. Shorter vectors are
    zero-padded. Other columns are ignored. The pages are written to shared storage, so a retried task reads the
    same pages.
    """
    if not 1 <= bits <= 8:
        raise ValueError("A dimension takes from 1 to 8 bits.")

    def build_pages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(pa.RecordBatch.drop_null, batches):
            lengths = batch.column("vector").value_lengths().to_numpy()
            for page_slice in slices_by_weight(
                np.maximum(lengths, 64), page_components
            ):
                page = batch[page_slice]
                exact = _pad_vectors(
                    page.column("vector").flatten().to_numpy(), lengths[page_slice]
                )
                bin_edges = np.sort(exact, axis=0)[
                    np.linspace(0, len(exact) - 1, 2**bits + 1).astype(int)
                ]
                cells = sum(
                    ((exact > edge).view(np.uint8) for edge in bin_edges[1:-1]),
                    np.uint8(0),
                )
                arrays = {
                    "ids": column(page, "vec_id"),
                    "marks": bin_edges,
                    "cells": cells,
                    "exact": exact,
                }
                fields = {name: array.tobytes() for name, array in arrays.items()}
                yield pa.RecordBatch.from_pylist(
                    [{"n_marks": len(bin_edges), **fields}]
                )

    return write_intermediate_table(
        _cast_vectors(vectors).mapInArrow(build_pages, _PAGES_SCHEMA)
    )


def top_k(
    pages: DataFrame, queries: DataFrame, k: int, *, block_size: int = 1000
) -> DataFrame:
    """Return the top ``k`` matches for each query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``pages`` comes from :func:`build_approximation_file`, and ``queries`` has ``vec_id`` and ``vector``. Rows with
    the query's own id are excluded, ties go to the smaller id, and a query with fewer than ``k`` candidates returns
    them all. Queries with a null id or vector are dropped, and the rest are deduplicated by id, keeping the minimum
    vector. The result is empty if either input is. A task holds about ``block_size`` queries and one page at a time.
    """
    if k < 1:
        raise ValueError("A search returns at least 1 row per query.")
    queries = (
        _cast_vectors(queries)
        .dropna()
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )
    num_blocks = max(math.ceil(queries.count() / block_size), 1)
    # With few query blocks, shard the pages so that all tasks have work. A tile is a (block, shard) pair.
    num_partitions = get_shuffle_partitions(pages)
    num_shards = max(min(math.ceil(num_partitions / num_blocks), pages.count()), 1)

    def explode_tiles(start: Column, count: int, step: int) -> Column:
        return F.explode(
            F.sequence(start, start + (count - 1) * step, F.lit(step))
        ).alias("tile")

    tiled_queries = (
        queries.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks)).alias("block"))
        .agg(F.collect_list(F.struct("vec_id", "vector")).alias("queries"))
        .select(explode_tiles(F.col("block") * num_shards, num_shards, 1), "queries")
    )
    tiled_pages = pages.select(
        explode_tiles(
            F.pmod(F.xxhash64("ids"), F.lit(num_shards)), num_blocks, num_shards
        ),
        "*",
    )

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in groupby(iter_rows(batches), itemgetter("tile")):
            if query_block := next(rows)["queries"]:
                searcher = BlockSearch(query_block, k)
                for page in rows:
                    searcher.scan(page)
                yield searcher.results()

    tile_results = (
        union_by_name([tiled_queries, tiled_pages])
        .repartitionById(num_partitions, (F.col("tile") % num_partitions).cast("int"))
        .sortWithinPartitions("tile", F.col("queries").isNull())
        .mapInArrow(search_partition, "query_id long, vec_id long, score long")
    )
    ranked = top_n_per_group(tile_results, ["query_id"], [F.desc("score"), "vec_id"], k)
    return ranked.select("query_id", F.col("position").alias("rank"), "vec_id", "score")


class BlockSearch:
    """Tracks the running top-k for a block of queries. ``reads`` counts the exact scores computed."""

    def __init__(self, queries: list[dict], k: int) -> None:
        vectors = [query["vector"] for query in queries]
        self._ids = np.array([query["vec_id"] for query in queries], np.int64)
        self._vectors = _pad_vectors(
            [value for vector in vectors for value in vector],
            np.array(list(map(len, vectors))),
        )
        self._k, self.reads = k, 0
        self._best = np.zeros((3, 0), np.int64)
        self._kth_score = np.full(len(queries), -np.inf)

    def scan(self, page: dict) -> None:
        ids = np.frombuffer(page["ids"], np.int64)
        page_dims = len(page["cells"]) // len(ids)
        queries = self._vectors[:, :page_dims]
        shared_dims = queries.shape[1]
        bin_edges = np.frombuffer(page["marks"], np.int64).reshape(
            page["n_marks"], page_dims
        )[:, :shared_dims]
        cells = np.frombuffer(page["cells"], np.uint8).reshape(len(ids), page_dims)[
            :, :shared_dims
        ]
        exact = np.frombuffer(page["exact"], np.int64).reshape(len(ids), page_dims)[
            :, :shared_dims
        ]

        query_idx, row_idx, bounds = self._candidates(
            queries.astype(float), ids, bin_edges.astype(float), cells.astype(int)
        )
        offsets = query_idx.searchsorted(np.arange(len(queries) + 1))
        cursors = offsets[:-1].copy()
        ends = offsets[1:]
        active = np.arange(len(queries))
        while len(active := active[cursors[active] < ends[active]]):
            active = active[bounds[cursors[active]] >= self._kth_score[active]]
            batch = concat_ranges(
                cursors[active],
                np.minimum(ends[active] - cursors[active], _READ_BATCH_SIZE),
            )
            scores = np.einsum(
                "ij,ij->i", queries[query_idx[batch]], exact[row_idx[batch]]
            )
            self._offer(query_idx[batch], ids[row_idx[batch]], scores)
            cursors[active] += _READ_BATCH_SIZE

    def results(self) -> pa.RecordBatch:
        query_idx, ids, scores = self._best
        return pa.record_batch(
            {"query_id": self._ids[query_idx], "vec_id": ids, "score": scores}
        )

    def _candidates(
        self,
        queries: np.ndarray,
        ids: np.ndarray,
        bin_edges: np.ndarray,
        cells: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, row index and upper bound of unpruned pairs, by query and then descending bound."""
        low = np.take_along_axis(bin_edges, cells, 0)
        high = np.take_along_axis(bin_edges, cells + 1, 0)
        midpoints = queries @ ((low + high) / 2).T
        radii = (
            np.abs(queries)
            @ ((high - low) / 2 + _ROUNDING_TOLERANCE * np.abs(bin_edges).max(axis=0)).T
        )
        is_self_match = self._ids[:, None] == ids
        midpoints[is_self_match] = -np.inf

        thresholds = self._kth_score.copy()
        if len(ids) >= self._k:
            is_unset = np.isinf(thresholds)
            thresholds[is_unset] = np.partition(
                midpoints[is_unset] - radii[is_unset], -self._k, axis=1
            )[:, -self._k]
        upper_bounds = midpoints + radii
        query_idx, row_idx = np.nonzero(
            (upper_bounds >= thresholds[:, None]) & ~is_self_match
        )
        bounds = upper_bounds[query_idx, row_idx]
        order = np.lexsort((-bounds, query_idx))
        return query_idx[order], row_idx[order], bounds[order]

    def _offer(
        self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        self.reads += len(scores)
        merged = np.hstack(
            (
                self._best,
                np.vstack((query_idx, ids, scores))[
                    :, scores >= self._kth_score[query_idx]
                ],
            )
        )
        merged = merged[:, np.lexsort((merged[1], -merged[2], merged[0]))]
        ranks = concat_ranges(1, find_runs(merged[0])[1])
        self._best, kth_best = merged[:, ranks <= self._k], merged[:, ranks == self._k]
        self._kth_score[kth_best[0]] = kth_best[2]


def _cast_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )


def _pad_vectors(components: np.ndarray | list[int], lengths: np.ndarray) -> np.ndarray:
    matrix = np.zeros((len(lengths), lengths.max()), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = components
    return matrix
