from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import load_fixture_rows, with_colliding_columns
from tests.support import assert_rows, data_dir, collect_rows
from tillgate.llm import queries
from tillgate.llm.vector_search import (
    BlockSearch,
    build_approximation_file,
    quantize_embedding,
    top_k,
)
from tillgate.session import create_local_dataframe


def make_vectors_df(spark, rows):
    return with_colliding_columns(
        create_local_dataframe(spark, rows, "vec_id long, vector array<long>"),
        ["tile", "score", "ids", "block"],
    )


def brute_force_knn(rows, query_vectors, k):
    valid_rows = [
        (vec_id, vector)
        for vec_id, vector in rows
        if vec_id is not None and vector is not None
    ]
    for query_id, query in query_vectors:
        scores = (
            (-math.sumprod(query[: len(row)], row[: len(query)]), n)
            for n, row in valid_rows
            if n != query_id
        )
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -score


@pytest.mark.parametrize(("bits", "spread"), [(1, 2), (5, 300), (8, 10**9)])
def test_ties_and_edge_cases_match_brute_force_across_pages_and_blocks(
    spark, bits, spread
):
    rows = list(
        enumerate(
            np.random.default_rng(bits).integers(-spread, spread, (400, 6)).tolist()
        )
    )
    rows += [(n, [spread] * 6) for n in range(400, 600)]
    rows += [
        (610, [0] * 6),
        (620, []),
        (630, [1, -1]),
        (640, [1] * 9),
        (None, [spread] * 6),
        (650, None),
        rows[400],
    ]
    vectors_df = make_vectors_df(spark, rows)
    pages = build_approximation_file(vectors_df, bits=bits, page_components=2000)
    query_vectors = {
        n: vector
        for n, vector in rows
        if n is not None and n % 10 == 0 and vector is not None
    }
    assert_rows(
        top_k(pages, vectors_df.filter("vec_id % 10 = 0"), 4, block_size=25),
        brute_force_knn(rows, query_vectors.items(), 4),
    )


def test_handles_fewer_than_k_candidates_and_empty_inputs(spark):
    small_df = make_vectors_df(spark, [(1, [2]), (2, [-3]), (3, [])])
    empty_df = make_vectors_df(spark, [])
    assert_rows(
        top_k(build_approximation_file(small_df), small_df.filter("vec_id = 1"), 5),
        [(1, 1, 3, 0), (1, 2, 2, -6)],
    )
    assert (
        top_k(build_approximation_file(empty_df), small_df, 5).isEmpty()
        and top_k(build_approximation_file(small_df), empty_df, 5).isEmpty()
    )


def test_score_bounds_prune_nearly_all_exact_reads(spark):
    rows = list(
        enumerate(np.random.default_rng(0).integers(-100, 100, (4000, 32)).tolist())
    )
    search = BlockSearch(
        [{"vec_id": n, "vector": vector} for n, vector in rows[:20]], 5
    )
    for page in build_approximation_file(make_vectors_df(spark, rows)).collect():
        search.scan(page.asDict())
    assert search.results().num_rows == 100 and search.reads < 0.02 * 20 * len(rows)


def test_invalid_embeddings_quantize_to_null(spark):
    rows = [
        ([0.5, -0.001],),
        ([],),
        (None,),
        ([1.0, None],),
        ([math.nan],),
        ([-math.inf],),
        ([1e30],),
    ]
    quantized_df = create_local_dataframe(spark, rows, "embedding array<float>").select(
        quantize_embedding(F.col("embedding"))
    )
    assert collect_rows(quantized_df) == [([128, -1],), ([],), *[(None,)] * 5]


def test_fixture_embeddings_match_brute_force(spark):
    rows = [
        (n, [math.floor(256 * x) for x in row])
        for n, row in load_fixture_rows("embeddings", "vec_id", "embedding")
    ]
    expected = brute_force_knn(rows, [row for row in rows if row[0] % 50 == 0], 5)
    assert_rows(queries.nearest_vectors(spark, data_dir("sf0.001")), expected)
