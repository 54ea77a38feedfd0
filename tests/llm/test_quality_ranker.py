from __future__ import annotations

import zlib

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    documents,
    load_fixture_rows,
    make_edge_case_rows,
    generate_text,
    with_colliding_columns,
)
from tests.support import data_dir, collect_rows
from tillgate.llm import queries
from tillgate.llm.quality_ranker import classify, fit_ranker, extract_text_features
from tillgate.session import create_local_dataframe


def labels(spark, rows):
    return with_colliding_columns(
        create_local_dataframe(spark, rows, "doc_id long, quality int"),
        ["features", "strength"],
    )


def generate_noisy_text(seed, noise_percent):
    """Generate 100 words of synthetic text, appending symbols to the first ``noise_percent`` of them."""
    return " ".join(
        word + "###" * (index < noise_percent)
        for index, word in enumerate(generate_text(seed, 100).split())
    )


def test_ranker_learns_ordering_from_pairwise_preferences(spark):
    features = extract_text_features(
        documents(spark, [(n, generate_noisy_text(n, n % 100)) for n in range(400)])
    )
    pairs = [
        (n, m) for n in range(300) for m in range(0, 300, 7) if n % 100 < m % 100
    ] + [(None, 1), (1, 777)]
    ranker = fit_ranker(
        features,
        create_local_dataframe(spark, pairs, "winner long, loser long"),
        max_pairs=3000,
    )
    held_out_df = features.where("doc_id >= 300").select(
        "doc_id", ranker.strength(F.col("features")).alias("strength")
    )
    assert held_out_df.toPandas().rank().corr().loc["doc_id", "strength"] < -0.98


def test_reject_share_applies_to_all_rows_including_edge_cases(spark):
    rows = [
        (n, generate_noisy_text(n, n % 100)) for n in range(387)
    ] + make_edge_case_rows()
    label_rows = [(n, int(n < 50)) for n in range(100)] + [
        (1, 1),
        (None, 0),
        (101, None),
        (102, 7),
        (555_555, 0),
    ]
    scored = classify(
        documents(spark, rows), labels(spark, label_rows), reject_share=0.25
    ).toPandas()
    assert len(scored) == len(rows) and scored.score.between(0, 1).all()
    assert (~scored.accepted).sum() == pytest.approx(100, abs=2)
    assert (
        scored.strength[~scored.accepted].max() < scored.strength[scored.accepted].min()
    )
    for duplicate_doc_ids in ([9000, 9001], [-5]):
        assert scored.score[scored.doc_id.isin(duplicate_doc_ids)].nunique() == 1


def test_accepts_all_documents_when_a_label_class_is_missing(spark):
    scored = classify(documents(spark, [(1, "a"), (2, "###")]), labels(spark, [(1, 1)]))
    assert collect_rows(scored.select("score", "accepted")) == [(0.5, True)] * 2
    assert classify(documents(spark, []), labels(spark, [])).isEmpty()


def test_predicts_held_out_labels_without_leakage(spark):
    folder = data_dir("sf0.01")
    label_by_id = dict(load_fixture_rows("labels", "doc_id", "quality", scale="sf0.01"))
    scored = queries.quality_scores(spark, folder).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in scored
    )
    assert all(row.predicted == (row.score >= 0.5) for row in scored)
    held_out = {
        row.doc_id: row.predicted
        for row in scored
        if row.held_out and row.doc_id in label_by_id
    }
    assert not held_out.keys() & {
        row.doc_id for row in queries.training_labels(spark, folder).collect()
    }
    for label in (0, 1):
        correct = [
            predicted == label
            for doc_id, predicted in held_out.items()
            if label_by_id[doc_id] == label
        ]
        assert sum(correct) >= 0.9 * len(correct)
