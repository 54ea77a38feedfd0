from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import with_colliding_columns
from tests.support import assert_rows, data_dir, executed_plan, collect_rows
from tillgate.llm import queries
from tillgate.llm.mixing import (
    classify_topic_by_keywords,
    sample_mixture,
    fit_sampling_probabilities,
    build_explicit_target,
    word_count,
)
from tillgate.session import create_local_dataframe

SCHEMA = "doc_id long, source string, lang string, n_tokens long"


def test_probabilities_and_sample_match_reference_raking(spark, many_tasks):
    rng = random.Random(1)
    token_counts = np.zeros((3, 2))
    rows = []
    for doc_id in range(30_000):
        source = rng.choices(range(3), (6, 3, 1))[0]
        lang = int(rng.random() < 0.2 + 0.1 * source)
        n_tokens = rng.randint(1, 20)
        rows.append((doc_id, "abc"[source], "xy"[lang], n_tokens))
        token_counts[source, lang] += n_tokens
    fitted_tokens = token_counts.copy()
    token_budget = 0.15 * token_counts.sum()
    for _ in range(100):
        fitted_tokens *= (
            token_budget * np.array([0.5, 0.25, 0.25]) / fitted_tokens.sum(axis=1)
        )[:, None]
        fitted_tokens *= token_budget * np.array([0.6, 0.4]) / fitted_tokens.sum(axis=0)

    targets = {
        "source": build_explicit_target(
            spark, "source", {"a": 2, "b": 1, "c": 1, "absent": 9}
        ),
        "lang": build_explicit_target(spark, "lang", {"x": 0.6, "y": 0.4}),
    }
    mixture_pdf = sample_mixture(
        create_local_dataframe(spark, rows, SCHEMA), targets, token_share=0.15
    ).toPandas()
    for weights, tolerance in (
        (mixture_pdf.probability, 1e-4),
        (mixture_pdf.sampled, 0.12),
    ):
        weighted_tokens = (
            (mixture_pdf.n_tokens * weights)
            .groupby([mixture_pdf.source, mixture_pdf.lang])
            .sum()
        )
        assert weighted_tokens.to_numpy() == pytest.approx(
            fitted_tokens.ravel(), rel=tolerance
        )


def test_handles_edge_cases_and_infeasible_target(spark, caplog):
    rows = [
        (1, "big", "x", 900),
        (None, "big", "x", None),
        (2, "big", "x", -7),
        *[(3, "small", "x", 5)] * 2,
        (4, None, "x", 80),
        (5, "unwanted", "x", 10),
        (6, "hollow", "x", 0),
    ]
    docs = with_colliding_columns(
        create_local_dataframe(spark, rows, SCHEMA),
        ["probability", "sampled", "rate", "value_0"],
    )
    target = build_explicit_target(
        spark, "source", {"big": 6, "small": 3, None: 1, "hollow": 5, "unwanted": 0}
    )
    mixture_df = sample_mixture(docs, {"source": target}, token_share=0.3)
    expected = [
        (1, 0.2),
        (None, 0.2),
        (2, 0.2),
        (3, 1.0),
        (3, 1.0),
        (4, 0.375),
        (5, 0.0),
        (6, 0.0),
    ]
    assert_rows(
        mixture_df.select("doc_id", "probability", "rate"),
        [(*row, "clash") for row in expected],
    )
    assert mixture_df.where(
        "probability IN (0, 1) AND sampled != (probability = 1)"
    ).isEmpty()
    assert "missed by 26.67%" in caplog.text


def test_empty_input(spark):
    assert fit_sampling_probabilities(
        create_local_dataframe(spark, [], SCHEMA),
        {"source": build_explicit_target(spark, "source", {"a": 1})},
    ).isEmpty()


def test_classifies_topics_and_counts_words(spark):
    texts = [
        (None,),
        ("",),
        ("A GOAL,\ta\nmatch: a vote",),
        ("vote goal",),
        ("x " * 100_000 + "vote",),
    ]
    topic_keywords = {"politics": ["vote"], "sport": ["goal", "match"]}
    docs = create_local_dataframe(spark, texts, "text string")
    result_df = docs.select(
        classify_topic_by_keywords(F.col("text"), topic_keywords),
        word_count(F.col("text")),
    )
    assert collect_rows(result_df) == [
        ("general", 0),
        ("general", 0),
        ("sport", 6),
        ("politics", 2),
        ("politics", 100_001),
    ]


def test_fixture_documents_meet_all_targets_without_python_udfs(spark):
    mixture_df = queries.source_mix(spark, data_dir("sf0.1"))
    assert not re.search("Python|Pandas|Arrow", executed_plan(mixture_df))
    mixture_pdf = mixture_df.toPandas()
    for dimension, exponent in queries.MIXING_EXPONENTS.items():
        weights = mixture_pdf.groupby(dimension).n_tokens.sum() ** exponent
        expected_shares = (mixture_pdf.n_tokens * mixture_pdf.probability).groupby(
            mixture_pdf[dimension]
        ).sum() / (mixture_pdf.n_tokens.sum() / 2)
        assert expected_shares.to_numpy() == pytest.approx(
            (weights / weights.sum()).to_numpy(), rel=2e-3
        )
