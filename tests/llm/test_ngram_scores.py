from __future__ import annotations

import math
from collections import Counter

import pytest

from tests.llm.corpora import (
    documents,
    load_fixture_rows,
    make_edge_case_rows,
    generate_text,
    words_of,
)
from tests.support import assert_rows, data_dir
from tillgate.llm import queries
from tillgate.llm.ngram_scores import score_documents


def count_ngrams(texts, order):
    """Count n-grams up to ``order``, keyed by word tuple. The empty tuple maps to the total word count."""
    counts = Counter()
    for words in map(words_of, texts):
        counts[()] += len(words)
        counts.update(
            tuple(words[start : start + n])
            for n in range(1, order + 1)
            for start in range(len(words) - n + 1)
        )
    return counts


def brute_force_backoff_scores(rows, training_texts=None, order=3, backoff_factor=0.4):
    corpus_counts = count_ngrams(
        [text for _, text in rows] if training_texts is None else training_texts, order
    )
    for doc_id, text in rows:
        held_out_counts = count_ngrams([text] if training_texts is None else [], order)
        words = words_of(text)
        log_score = 0.0
        num_backoffs = 0
        for end in range(1, len(words) + 1):
            ngram = tuple(words[max(end - order, 0) : end])
            while ngram and corpus_counts[ngram] == held_out_counts[ngram]:
                ngram, num_backoffs = ngram[1:], num_backoffs + 1
            ngram_count = corpus_counts[ngram] - held_out_counts[ngram] if ngram else 1
            log_score += math.log(
                ngram_count
                / max(corpus_counts[ngram[:-1]] - held_out_counts[ngram[:-1]], 1)
            )
        log_score += num_backoffs * math.log(backoff_factor)
        yield doc_id, len(words), num_backoffs, log_score, (
            math.exp(-log_score / len(words)) if words else None
        )


def test_score_matches_manual_calculation(spark):
    scored_df = score_documents(
        documents(spark, [(1, "a b c a z")]),
        documents(spark, [(1, "A b c"), (2, "a b a")]),
    )
    # P(a) = 3/6; P(b | a) = 2/3; P(c | a b) = 1/2; a backs off twice; z is unseen and backs off three times.
    expected = math.log(3 / 6 * 2 / 3 * 1 / 2 * 0.4**2 * 3 / 6 * 0.4**3 / 6)
    assert_rows(scored_df, [(1, 5, 5, expected, math.exp(-expected / 5))])


@pytest.mark.parametrize("order", [1, 4])
def test_edge_case_scores_match_brute_force_across_blocks_and_shards(spark, order):
    rows = (
        [(n, generate_text(n, n % 40, vocabulary=6)) for n in range(80)]
        + [(100, "the " * 3000)]
        + make_edge_case_rows()
    )
    scored_df = score_documents(
        documents(spark, rows), order=order, block_bytes=500, shard_size=2000
    )
    assert_rows(scored_df, brute_force_backoff_scores(rows, order=order))


def test_empty_inputs(spark):
    rows = [(1, "a b"), (2, None)]
    empty_df = documents(spark, [])
    assert score_documents(empty_df, order=1).isEmpty()
    assert_rows(
        score_documents(documents(spark, rows), empty_df, order=2),
        brute_force_backoff_scores(rows, [], order=2),
    )


def test_fixture_document_scores_match_brute_force(spark):
    expected = brute_force_backoff_scores(
        load_fixture_rows("documents", "doc_id", "text")
    )
    assert_rows(queries.backoff_scores(spark, data_dir("sf0.001")), expected)
