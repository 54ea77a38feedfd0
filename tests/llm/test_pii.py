"""All addresses and numbers in these tests are synthetic."""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import documents, load_fixture_rows, make_edge_case_rows
from tests.support import assert_rows, data_dir, collect_rows
from tillgate.llm import queries
from tillgate.llm.char_tagger import Tagger
from tillgate.llm.pii import PII_KINDS, find_personal_data, redact, train_tagger
from tillgate.llm.pii_examples import generate_synthetic_examples
from tillgate.llm.pii_patterns import find_pattern_spans
from tillgate.session import create_local_dataframe


def find_naive_regex_matches(text):
    """Find PII spans using unoptimized reference regexes, which are slow on long character runs."""

    def is_valid_card_number(digits):
        luhn_digits = "".join(
            str(int(digit) * (1 + position % 2))
            for position, digit in enumerate(reversed(digits))
        )
        return 12 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: is_valid_card_number(re.sub(r"\D", "", value)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(re.sub(r"\D", "", value)) <= 15,
        ),
    }
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


def score_all_paths(tagger, symbols):
    emissions = tagger.emissions(symbols)[:, :, 0]
    return {
        path: emissions[range(len(path)), path].sum()
        + tagger.transitions[path[:-1], path[1:]].sum()
        for path in product(range(len(tagger.bias)), repeat=len(symbols))
    }


def make_random_tagger(seed):
    rng = np.random.default_rng(seed)
    return Tagger(
        *(rng.normal(0, 0.7, weights.shape) for weights in Tagger.untrained(3, rng))
    )


@pytest.fixture(scope="module")
def corpus(spark):
    return queries.read_table(spark, data_dir("sf0.01"), "documents")


@pytest.fixture(scope="module")
def tagger(corpus):
    return train_tagger(generate_synthetic_examples(corpus.filter("doc_id % 2 = 0")))


@settings(deadline=None, max_examples=500)
@example(
    ["a@b.c_d@e.f 1.2.3.256.1.2.3.4 0001.2.3.4 4111-1111 1111 1111 +1 (555) 555-0100"]
)
@given(
    st.lists(
        st.sampled_from([*"a@.-+ (_é0", "1.", "255", "999", "0000", "@b.c"]),
        max_size=30,
    )
)
def test_patterns_match_naive_regexes(fragments):
    assert find_pattern_spans("".join(fragments)) == find_naive_regex_matches(
        "".join(fragments)
    )


def test_patterns_take_linear_time_on_long_runs():
    assert find_pattern_spans("a" * 300_000 + " @ " + "7" * 300_000 + ".1.1.1") == []


@pytest.mark.parametrize("plain_lead", range(5))
def test_decoding_finds_highest_scoring_path(plain_lead):
    for seed in range(40):
        tagger = make_random_tagger(seed)
        symbols = np.arange(60, 65)[:, None]
        tagger.bias[0] += plain_lead
        scores = score_all_paths(tagger, symbols)
        assert tuple(tagger.best_paths(symbols.T)[0]) == max(scores, key=scores.get)


def test_gradients_match_finite_differences():
    tagger = make_random_tagger(0)
    symbols = np.array([[5], [9], [5], [7]])
    tags = np.array([[0], [2], [2], [1]])

    def compute_loss(model):
        scores = score_all_paths(model, symbols)
        return np.logaddexp.reduce(list(scores.values())) - scores[0, 2, 2, 1]

    for name, gradient in tagger.gradients(symbols, tags)._asdict().items():
        perturbation = 1e-6 * np.random.default_rng(1).normal(size=gradient.shape)
        loss_plus, loss_minus = (
            compute_loss(
                tagger._replace(**{name: getattr(tagger, name) + sign * perturbation})
            )
            for sign in (1, -1)
        )
        assert (gradient * perturbation).sum() == pytest.approx(
            (loss_plus - loss_minus) / 2, rel=1e-4
        ), name


def test_detects_exact_spans_in_held_out_documents(corpus, tagger):
    examples = generate_synthetic_examples(
        corpus.filter("doc_id % 2 = 1"), 2000
    ).collect()
    docs = documents(
        corpus.sparkSession, [(n, row.text) for n, row in enumerate(examples)]
    )
    detected_spans = {
        (row.doc_id, *span[:3])
        for row in find_personal_data(docs, tagger).collect()
        for span in row.spans
    }
    labeled_spans = {(n, *span) for n, row in enumerate(examples) for span in row.spans}
    regex_spans = {
        (n, *span)
        for n, row in enumerate(examples)
        for span in find_pattern_spans(row.text)
    }
    spans_missed_by_regex = {
        span for span in labeled_spans if not find_pattern_spans(examples[span[0]].text)
    }
    assert regex_spans <= detected_spans
    assert len(detected_spans & spans_missed_by_regex) >= 0.9 * max(
        len(spans_missed_by_regex), len(detected_spans - regex_spans)
    )


def test_spans_are_not_split_at_window_boundaries(spark, tagger):
    rows = [
        (
            offset,
            ("the end of it " * 60)[:offset] + " (555) 010-4477 " + "and so on " * 50,
        )
        for offset in range(290, 400)
    ]
    spans_df = find_personal_data(documents(spark, rows), tagger).select(
        "doc_id", F.inline("spans")
    )
    assert_rows(
        spans_df,
        [(offset, "phone", offset + 1, offset + 15, True) for offset, _ in rows],
    )


def test_redacts_pii_and_handles_edge_cases(spark, tagger):
    text = "😀 write to sam@example.com or call 555-010-4477 on +4111 1111 1117 now"
    pii_df = find_personal_data(
        documents(spark, [(1, text), *make_edge_case_rows()]), tagger
    )
    expected = [
        (1, "😀 write to [EMAIL] or call [PHONE] on [PHONE] now"),
        *((n, t or "") for n, t in make_edge_case_rows()),
    ]
    assert_rows(pii_df.select("doc_id", redact(pii_df.text, pii_df.spans)), expected)


def test_redacts_every_email_in_very_long_document(spark, tagger):
    # The email address is synthetic.
    num_lines = 100_000
    pii_df = find_personal_data(
        documents(spark, [(1, "please write to sam@example.com\n" * num_lines)]), tagger
    )
    (redacted_text,) = pii_df.select(redact(pii_df.text, pii_df.spans)).first()
    assert Counter(redacted_text.splitlines()) == {"please write to [EMAIL]": num_lines}


def test_invalid_labels_are_treated_as_non_pii(spark):
    spans = [
        None,
        {"kind": "pet", "start": 0, "end": 3},
        {"kind": "phone", "start": None, "end": 3},
    ]
    rows = [
        (None, None),
        ("", [{"kind": "phone", "start": 0, "end": 9}]),
        ("555-010-4477", spans),
    ]
    labeled_df = create_local_dataframe(
        spark,
        rows,
        "text string, spans array<struct<kind: string, start: long, end: long>>",
    )
    assert (
        find_personal_data(
            documents(spark, [(1, "555-010-4477")]), train_tagger(labeled_df)
        )
        .first()
        .spans
        == []
    )


def test_empty_input(spark):
    empty_df = documents(spark, [])
    untrained_tagger = train_tagger(generate_synthetic_examples(empty_df))
    assert find_personal_data(empty_df, untrained_tagger).isEmpty()
    assert (
        find_personal_data(
            documents(spark, [(1, "call 555-010-4477")]), untrained_tagger
        )
        .first()
        .spans
        == []
    )


def test_fixture_report_includes_regex_spans_and_none_for_clean_documents(spark):
    texts = dict(load_fixture_rows("documents", "doc_id", "text"))
    report = collect_rows(queries.personal_data(spark, data_dir("sf0.001")))
    assert len(report) == len(texts)
    for doc_id, *counts, digest, spans in report:
        matches = sorted(
            find_naive_regex_matches(texts[doc_id]),
            key=lambda span: (span[1], PII_KINDS.index(span[0])),
        )
        serialized_spans = [":".join(map(str, span)) for span in matches]
        assert counts == [
            sum(span[0] == kind for span in matches) for kind in PII_KINDS[:4]
        ]
        assert digest == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        assert set(serialized_spans) <= set(spans.split(",")) and (
            not spans or re.search("[0-9@]", texts[doc_id])
        )
