from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    documents,
    replace_random_words,
    load_fixture_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_rows, data_dir
from tillgate.llm import queries
from tillgate.llm.repeated_spans import remove_repeats
from tillgate.llm.suffix_array import build_suffix_arrays


def brute_force_remove_spans(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    substring_counts = Counter(
        text[pos : pos + length]
        for text in texts
        for pos in range(len(text) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts, strict=True):
        removal_mask = bytearray(len(text))
        for pos in range(len(text) - length + 1):
            if substring_counts[text[pos : pos + length]] > 1:
                removal_mask[pos : pos + length] = b"x" * length
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", removal_mask)
        ]
        yield doc_id, len(text), spans, bytes(
            byte
            for byte, removed in zip(text, removal_mask, strict=True)
            if not removed
        )


@settings(deadline=None, max_examples=300)
@example(
    [b"mississippi", b"", b"a" * 300, b"ab" * 200 + b"a", bytes(range(255, -1, -1))]
)
@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 255]), max_size=60).map(bytes),
        min_size=1,
        max_size=4,
    )
)
def test_suffix_arrays_match_naive_sort(texts):
    expected, offset = [], 0
    for text in texts:
        expected += [
            offset + pos
            for _, pos in sorted((text[pos:], pos) for pos in range(len(text)))
        ]
        offset += len(text)
    actual = build_suffix_arrays(
        np.frombuffer(b"".join(texts), np.uint8),
        np.array([len(text) for text in texts]),
    )
    assert actual.tolist() == expected


def test_removes_repeated_spans_within_and_across_documents(spark):
    rows = [
        (1, "abcd-1"),
        (2, "2+abcd"),
        (3, "xxxxx!"),
        (4, "yyyy"),
        (5, "pq"),
        (6, "rs"),
        (7, "pqrs"),
    ]
    deduplicated_df = remove_repeats(documents(spark, rows), min_length=4).select(
        "doc_id", "kept"
    )
    assert_rows(
        deduplicated_df,
        enumerate([b"-1", b"2+", b"!", b"yyyy", b"pq", b"rs", b"pqrs"], 1),
    )


@pytest.mark.parametrize("length", [9, 200])
def test_skewed_anchors_and_edge_cases_match_brute_force(spark, length):
    base_text = generate_text(1, 150)
    rng = random.Random(length)
    texts = [
        *[base_text] * 40,
        *(replace_random_words(base_text, 3, seed) for seed in range(60)),
        *(
            generate_text(seed, 50)
            + base_text[100 : 298 + seed % 5]
            + generate_text(-seed, 50)
            for seed in range(100, 150)
        ),
        *("".join(rng.choices("ab", k=80)) for _ in range(6)),
        *("ha " * 4000, "z" * 200, "é" * 101),
    ]
    rows = [
        *enumerate(texts),
        *[(777, generate_text(7, 60))] * 40,
        *make_edge_case_rows(),
    ]
    assert_rows(
        remove_repeats(documents(spark, rows), min_length=length, bucket_copies=8),
        brute_force_remove_spans(rows, length),
    )


def test_finds_repeats_at_chunk_boundaries_of_long_text(spark):
    text = generate_text(5, 30_000)
    rows = [(0, text), (1, text[65_535:65_735]), (2, text[131_072:131_272])]
    assert_rows(
        remove_repeats(documents(spark, rows)), brute_force_remove_spans(rows, 200)
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).isEmpty()


def test_fixture_documents_match_brute_force(spark):
    expected = [
        (
            doc_id,
            size,
            size - len(remaining_bytes),
            len(spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        for doc_id, size, spans, remaining_bytes in brute_force_remove_spans(
            load_fixture_rows("documents", "doc_id", "text"), 200
        )
    ]
    assert_rows(queries.repeated_passages(spark, data_dir("sf0.001")), expected)
