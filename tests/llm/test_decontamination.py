from __future__ import annotations

import pytest

from tests.llm.corpora import (
    documents,
    load_fixture_rows,
    make_edge_case_rows,
    generate_text,
    with_colliding_columns,
)
from tests.support import data_dir, collect_rows
from tillgate.llm import queries
from tillgate.llm.decontamination import find_leaks, flag_documents
from tillgate.llm.templates import TemplateTokenizer
from tillgate.session import create_local_dataframe

# The questions and the names in them are synthetic.
QUESTION_TEMPLATE = "{0} walks {2} to meet {1} and pays {3} for tea. If {4} walks back home, how far has {5} walked in all?"
BENCHMARK_ITEM = QUESTION_TEMPLATE.format(
    "Alice", "Bob", "3 km", "$5", "Alice", "Alice"
)
SHORT_ITEM = "Which river flows through old Vienna?"
LONG_ITEM = generate_text(1, 60)
BENCHMARK = [
    (1, BENCHMARK_ITEM),
    (1, BENCHMARK_ITEM),
    (2, SHORT_ITEM),
    (None, LONG_ITEM),
    (4, None),
    (5, ""),
    (6, "One"),
    (7, "1 + 2 + 3"),
]

CASES = {
    "verbatim": (
        f"{generate_text(2, 30)} {BENCHMARK_ITEM} {generate_text(3, 30)}",
        (True, 1, 1, 1.0, False),
    ),
    "other case and spacing": (
        BENCHMARK_ITEM.upper().replace(" ", " \n"),
        (True, 1, 1, 1.0, False),
    ),
    "other values": (
        QUESTION_TEMPLATE.format(
            "Mary Ann", "Zoë", "twenty-one miles", "7.50 euros", "Mary Ann", "Mary Ann"
        ),
        (True, 1, 1, 1.0, True),
    ),
    "one name becomes three": (
        QUESTION_TEMPLATE.format("Carl", "Dan", "4 km", "$6", "Eve", "Finn"),
        None,
    ),
    "two names become one": (
        QUESTION_TEMPLATE.format("Carl", "Carl", "4 km", "$6", "Carl", "Carl"),
        None,
    ),
    "two items": (f"{SHORT_ITEM} {BENCHMARK_ITEM}", (True, 2, 1, 1.0, False)),
    "part of a short item": ("Which river flows through old", None),
    "a quarter of a long item": (
        " ".join(LONG_ITEM.split()[20:35]),
        (True, 1, None, 0.25, False),
    ),
    "a phrase of a long item": (" ".join(LONG_ITEM.split()[20:32]), None),
    "at the end of a very long text": (
        f"{generate_text(4, 60_000)} {SHORT_ITEM}",
        (True, 1, 2, 1.0, False),
    ),
    "slots alone": ("4 + 5 + 6 + 7 + 8 + 9 + 10 + 11", None),
}
UNCONTAMINATED_RESULT = (False, 0, None, 0.0, False)


def benchmark(spark, rows):
    return with_colliding_columns(
        create_local_dataframe(spark, rows, "item_id long, text string"),
        ["doc_id", "hash"],
    )


@pytest.fixture(scope="module")
def flags(spark):
    docs = documents(
        spark,
        [
            *enumerate(text for text, _ in CASES.values()),
            *make_edge_case_rows(),
            *[(None, BENCHMARK_ITEM)] * 2,
        ],
    )
    return collect_rows(
        flag_documents(docs, find_leaks(docs, benchmark(spark, BENCHMARK)))
    )


@pytest.mark.parametrize("case", CASES)
def test_contamination_flags_match_expected(flags, case):
    assert [row[1:] for row in flags if row[0] == list(CASES).index(case)] == [
        CASES[case][1] or UNCONTAMINATED_RESULT
    ]


def test_edge_case_rows_are_flagged_by_their_own_text(flags):
    edge_case_rows = [row for row in flags if row[0] not in range(len(CASES))]
    assert [row for row in edge_case_rows if row[1:] != UNCONTAMINATED_RESULT] == [
        (None, True, 1, 1, 1.0, False)
    ] * 2
    assert len(edge_case_rows) == len(make_edge_case_rows()) + 2


def test_template_slots_are_typed():
    tokenizer = TemplateTokenizer()

    def tokenize(text):
        return tokenizer.read([text])[1].hashes.tolist()

    assert (
        tokenize("Alice walks 3.5km")
        == tokenize("Mary Ann walks twelve miles")
        != tokenize("7 walks 3.5 km")
    )
    assert (
        tokenize("The 1,000 feet") == tokenize("the €20") != tokenize("the 20 apples")
    )
    assert len(tokenize("日本語")) == 3 and tokenize("%%% $$$") == tokenize("") == []


def test_empty_inputs(spark):
    assert find_leaks(documents(spark, []), benchmark(spark, BENCHMARK)).isEmpty()
    assert find_leaks(
        documents(spark, [(1, BENCHMARK_ITEM)]), benchmark(spark, [])
    ).isEmpty()


def test_flags_exactly_the_fixture_documents_containing_benchmark_items(spark):
    benchmark_texts = [
        text for (text,) in load_fixture_rows("benchmark", "text", scale="sf0.01")
    ]
    doc_rows = load_fixture_rows("documents", "doc_id", "text", scale="sf0.01")
    flagged_df = queries.benchmark_leaks(spark, data_dir("sf0.01")).filter(
        "contaminated"
    )
    assert {row.doc_id for row in flagged_df.collect()} == {
        doc_id
        for doc_id, text in doc_rows
        if any(item in text for item in benchmark_texts)
    }
