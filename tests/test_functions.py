"""Test column expressions against hand-computed cases and Python's own parsers."""

from __future__ import annotations

import csv
import io
import json
import re
from datetime import date, datetime
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.odd_dumps import INVALID_TIMESTAMPS, BYTE_ORDER_MARK
from tests.support import parse_utc_datetime, money, collect_rows
from tillgate.functions import csv_text, documents, numbers, text, times
from tillgate.session import create_local_dataframe


@pytest.fixture(scope="module")
def apply(spark):
    def apply_to_values(function, values, data_type="string"):
        df = create_local_dataframe(
            spark, [(value,) for value in values], f"value {data_type}"
        )
        return [
            result for (result,) in collect_rows(df.select(function(F.col("value"))))
        ]

    return apply_to_values


def test_parse_shop_time_accepts_only_valid_timestamps_in_exact_format(apply):
    valid = [
        "2016-02-29 23:59:59",
        "2017-10-15 00:30:00",
        "0001-01-01 00:00:00",
        "9999-12-31 23:59:59",
    ]
    invalid = [
        *INVALID_TIMESTAMPS,
        "2017-02-29 00:00:00",
        "2018-01-01 23:59:60",
        "2018",
        "2018-01-01 10:00:00Z",
    ]
    assert apply(times.parse_shop_time, valid) == [
        datetime.fromisoformat(value) for value in valid
    ]
    assert set(apply(times.parse_shop_time, invalid)) == {None}


def test_parse_shop_time_supports_additional_formats(apply):
    parsed = apply(
        lambda value: times.parse_shop_time(value, ["dd/MM/yyyy HH:mm", "yyyy-MM-dd"]),
        [
            "15/10/2017 00:30",
            "2018-03-04",
            "2018-03-04 05:06:07",
            "31/02/2018 10:00",
            "2018-03-04 junk",
            "2018-3-4",
        ],
    )
    assert parsed == [
        datetime(2017, 10, 15, 0, 30),
        datetime(2018, 3, 4),
        datetime(2018, 3, 4, 5, 6, 7),
        *[None] * 3,
    ]


def test_utc_conversions_ignore_session_time_zone(apply):
    dst_gap_time = "2017-10-15 00:30:00"
    assert apply(
        lambda v: times.ntz_to_utc(times.parse_shop_time(v)), [dst_gap_time]
    ) == [parse_utc_datetime(dst_gap_time)]
    timestamps = [
        parse_utc_datetime("2018-01-01 00:00"),
        parse_utc_datetime("1969-12-31 23:59:59.5"),
    ]
    assert apply(times.utc_date, timestamps, "timestamp") == [
        date(2018, 1, 1),
        date(1969, 12, 31),
    ]


def test_month_label_matches_formatted_month_index(apply):
    timestamps = [
        datetime(2017, 12, 31, 23, 59),
        datetime(2018, 1, 1),
        datetime(987, 6, 5),
        None,
    ]
    labels = ["2017-12", "2018-01", "0987-06", None]
    assert apply(times.month_label, timestamps, "timestamp_ntz") == labels
    assert (
        apply(
            lambda t: times.format_month_index(times.to_month_index(t)),
            timestamps,
            "timestamp_ntz",
        )
        == labels
    )


def test_email_pattern_is_anchored_at_start_only(apply):
    assert all(
        apply(
            text.is_valid_email,
            ["a@b.c", "a@b.c@d", "a b@c d.e f", "a@b..c", "\n@\n.\n"],
        )
    )
    assert set(
        apply(
            text.is_valid_email,
            ["ab.c", "@a@b.c", "a@b", "a@@b.c", "a@.c", "a@b.", "", None],
        )
    ) == {False}


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.text("a@. \n", max_size=7), min_size=200, max_size=200))
def test_email_validation_matches_python_regex(apply, emails):
    assert apply(text.is_valid_email, emails) == [
        bool(re.match(text.EMAIL_PATTERN, email)) for email in emails
    ]


def test_valid_id_requires_exactly_32_lowercase_hex_digits(apply):
    ids = ["a" * 32, "A" * 32, "a" * 31, "a" * 33, "a" * 32 + "\n", "g" * 32, None]
    assert apply(text.is_valid_id, ids) == [True, *[False] * 6]


def test_fold_spelling_normalizes_case_accents_and_whitespace(apply):
    spellings = [
        "São Bento",
        " SAO\t\r\n BENTO ",
        "Sa\N{COMBINING TILDE}o Bento",
        "Tromsø",
        None,
    ]
    assert apply(text.fold_spelling, spellings) == ["sao bento"] * 3 + ["tromsø", None]


def test_number_parsing_is_strict_and_rounds_half_away_from_zero(apply):
    amounts = [
        "1.005",
        "-1.005",
        "1.00499",
        "007",
        "0." + "9" * 60,
        "1.",
        ".5",
        "1e3",
        "+1",
        " 1",
        "1" * 16,
    ]
    assert apply(numbers.parse_money, amounts) == [
        *map(money, ["1.01", "-1.01", 1, 7, 1]),
        *[None] * 6,
    ]
    assert apply(numbers.parse_integer, ["-03", "9" * 18, "1" * 19, "3.0"]) == [
        -3,
        10**18 - 1,
        None,
        None,
    ]


@pytest.mark.parametrize("members", [None, [], ["a"]])
def test_parse_object_accepts_only_a_single_json_object(apply, members):
    valid = [
        "{}",
        ' {"a": [1, {"b": null}]}\r\n',
        '{"a": 1, "a": 2}',
        '{"error": 1, "_end": 2}',
    ]
    invalid = [
        None,
        "",
        "null",
        '""',
        "7",
        "[{}]",
        '{"a": 1',
        "{} x",
        "{}{}",
        "{},{}",
        "{}]}",
        '{}, {"_end": 1}]}',
    ]
    invalid += ["{'a': 1}", '{"a": NaN}', '{"a": 01}', '{"a": 1,}', '{}], "pair": [{}']
    accepted = apply(
        lambda value: documents.parse_object(value, members).isNotNull(),
        valid + invalid,
    )
    assert accepted == [True] * len(valid) + [False] * len(invalid)


@pytest.mark.parametrize("members", [None, ["a"]])
def test_mutated_json_validation_matches_python_parser(apply, members):
    def is_object(body):
        try:
            return isinstance(json.loads(body), dict)
        except ValueError:
            return False

    # Synthetic corruption: delete, replace or insert a character at each position.
    valid_json = (
        r'{"a": {"n": -1.5e3, "t": "x\"y"}, "b": [true, null, {"c": "\n"}, 10]}'
    )
    chars = ["", *'{}[],:"\\ 0.x\n']
    bodies = [
        valid_json[:i] + char + valid_json[i + skip :]
        for i in range(len(valid_json))
        for char in chars
        for skip in (0, 1)
    ]
    accepted = apply(
        lambda value: documents.parse_object(value, members).isNotNull(), bodies
    )
    assert [
        body for body, ok in zip(bodies, accepted, strict=True) if ok != is_object(body)
    ] == []


def test_duplicate_json_key_uses_last_value_with_default_session_settings(
    apply, default_settings
):
    expected_by_body = {
        '{"a": {"n": 1, "n": 2}}': "2",
        '{"a": {"n": "8", "deep": [{"x": 1, "x": 2}]}}': '"8"',
        '{"a": {"n": {"x": 1, "x": 2}}}': "{}",
        '{"a": {"x": 1, "x": 2}}': None,
        '{"a": {"n": 1, "n": 2}} x': None,
    }
    actual = apply(
        lambda body: F.to_json(documents.parse_object(body, ["a.n"])["a.n"]),
        list(expected_by_body),
    )
    assert actual == list(expected_by_body.values())


def test_as_number_accepts_only_json_numbers(apply):
    values = [
        "7",
        "-0.25",
        "1e2",
        "12345678901234567890123",
        '"8"',
        "true",
        "null",
        "[1]",
        "{}",
    ]
    actual = apply(
        lambda v: documents.as_number(documents.parse_object(v)["a"]),
        [f'{{"a": {v}}}' for v in values],
    )
    assert actual == [7.0, -0.25, 100.0, 12345678901234567890123.0, *[None] * 5]


def test_member_types_traverses_deeply_nested_objects_but_not_arrays(apply):
    document = {"leaf": [{"hidden": 1}]}
    for _ in range(40):
        document = {"k": document}
    (members,) = apply(
        lambda v: documents.member_types(documents.parse_object(v), F.lit(45)),
        [json.dumps(document)],
    )
    expected = [(".".join("k" * depth), "object") for depth in range(1, 41)] + [
        ("k." * 40 + "leaf", "array")
    ]
    assert [(member["path"], member["json_type"]) for member in members] == expected


def _parse_csv(file_text):
    return F.transform(csv_text.split_records(file_text), csv_text.split_fields)


def test_csv_text_round_trip(apply):
    rng = Random(1)
    fragments = ["a", "é", ",", '"', '""', "\n", "\r\n", "\r", " ", "\\", "$1", "\0"]
    tables, files = [], []
    for _ in range(300):
        table = [
            [
                "".join(rng.choices(fragments, k=rng.randrange(4)))
                for _ in range(rng.randint(1, 4))
            ]
            for _ in range(rng.randrange(5))
        ]
        buffer = io.StringIO(newline="")
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(
            buffer, lineterminator=rng.choice(["\n", "\r\n", "\n\r\n"]), quoting=quoting
        ).writerows(table)
        tables.append(table)
        files.append(
            rng.choice(["", BYTE_ORDER_MARK, BYTE_ORDER_MARK + "\r\n"])
            + buffer.getvalue()
        )
    assert apply(_parse_csv, files) == tables
    assert apply(csv_text.header_of, files) == [
        table[0] if table else [] for table in tables
    ]


def test_csv_parsing_preserves_large_fields_and_unescaped_quotes(apply):
    large_field = 'say ""hi"",\n' * 50_000
    files = [f'a\n"{large_field}"', 'a,b\n5" disk,x\n7" disk,y', "," * 50_000]
    expected = [
        [["a"], [large_field.replace('""', '"')]],
        [["a", "b"], ['5" disk', "x"], ['7" disk', "y"]],
        [[""] * 50_001],
    ]
    assert apply(_parse_csv, files) == expected
