from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F

from tests.llm.corpora import generate_text, with_colliding_columns
from tests.support import assert_rows, data_dir, executed_plan, collect_rows
from tillgate.llm import queries
from tillgate.llm.boilerplate import (
    find_boilerplate_lines,
    drop_boilerplate,
    extract_host,
    extract_visible_text,
)
from tillgate.session import create_local_dataframe


def pages(spark, rows):
    return create_local_dataframe(spark, rows, "page_id long, host string, text string")


def brute_force_drop_boilerplate(rows, max_share=0.05, min_pages=3):
    def split_lines(text):
        return [(line, line.strip(" \t\r")) for line in (text or "").split("\n")]

    pages_per_host = Counter(host for _, host, _ in rows)
    pages_per_line = Counter(
        (host, key)
        for _, host, text in rows
        for key in {key for _, key in split_lines(text) if key}
    )
    boilerplate_keys = {
        (host, key)
        for (host, key), n in pages_per_line.items()
        if host and n >= min_pages and n / pages_per_host[host] > max_share
    }
    for page_id, host, text in rows:
        retained_lines = [
            line
            for line, key in split_lines(text)
            if (host, key) not in boilerplate_keys
        ]
        yield page_id, host, text and "\n".join(retained_lines), len(
            split_lines(text)
        ) - len(retained_lines)


def test_detects_boilerplate_per_host(spark):
    rows = [
        (1, "a", "menu\nfirst\n\nhalf\n menu "),
        (2, "a", "menu\r\nhalf\n\ntwice\ntwice\ntwice"),
        (3, "a", "menu"),
        (4, "a", None),
        (5, "b", "menu\nalone"),
        (6, None, "menu"),
        (7, None, "menu"),
    ]
    expected = [
        (1, "a", "first\n\nhalf", 2),
        (2, "a", "half\n\ntwice\ntwice\ntwice", 1),
        (3, "a", "", 1),
        *((*row, 0) for row in rows[3:]),
    ]
    assert_rows(
        drop_boilerplate(pages(spark, rows), max_share=0.5, min_pages=2), expected
    )


def test_skewed_host_and_edge_cases_match_brute_force(spark, many_tasks):
    rows = [
        (
            n,
            f"h{max(n % 9, 4)}",
            generate_text(n, n % 12, vocabulary=90).replace(" ", "\n"),
        )
        for n in range(600)
    ]
    rows += [
        (None, "h4", generate_text(1, 40_000).replace(" ", "\n")),
        *[(7, "copies", "same\npage")] * 6,
    ]
    colliding_columns = ["site", "dropped", "kept", "line_hash", "pages", "share"]
    cleaned_df = drop_boilerplate(
        with_colliding_columns(pages(spark, rows), ["n_dropped", *colliding_columns])
    )
    assert_rows(
        cleaned_df,
        [
            (*row, *["clash"] * len(colliding_columns))
            for row in brute_force_drop_boilerplate(rows)
        ],
    )


def test_cleans_very_long_pages_that_are_mostly_boilerplate(spark):
    boilerplate_text = "\n".join(map(str, range(200_000)))
    rows = [(n, "mirror", f"{boilerplate_text}\npage {n}") for n in range(3)]
    assert_rows(
        drop_boilerplate(pages(spark, rows)),
        [(n, "mirror", f"page {n}", 200_000) for n in range(3)],
    )


def test_empty_input(spark):
    assert drop_boilerplate(pages(spark, [])).isEmpty()


def test_extracts_host_and_visible_text(spark):
    # Synthetic URLs and HTML.
    rows = [
        (
            "HTTPS://me:pw@WWW.Example.com:8080/a?b=c@d",
            '<p>a <b>b</b><script>x="</p>"</script></p><!-- <p> --><li>c',
        ),
        (
            "//[::1]/x",
            "<TITLE>1 < 2</TITLE>\n  &amp;lt; &copy;<br/><style>never closed",
        ),
        ("not a url", ""),
        (None, None),
    ]
    raw_df = create_local_dataframe(spark, rows, "url string, html string")
    parsed_df = raw_df.select(
        extract_host(F.col("url")), extract_visible_text(F.col("html"))
    )
    assert collect_rows(parsed_df) == [
        ("www.example.com", "a b\nc"),
        ("[::1]", "1 < 2\n&lt; ©"),
        (None, ""),
        (None, None),
    ]


def test_fixture_pages_match_brute_force_without_python_udfs(spark):
    pages_df = queries.read_table(spark, data_dir("sf0.1"), "pages")
    extracted_df = pages_df.select(
        "page_id",
        extract_host(pages_df.url).alias("host"),
        extract_visible_text(pages_df.html).alias("text"),
    )
    expected = list(brute_force_drop_boilerplate(collect_rows(extracted_df)))
    cleaned_df = queries.pages_without_boilerplate(spark, data_dir("sf0.1"))
    assert_rows(cleaned_df, expected)
    assert any(row[-1] for row in expected)
    for df in (cleaned_df, find_boilerplate_lines(extracted_df, "host")):
        assert not re.search("Python|Pandas|Arrow", executed_plan(df))
