"""Removal of boilerplate lines repeated across a host's pages, using only built-in Spark functions.

Line frequency is computed per host: a footer on every page of one host is dropped, while the same sentence quoted once
on another host is kept. Counting shuffles only hosts and line hashes, after map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillgate.llm.texts import unique_column_name
from tillgate.operators.joins import skew_join
from tillgate.session import write_intermediate_table

# The HTML elements that start a new line.
_BLOCK_TAGS = (
    "address|article|aside|blockquote|body|br|dd|div|dl|dt|figcaption|figure|footer|form|h[1-6]|head|header|hr|html"
    "|li|main|nav|ol|p|pre|section|table|td|th|title|tr|ul"
)
_HIDDEN_OR_INLINE = (
    r"(?is)<(?:!--.*?(?:-->|\z)|(script|style)\b.*?(?:</\1\s*>|\z)"
    rf"|(?!/?(?:{_BLOCK_TAGS})\b)[/!?]?[a-z][^<>]*>)"
)
_LINE_BREAK = rf"(?i)\n|</?(?:{_BLOCK_TAGS})\b[^<>]*>"
# Common HTML character references. The ampersand comes last to avoid double decoding.
_ENTITIES = {
    "&nbsp;": " ",
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#39;": "'",
    "&#x27;": "'",
    "&copy;": "©",
    "&middot;": "·",
    "&amp;": "&",
}
_TRIM_CHARS = " \t\r"
# Array and map lookups are linear scans in Spark, so each host's boilerplate hashes are split into small buckets.
_BUCKETS_PER_HOST = 512


def find_boilerplate_lines(
    pages: DataFrame, host_col: str, *, max_share: float = 0.05, min_pages: int = 3
) -> DataFrame:
    """Return ``host``, ``line_hash`` and ``share`` for lines found on more than ``max_share`` of a host's pages.

    A line must also appear on at least ``min_pages`` pages; otherwise every line of a small site would be flagged.
    Each line counts once per page, surrounding whitespace is ignored, and blank lines are excluded.
    """
    host_pages = pages.select(F.col(host_col).alias("host"), "text").dropna(
        subset="host"
    )
    line_hashes = F.array_remove(
        F.array_distinct(F.transform(_split_lines(), _hash_line)), _hash_line(F.lit(""))
    )
    repeated_lines = (
        host_pages.select("host", F.explode_outer(line_hashes).alias("line_hash"))
        .groupBy("host", "line_hash")
        .agg(F.count("line_hash").alias("pages"))
        .filter(F.col("pages") >= max(min_pages, 1))
    )
    return (
        skew_join(
            repeated_lines,
            host_pages.groupBy("host").agg(F.count("*").alias("all_pages")),
            "host",
        )
        .select(
            "host", "line_hash", (F.col("pages") / F.col("all_pages")).alias("share")
        )
        .filter(F.col("share") > max_share)
    )


def drop_boilerplate(
    pages: DataFrame,
    host_col: str = "host",
    *,
    max_share: float = 0.05,
    min_pages: int = 3,
    count_as: str = "n_dropped",
) -> DataFrame:
    """Remove the lines flagged by :func:`find_boilerplate_lines` from ``text``, and store their count in ``count_as``.

    Every row is kept and counts as a page of its host, including duplicates and rows with empty or null text. Null
    text stays null, and pages without a host are unchanged. Lines exactly at ``max_share`` are kept. Other columns
    pass through, except that an existing ``count_as`` column is overwritten. Empty input returns no rows.
    """
    join_key, buckets_col, kept_lines_col = (
        unique_column_name(pages, name) for name in ("site", "dropped", "kept")
    )
    # Each host has fewer than (mean lines per page / max_share) boilerplate lines, regardless of its page count.
    boilerplate_by_host = write_intermediate_table(
        find_boilerplate_lines(
            pages, host_col, max_share=max_share, min_pages=min_pages
        )
        .groupBy(
            F.col("host").alias(join_key),
            _get_bucket_id(F.col("line_hash")).alias("number"),
        )
        .agg(F.collect_list("line_hash").alias("hashes"))
        .groupBy(join_key)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("number", "hashes"))).alias(
                buckets_col
            )
        )
    )

    def should_keep(line: Column) -> Column:
        candidates = F.try_element_at(buckets_col, _get_bucket_id(_hash_line(line)))
        return ~F.array_contains(candidates, _hash_line(line)).eqNullSafe(True)

    n_lines = (
        F.octet_length("text") - F.octet_length(F.replace("text", F.lit("\n"))) + 1
    )
    return (
        pages.join(boilerplate_by_host, F.col(host_col) == F.col(join_key), "left")
        .withColumn(kept_lines_col, F.filter(_split_lines(), should_keep))
        .withColumns(
            {
                "text": F.array_join(kept_lines_col, "\n"),
                count_as: F.coalesce(n_lines - F.array_size(kept_lines_col), F.lit(0)),
            }
        )
        .drop(join_key, buckets_col, kept_lines_col)
    )


def extract_host(url: Column) -> Column:
    """Extract the lowercase host from a URL, without user info or port. Return null if there is no host."""
    host = F.regexp_extract(
        F.lower(url),
        r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]+)",
        1,
    )
    return F.nullif(host, F.lit(""))


def extract_visible_text(html: Column) -> Column:
    """Extract text from HTML, one line per block element, dropping scripts, styles, comments and blank lines."""
    lines = F.split(F.regexp_replace(html, _HIDDEN_OR_INLINE, ""), _LINE_BREAK)
    text = F.array_join(
        F.array_remove(
            F.transform(lines, lambda line: F.btrim(line, F.lit(_TRIM_CHARS))), ""
        ),
        "\n",
    )
    for entity, character in _ENTITIES.items():
        text = F.replace(text, F.lit(entity), F.lit(character))
    return text


def _split_lines() -> Column:
    return F.split("text", "\n")


def _hash_line(line: Column) -> Column:
    return F.xxhash64(F.btrim(line, F.lit(_TRIM_CHARS)))


def _get_bucket_id(line_hash: Column) -> Column:
    return F.pmod(line_hash, F.lit(_BUCKETS_PER_HOST))
