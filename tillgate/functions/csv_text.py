"""Parse CSV text stored in a column, where each row has its own header.

``from_csv`` is unsuitable because it expects a single record and a fixed schema. Fields are comma-separated; a
field that starts with a double quote may contain commas, line breaks and doubled quotes; records end in LF or CRLF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# All quantifiers are possessive, so matching takes linear time and constant stack space for any field length.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"(?!\A\uFEFF|\r?\n|\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"


def split_records(text: Column) -> Column:
    """Split CSV text into records, including the header. Empty lines and a leading byte-order mark are skipped."""
    return F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 0)


def split_fields(record: Column) -> Column:
    """Split a record into unquoted fields, preserving whitespace."""
    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.when(record.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def header_of(text: Column) -> Column:
    """Return the column names from a file's first record, or an empty array for an empty file."""
    return F.coalesce(
        split_fields(F.regexp_substr(text, F.lit(_RECORD_PATTERN))), F.array()
    )


def _unquote(field: Column) -> Column:
    unquoted = F.regexp_replace(field, rf'\A"({_QUOTED_CONTENT_PATTERN})"', "$1")
    return F.when(
        field.startswith('"'), F.replace(unquoted, F.lit('""'), F.lit('"'))
    ).otherwise(field)
