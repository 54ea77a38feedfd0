"""String validation and normalisation."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Matched against the start of an email address. Trailing characters are accepted.
EMAIL_PATTERN = r"[^@]+@[^@]+\.[^@]+"
# Format of a shop identifier.
ID_PATTERN = "[0-9a-f]{32}"
# CSV values that are treated as null, whether or not they are quoted.
NULL_TOKENS = ("", "NA", "N/A", "NaN", "NULL", "null")
# Patterns for inferring types from strings, narrowest type first.
TYPE_PATTERNS = {
    "integer": "-?[0-9]+",
    "float": r"-?[0-9]+(?:\.[0-9]+)?",
    "boolean": "(?i)true|false",
}


def named(name: str) -> Column:
    """Reference a column by its literal name, escaping the dots and backticks that CSV headers may contain."""
    return F.col("`" + name.replace("`", "``") + "`")


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether all of ``text`` matches ``pattern``. Return false for null."""
    return text.isNotNull() & text.rlike(rf"\A(?:{pattern})\z")


def is_valid_email(email: Column) -> Column:
    """Check whether ``email`` starts with the form ``x@y.z``, without trimming it. Return false for null."""
    return email.isNotNull() & email.rlike(r"\A" + EMAIL_PATTERN)


def is_valid_id(text: Column) -> Column:
    """Check whether ``text`` is 32 lowercase hex digits. Return false for null."""
    return is_full_match(text, ID_PATTERN)


def null_if_token(field: Column) -> Column:
    """Replace a CSV field with null if it is one of ``NULL_TOKENS``."""
    return F.when(~field.isin(*NULL_TOKENS), field)


def lower_and_trim(text: Column) -> Column:
    """Lowercase ``text`` and trim leading and trailing spaces. Accents are preserved."""
    return F.lower(F.trim(text))


def fold_spelling(text: Column) -> Column:
    """Normalise case, accents, Unicode form and whitespace so that spelling variants compare equal."""
    # Spark has no built-in Unicode normalisation, so only that step uses a pandas UDF on Arrow batches.
    decomposed = F.pandas_udf(_normalize_nfd, StringType())(text)
    unaccented = F.regexp_replace(decomposed, r"\p{M}", "")
    return lower_and_trim(F.regexp_replace(unaccented, r"[ \t\r\n]+", " "))


def _normalize_nfd(texts: pd.Series) -> pd.Series:
    return texts.str.normalize("NFD")
