"""Row deduplication and timestamp parsing, in either order.

The order matters. Two rows that differ only in unparseable timestamps are both retained if deduplication runs
first, as in batch loads, but are treated as duplicates if parsing runs first, as in uploads.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillgate.datasets import ORDERS, Dataset
from tillgate.functions.text import named
from tillgate.functions.times import parse_shop_time
from tillgate.operators.frames import count_true

# Metadata columns added by cleaning: each row's occurrence count in the input and its unparseable timestamp count.
OCCURRENCE_COUNT_COLUMN = "_copies"
INVALID_TIMESTAMPS_COLUMN = "_unreadable_times"
METADATA_COLUMNS = (OCCURRENCE_COUNT_COLUMN, INVALID_TIMESTAMPS_COLUMN)

# An uploaded orders column is treated as a timestamp if its name contains one of these (case-sensitive).
TIMESTAMP_NAME_KEYWORDS = ("timestamp", "date")

Cleaner = Callable[[Dataset, DataFrame], DataFrame]


def deduplicate_with_counts(rows: DataFrame) -> DataFrame:
    """Deduplicate rows and add an occurrence count. Comparison is null-safe and strings must match exactly."""
    return rows.groupBy(*map(named, rows.columns)).agg(
        F.count("*").alias(OCCURRENCE_COUNT_COLUMN)
    )


def parse_timestamps(
    rows: DataFrame, columns: Iterable[str], other_formats: Sequence[str] = ()
) -> DataFrame:
    """Parse ``columns`` as timestamps, skipping missing or non-string columns. Unparseable values become null."""
    dtypes = dict(rows.dtypes)
    string_columns = [name for name in columns if dtypes.get(name) == "string"]
    return rows.withColumns(
        {name: parse_shop_time(named(name), other_formats) for name in string_columns}
    )


def find_timestamp_columns(columns: Iterable[str]) -> list[str]:
    """Find timestamp columns by name. This misses ``order_approved_at`` and incorrectly matches ``updated_by``."""
    return [
        name
        for name in columns
        if any(keyword in name for keyword in TIMESTAMP_NAME_KEYWORDS)
    ]


def keep_all(dataset: Dataset, rows: DataFrame) -> DataFrame:
    """Return the rows unchanged, including duplicates."""
    return rows


def drop_duplicate_rows(dataset: Dataset, rows: DataFrame) -> DataFrame:
    """Deduplicate rows without parsing timestamps."""
    return deduplicate_with_counts(rows)


def drop_copies_then_parse(
    dataset: Dataset, rows: DataFrame, other_formats: Sequence[str] = ()
) -> DataFrame:
    """Clean a batch load: deduplicate rows, then parse the dataset's declared timestamp columns."""
    non_null_count = count_true(
        F.col(name).isNotNull() for name in dataset.times if name in rows.columns
    )
    parsed = parse_timestamps(
        deduplicate_with_counts(rows).withColumn(
            INVALID_TIMESTAMPS_COLUMN, non_null_count
        ),
        dataset.times,
        other_formats,
    )
    return parsed.withColumn(
        INVALID_TIMESTAMPS_COLUMN, F.col(INVALID_TIMESTAMPS_COLUMN) - non_null_count
    )


def parse_then_drop_copies(
    dataset: Dataset, rows: DataFrame, other_formats: Sequence[str] = ()
) -> DataFrame:
    """Clean an upload: parse the orders columns matched by :func:`find_timestamp_columns`, then deduplicate rows."""
    timestamp_columns = (
        find_timestamp_columns(rows.columns) if dataset.name == ORDERS.name else []
    )
    return deduplicate_with_counts(
        parse_timestamps(rows, timestamp_columns, other_formats)
    )
