"""Timestamp parsing and calendar arithmetic. All results are independent of the session time zone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# JSON write options. By default Spark truncates timestamps to milliseconds and uses the session time zone.
JSON_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}

# A cast alone would also accept "2018", padding and time zone suffixes, so the format is validated first.
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_SHOP_TIME_PATTERN = _DATE_PATTERN + r" [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_FORECAST_TIME_PATTERN = _DATE_PATTERN + r"T[0-9]{2}:[0-9]{2}\z"


def parse_shop_time(text: Column, other_formats: Sequence[str] = ()) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss``, or one of ``other_formats``, as ``timestamp_ntz``. Return null if invalid."""
    parsed = F.when(text.rlike(_SHOP_TIME_PATTERN), text.try_cast("timestamp_ntz"))
    # Parse as UTC so that DST transitions in the session time zone cannot shift the value.
    utc_text = F.concat(text, F.lit(" Z"))
    fallbacks = [
        utc_to_ntz(F.try_to_timestamp(utc_text, F.lit(f"{pattern} X")))
        for pattern in other_formats
    ]
    return F.coalesce(parsed, *fallbacks) if fallbacks else parsed


def parse_forecast_time(text: Column) -> Column:
    """A real time shaped like ``2018-03-04T10:00`` as a zone-less time; else null."""
    return F.when(text.rlike(_FORECAST_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def get_shop_timestamp(df: DataFrame, column_name: str) -> Column:
    """Return the given column as ``timestamp_ntz``, parsing it unless it already has that type."""
    is_parsed = isinstance(df.schema[column_name].dataType, TimestampNTZType)
    return F.col(column_name) if is_parsed else parse_shop_time(F.col(column_name))


def to_month_index(time: Column) -> Column:
    """Return the number of months since January of year 0, so that consecutive months differ by one."""
    return F.year(time) * 12 + F.month(time) - 1


def format_month_index(month_index: Column) -> Column:
    """Format an index from :func:`to_month_index` as ``yyyy-MM``."""
    return F.when(
        month_index.isNotNull(),
        F.format_string("%04d-%02d", F.floor(month_index / 12), month_index % 12 + 1),
    )


def month_label(time: Column) -> Column:
    """Format a ``timestamp_ntz`` as ``yyyy-MM``."""
    return F.date_format(time.cast("date"), "yyyy-MM")


def format_year(time: Column) -> Column:
    """Format a ``timestamp_ntz`` as ``yyyy``."""
    return F.date_format(time.cast("date"), "yyyy")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds elapsed from ``start`` to ``end``, both ``timestamp_ntz``."""
    return (end - start).cast("bigint")


def ntz_to_utc(time: Column) -> Column:
    """Convert a ``timestamp_ntz``, interpreted as UTC, to a timestamp with second precision."""
    return F.timestamp_seconds(seconds_between(_epoch(), time))


def utc_to_ntz(instant: Column) -> Column:
    """Convert a timestamp to a ``timestamp_ntz`` in UTC with second precision."""
    return _epoch() + F.unix_seconds(instant).cast("interval second")


def to_epoch_bucket(instant: Column, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket containing ``instant``, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(instant) / bucket_seconds)


def utc_date(instant: Column) -> Column:
    """Return the UTC date of ``instant``."""
    return F.date_from_unix_date(to_epoch_bucket(instant, SECONDS_PER_DAY).cast("int"))


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
