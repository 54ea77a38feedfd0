"""Numeric parsing, decimal money arithmetic and deterministic random values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillgate.datasets import INTEGER, MONEY
from tillgate.functions.text import is_full_match
from tillgate.functions.times import JSON_TIMESTAMP_OPTIONS


def parse_integer(text: Column) -> Column:
    """Parse an integer of up to 18 digits with an optional minus sign. Return null for any other input."""
    return F.when(is_full_match(text, "-?[0-9]{1,18}"), text.try_cast(INTEGER))


def parse_money(text: Column) -> Column:
    """Parse a plain decimal with up to 15 integer digits. Return null for any other input.

    The result is rounded to cents, with ties rounded away from zero.
    """
    return F.when(
        is_full_match(text, r"-?[0-9]{1,15}(?:\.[0-9]+)?"), text.try_cast(MONEY)
    )


def round_money(amount: Column) -> Column:
    """Round a decimal amount to cents and cast it to double for reporting.

    Sums stay decimal until this point, so they do not depend on the order of addition.
    """
    return F.round(amount, 2).cast("double")


def zero_if_null(value: Column | str) -> Column:
    """Return ``value``, or 0 if it is null."""
    return F.coalesce(value, F.lit(0))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded quotient, or null if ``denominator`` is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def deterministic_uniform(seed: int, *values: Column | str) -> Column:
    """Return a pseudorandom number in [0, 1) that depends only on the seed and the values.

    Unlike ``rand``, the result is stable across repartitioning and task retries.
    """
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *values), 11) / float(2**53)


def fingerprint(*columns: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest of a row's values. Nulls and empty strings hash differently."""
    return F.unhex(F.sha2(F.to_json(F.struct(*columns), JSON_TIMESTAMP_OPTIONS), 256))
