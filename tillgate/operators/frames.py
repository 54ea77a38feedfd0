"""Helpers for combining DataFrames and column expressions."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def combine_metrics(metric_dfs: Iterable[DataFrame]) -> DataFrame:
    """Combine single-row DataFrames with different columns into one row."""
    unioned_df = union_by_name(metric_dfs)
    return unioned_df.agg(*(F.max(name).alias(name) for name in unioned_df.columns))


def evaluate_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, such as a parsed document, evaluating each once per row.

    Catalyst inlines a plain projection into every filter and lambda that references it. Generator
    output is never inlined, so the columns are emitted through a single-row generator.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", F.inline(F.array(values)))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. The result is false if there are none."""
    return reduce(lambda left, right: left | right, conditions, F.lit(False))


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true. Conditions must not evaluate to null."""
    return sum((condition.cast("int") for condition in conditions), F.lit(0))
