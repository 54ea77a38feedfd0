"""Data profiling: duplicate rows, null counts, column statistics and duplicate keys."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillgate.datasets import DATASETS, Dataset
from tillgate.functions.numbers import zero_if_null
from tillgate.functions.text import is_valid_email, named
from tillgate.operators.frames import union_by_name
from tillgate.quality.cleaning import OCCURRENCE_COUNT_COLUMN, deduplicate_with_counts
from tillgate.session import create_local_dataframe


def count_rows(rows: DataFrame, **conditions: Column) -> DataFrame:
    """Return one row with ``total_rows``, ``duplicate_rows`` and the number of rows matching each condition.

    The first occurrence is not a duplicate, so three identical rows count as two duplicates.
    """
    occurrences = F.col(OCCURRENCE_COUNT_COLUMN)
    count_exprs = {"total_rows": occurrences, "duplicate_rows": occurrences - 1}
    count_exprs |= {
        name: F.when(condition, occurrences) for name, condition in conditions.items()
    }
    return deduplicate_with_counts(rows).agg(
        *(zero_if_null(F.sum(expr)).alias(name) for name, expr in count_exprs.items())
    )


def count_duplicates(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the :func:`count_rows` result for each dataset."""
    return union_by_name(
        _with_dataset_name(name, count_rows(df)) for name, df in tables.items()
    )


def null_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the nulls in every column, scanning each table once without shuffling its rows."""

    def count_column_nulls(rows: DataFrame) -> DataFrame:
        counts = rows.agg(
            *(F.count_if(named(name).isNull()).alias(name) for name in rows.columns)
        )
        return counts.unpivot([], None, "column_name", "null_count")

    return union_by_name(
        _with_dataset_name(name, count_column_nulls(df)) for name, df in tables.items()
    )


def quality_summary(dataset: Dataset, rows: DataFrame) -> DataFrame:
    """Return the dataset's row of the quality report. Checks that do not apply are null."""
    checks = {}
    if dataset.email:
        checks["invalid_emails"] = ~is_valid_email(F.col(dataset.email))
    if dataset.state:
        checks["null_states"] = F.col(dataset.state).isNull()
    metrics = (
        F.col(name) if name in checks else F.lit(None).cast("bigint").alias(name)
        for name in ("invalid_emails", "null_states")
    )
    return _with_dataset_name(
        dataset.name,
        count_rows(rows, **checks).select("total_rows", "duplicate_rows", *metrics),
    )


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each column's null count, exact distinct count, top value frequency and string length range."""
    unpivoted = union_by_name(
        _with_dataset_name(name, _unpivot_columns(df)) for name, df in tables.items()
    )
    # Zero-count null placeholders keep the columns of empty tables in the result.
    placeholders = create_local_dataframe(
        unpivoted.sparkSession,
        [(name, column, 0) for name, df in tables.items() for column in df.columns],
        "dataset string, column_name string, count bigint",
    )
    value_counts = union_by_name(
        [
            unpivoted.groupBy("dataset", "column_name", "value", "length").count(),
            placeholders,
        ]
    )
    is_null = F.col("value").isNull()
    return value_counts.groupBy("dataset", "column_name").agg(
        F.sum("count").alias("total_rows"),
        F.sum(F.when(is_null, F.col("count"))).alias("null_count"),
        F.count("value").alias("distinct_count"),
        zero_if_null(F.max(F.when(~is_null, F.col("count")))).alias("top_count"),
        F.min("length").alias("min_length"),
        F.max("length").alias("max_length"),
    )


def key_conflicts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find duplicate non-null keys, distinguishing exact duplicates from conflicting versions."""

    def find_duplicate_keys(dataset: Dataset, rows: DataFrame) -> DataFrame:
        id_column, *sequence_columns = dataset.key
        key_no = (
            F.col(sequence_columns[0])
            if sequence_columns
            else F.lit(None).cast("bigint")
        )
        return (
            deduplicate_with_counts(rows.dropna(subset=list(dataset.key)))
            .groupBy(F.col(id_column).alias("key_id"), key_no.alias("key_no"))
            .agg(
                F.sum(OCCURRENCE_COUNT_COLUMN).alias("row_count"),
                F.count("*").alias("versions"),
            )
            .filter(F.col("row_count") > 1)
        )

    return union_by_name(
        _with_dataset_name(name, find_duplicate_keys(DATASETS[name], df))
        for name, df in tables.items()
    ).withColumns(
        {
            "surplus_copies": F.col("row_count") - F.col("versions"),
            "is_conflict": F.col("versions") > 1,
        }
    )


def _unpivot_columns(rows: DataFrame) -> DataFrame:
    column_structs = (
        F.struct(
            F.lit(name).alias("column_name"),
            named(name).cast("string").alias("value"),
            (
                F.length(named(name)) if dtype == "string" else F.lit(None).cast("int")
            ).alias("length"),
        )
        for name, dtype in rows.dtypes
    )
    return rows.select(F.inline(F.array(*column_structs)))


def _with_dataset_name(dataset_name: str, rows: DataFrame) -> DataFrame:
    return rows.select(F.lit(dataset_name).alias("dataset"), "*")
