"""Top-N selection, latest-record deduplication, ranking and share of total."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillgate.functions.numbers import zero_if_null, safe_divide
from tillgate.operators.joins import skew_join


def top_n(df: DataFrame, order_by: Sequence[Column | str], limit: int) -> DataFrame:
    """Return the first ``limit`` rows in the given order, with a 1-based ``position``.

    Each task keeps its local top rows, and only the final result is numbered.
    """
    position = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(limit).select(position.alias("position"), "*")


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based ``position``.

    Spark also applies the limit before the shuffle, so each task sends at most ``limit`` rows of a
    skewed group. This holds for limits up to ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    position = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= limit)


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, ordered by ``version_cols``. Null is treated as its own key."""
    return top_n_per_group(
        df, key_cols, [F.desc(name) for name in version_cols], 1
    ).drop("position")


def with_count_rank(
    df: DataFrame, by: Sequence[str], count_col: str, output_col: str
) -> DataFrame:
    """Rank rows within each group by descending ``count_col``. Ties share a rank, as in SQL ``RANK``.

    The window runs over distinct counts only, and counts that sum to n have under sqrt(2n) distinct values.
    """
    window = (
        Window.partitionBy(*by)
        .orderBy(F.desc(count_col))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ranks_df = (
        df.groupBy(*by, count_col)
        .agg(F.count("*").alias(output_col))
        .withColumn(output_col, zero_if_null(F.sum(output_col).over(window)) + 1)
    )
    return skew_join(df, ranks_df, [*by, count_col], nulls_match=True)


def with_share(
    df: DataFrame, value_col: str, output_col: str = "share", by: Sequence[str] = ()
) -> DataFrame:
    """Add each row's share of the overall or per-group total of ``value_col``, or null if that total is 0."""
    totals_df = df.groupBy(*by).agg(F.sum(value_col).alias(output_col))
    if not by:
        return df.withColumn(
            output_col, safe_divide(F.col(value_col), totals_df.scalar())
        )
    return skew_join(df, totals_df, by, nulls_match=True).withColumn(
        output_col, safe_divide(F.col(value_col), F.col(output_col))
    )
