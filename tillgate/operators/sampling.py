"""Deterministic sampling that is independent of input order and partitioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillgate.functions.numbers import deterministic_uniform
from tillgate.functions.text import named
from tillgate.operators.joins import skew_join
from tillgate.operators.ranking import top_n, top_n_per_group


def head(df: DataFrame, order_by: Sequence[str], size: int) -> DataFrame:
    """Return the first ``size`` rows in ascending order, with a 1-based ``position``."""
    return top_n(df, [named(name) for name in order_by], size)


def tail(df: DataFrame, order_by: Sequence[str], size: int) -> DataFrame:
    """Return the last ``size`` rows in ascending order, with a 1-based ``position`` within the result."""
    sort_keys = [named(name) for name in order_by]
    tail_df = df.orderBy(*(key.desc() for key in sort_keys)).limit(size)
    return tail_df.select(
        F.row_number().over(Window.orderBy(*sort_keys)).alias("position"), "*"
    )


def stratified_sample(
    df: DataFrame, stratum_col: str, unit_col: str, size: int, seed: int
) -> DataFrame:
    """Uniformly sample up to ``size`` distinct non-null units from each stratum.

    ``weight`` is the number of units each sampled unit represents, so weights sum to the population size.
    """
    population_df = (
        df.select(stratum_col, unit_col).filter(F.col(unit_col).isNotNull()).distinct()
    )
    sample_df = top_n_per_group(
        population_df,
        [stratum_col],
        [deterministic_uniform(seed, stratum_col, unit_col), unit_col],
        size,
    )
    stratum_sizes_df = population_df.groupBy(stratum_col).agg(
        F.count("*").alias("stratum_size")
    )
    weight = F.col("stratum_size") / F.least("stratum_size", F.lit(size))
    return skew_join(sample_df, stratum_sizes_df, stratum_col, nulls_match=True).select(
        stratum_col, unit_col, "stratum_size", weight.alias("weight")
    )


def bounded_sample(df: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` lowest-hash rows. A prefilter keeps about twice that many, regardless of task count."""
    uniform_hash = deterministic_uniform(0, *df.columns)
    return (
        df.filter(uniform_hash * df.count() < 2 * limit + 100)
        .orderBy(uniform_hash)
        .limit(limit)
    )
