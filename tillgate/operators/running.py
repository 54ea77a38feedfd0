"""Running aggregates, row numbers and exact quantiles for groups of any size.

Spark processes each window partition in a single task. These operators first range-partition the rows
evenly, so a large group spans many tasks that exchange only one summary row per partition.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillgate.functions.numbers import zero_if_null
from tillgate.session import materialize

# An aggregate function that can merge its own partial results (F.sum, F.min or F.max), and its input column.
AggregateSpec = tuple[Callable[[str], Column], Column]


def with_running_aggregates(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    *,
    before: Mapping[str, AggregateSpec] | None = None,
    after: Mapping[str, AggregateSpec] | None = None,
) -> DataFrame:
    """Add running aggregates over the rows preceding or following each row in its group.

    The current row is excluded, so the first row's ``before`` values are null. Rows sort ascending with
    nulls first. Ties are broken arbitrarily, but consistently between ``before`` and ``after``.
    Null keys form their own group.
    """
    before, after = before or {}, after or {}
    aggregates = {**before, **after}

    def build_window_columns(
        partition_cols: Sequence[str],
        sort_prefix: Sequence[str],
        sort_cols: Sequence[str],
    ) -> dict[str, Column]:
        return {
            name: agg_func(name).over(
                Window.partitionBy(*partition_cols)
                .orderBy(
                    *sort_prefix, *map(F.desc if name in after else F.asc, sort_cols)
                )
                .rowsBetween(Window.unboundedPreceding, -1)
            )
            for name, (agg_func, _) in aggregates.items()
        }

    # Range boundaries are sampled. Checkpointing keeps them stable across both uses below and task retries.
    partitioned_df = materialize(
        df.repartitionByRange(*by, *order_by).withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_tie": F.monotonically_increasing_id(),
                "_is_row": F.lit(True),
            }
        )
    ).withColumns({name: value for name, (_, value) in aggregates.items()})

    # Seed each partition with one row per group that aggregates the other partitions and sorts before the data.
    group_cols = ["_is_row", *by]
    offsets_df = (
        partitioned_df.groupBy("_slice", *group_cols)
        .agg(
            *(agg_func(name).alias(name) for name, (agg_func, _) in aggregates.items())
        )
        .withColumns(build_window_columns(group_cols, [], ["_slice"]))
        .dropna(how="all", subset=list(aggregates))
        .withColumn("_is_row", F.lit(False))
    )
    return (
        partitioned_df.unionByName(offsets_df, allowMissingColumns=True)
        .repartitionById(max(partitioned_df.rdd.getNumPartitions(), 1), "_slice")
        .withColumns(
            build_window_columns(["_slice", *by], ["_is_row"], [*order_by, "_tie"])
        )
        .filter("_is_row")
        .drop("_slice", "_tie", "_is_row")
    )


def with_row_number(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group."""
    counted_df = with_running_aggregates(
        df, by, order_by, before={output_col: (F.sum, F.lit(1))}
    )
    return counted_df.withColumn(output_col, zero_if_null(output_col) + 1)


def with_value_ranks(
    counts_df: DataFrame, by: Sequence[str], value_col: str
) -> DataFrame:
    """Add cumulative counts to a frequency table of groups, values and their ``count``.

    ``below`` counts the smaller observations in the group and ``total`` counts all of them. The result
    can be aggregated with :func:`exact_percentile` or :func:`exact_median` without buffering values.
    """
    count_sum = (F.sum, F.col("count"))
    cumulative_df = with_running_aggregates(
        counts_df,
        by,
        [value_col],
        before={"below": count_sum},
        after={"total": count_sum},
    )
    return cumulative_df.withColumns(
        {
            "below": zero_if_null("below"),
            "total": zero_if_null("below") + F.col("count") + zero_if_null("total"),
        }
    )


def exact_percentile(value_col: str, percent: int) -> Column:
    """Aggregate :func:`with_value_ranks` output to the value at rank ``ceil(total * percent / 100)``."""
    return F.min(
        F.when(
            (F.col("below") + F.col("count")) * 100 >= F.col("total") * percent,
            F.col(value_col),
        )
    )


def exact_median(value_col: str) -> Column:
    """Aggregate :func:`with_value_ranks` output to the middle value, or the mean of the two middle values."""
    upper_median = F.max(F.when(F.col("below") * 2 <= F.col("total"), F.col(value_col)))
    # Multiplying by decimal 0.5 adds one digit of scale, whereas dividing by 2 would add several.
    return (exact_percentile(value_col, 50) + upper_median) * F.expr("0.5")
