"""Approximate aggregations using fixed-size sketches, for when an exact result is not worth a full shuffle."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillgate.analytics.sales import purchase_month
from tillgate.functions.times import format_month_index
from tillgate.operators.joins import skew_join

_SKETCH_COLUMNS = {
    "customers": "customer_id",
    "sellers": "seller_id",
    "products": "product_id",
}


def monthly_sketches(
    orders: DataFrame, items: DataFrame, log2_buckets: int = 14
) -> DataFrame:
    """Build HyperLogLog sketches of customers, sellers and products for each purchase ``month``.

    With the default precision, each sketch takes 8 KB and has a standard error below 1%.
    """

    def hash_column(name: str) -> Column:
        return F.when(F.col(name).isNotNull(), F.xxhash64(name)).alias(name)

    # Join each side to the other's distinct keys to avoid fan-out when an order ID is duplicated on both sides.
    dated_orders = orders.select(
        "order_id", hash_column("customer_id"), purchase_month(orders)
    ).dropna(subset="month")
    hashed_items = items.select(
        "order_id", hash_column("seller_id"), hash_column("product_id")
    )
    orders_with_items = skew_join(
        dated_orders, items.select("order_id").distinct(), "order_id", "semi"
    )
    dated_items = skew_join(
        hashed_items, dated_orders.select("order_id", "month").distinct(), "order_id"
    )
    return (
        orders_with_items.unionByName(dated_items, allowMissingColumns=True)
        .groupBy("month")
        .agg(
            *(
                F.hll_sketch_agg(column, log2_buckets).alias(name)
                for name, column in _SKETCH_COLUMNS.items()
            )
        )
        .withColumn("month", format_month_index(F.col("month")))
    )


def estimate_distinct_by_period(sketches: DataFrame, period: Column) -> DataFrame:
    """Estimate distinct counts for any grouping of months by merging the output of :func:`monthly_sketches`."""
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in _SKETCH_COLUMNS
    )
    return sketches.groupBy(period.alias("period")).agg(*estimates)


def payment_quantiles(
    payments: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    accuracy: int = 5_000,
) -> DataFrame:
    """Estimate payment value percentiles per payment type, with a rank error of about ``1 / accuracy``."""
    value = F.col("payment_value").cast("double")
    summaries = (
        payments.filter(value.isNotNull())
        .groupBy("payment_type")
        .agg(
            F.count("*").alias("payments"),
            F.percentile_approx(
                value, [percentile / 100 for percentile in percentiles], accuracy
            ).alias("values"),
        )
    )
    columns = (
        F.col("values")[index].alias(f"p{percentile}")
        for index, percentile in enumerate(percentiles)
    )
    return summaries.select("payment_type", "payments", *columns)


def frequent_values(
    df: DataFrame,
    columns: Sequence[str],
    min_share: float = 0.005,
    tolerance: float = 0.001,
    num_merge_groups: int = 256,
) -> DataFrame:
    """Return the values found in at least ``min_share`` of a column's non-null rows, with estimated counts.

    Values with a share below ``min_share - tolerance`` are never reported. Per-task sketches are merged in two
    stages, using ``num_merge_groups`` intermediate groups, so that no single task has to read them all.
    """
    # A frequent-items sketch that tracks m values has a count error below 3 / m of the total row count.
    max_items_tracked = math.ceil(6 / tolerance)
    cutoff = min_share - tolerance / 2
    values = df.unpivot([], list(columns), "column_name", "value").filter(
        F.col("value").isNotNull()
    )
    merged = (
        values.withColumn("merger", F.spark_partition_id() % num_merge_groups)
        .groupBy("column_name", "merger")
        .agg(
            F.expr(f"approx_top_k_accumulate(value, {max_items_tracked})").alias(
                "sketch"
            ),
            F.count("*").alias("rows"),
        )
        .groupBy("column_name")
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias(
                "sketch"
            ),
            F.sum("rows").alias("total_rows"),
        )
    )
    candidates = F.inline(
        F.expr(
            f"approx_top_k_estimate(sketch, {math.ceil(1 / (min_share - tolerance))})"
        )
    )
    return merged.select(
        "column_name", candidates.alias("value", "estimated_rows"), "total_rows"
    ).filter(F.col("estimated_rows") >= F.col("total_rows") * cutoff)
