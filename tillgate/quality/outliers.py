"""Outlier detection for prices per product and for payment values per payment group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillgate.operators.frames import union_by_name
from tillgate.operators.joins import skew_join
from tillgate.operators.running import exact_median, with_value_ranks
from tillgate.session import materialize, write_intermediate_table

_PAYMENT_GROUP = ["payment_type", "payment_installments"]


def find_price_outliers(
    items: DataFrame,
    min_lines: int = 10,
    mad_threshold: int = 5,
    min_deviation: int = 1,
) -> DataFrame:
    """Return the distinct order lines whose price is an outlier for their product.

    An outlier differs from the median by more than ``mad_threshold`` median absolute deviations (MAD) and by
    more than ``min_deviation``. Both medians are exact and computed from counts per price, so their cost
    depends on a product's distinct prices rather than its sales volume.
    """
    product_key = ["product_id"]
    priced_items = items.dropna(subset=["product_id", "price"]).distinct()
    order_lines = materialize(
        priced_items.select("order_id", "order_item_id", "product_id", "price")
    )
    price_counts = materialize(order_lines.groupBy("product_id", "price").count())
    # Most products have too few sales to evaluate, so filter them out before sorting.
    eligible_products = (
        price_counts.groupBy("product_id")
        .agg(F.sum("count").alias("lines"))
        .filter(F.col("lines") >= min_lines)
    )
    medians = (
        with_value_ranks(
            skew_join(price_counts, eligible_products, product_key, "semi"),
            product_key,
            "price",
        )
        .groupBy("product_id")
        .agg(exact_median("price").alias("median_price"))
    )

    deviation = F.abs(F.col("price") - F.col("median_price"))
    price_deviations = skew_join(price_counts, medians, product_key).select(
        "product_id", "median_price", "count", deviation.alias("gap")
    )
    product_stats = (
        with_value_ranks(price_deviations, product_key, "gap")
        .groupBy("product_id", "median_price")
        .agg(exact_median("gap").alias("median_deviation"))
    )
    # Filter prices before joining back to order lines, so one side of the final join holds only the few outliers.
    outlier_prices = skew_join(price_counts, product_stats, product_key).filter(
        (deviation > F.col("median_deviation") * mad_threshold)
        & (deviation > min_deviation)
    )
    stat_columns = (
        F.col(name).cast("double") for name in ("median_price", "median_deviation")
    )
    return skew_join(
        order_lines,
        outlier_prices.select("product_id", "price", *stat_columns),
        ["product_id", "price"],
    )


def payment_bounds(payments: DataFrame, num_stddevs: float = 3) -> DataFrame:
    """Compute the expected range of positive values for each payment type and installment count.

    Uses iterative sigma clipping on a log scale: values more than ``num_stddevs`` standard deviations from
    the mean are removed until no outliers remain. The retained values always form an interval, so an iteration
    only needs each group's bounds and the counts per value. Groups leave the loop as they converge.
    """
    value_counts = materialize(
        payments.filter(F.col("payment_value") > 0)
        .groupBy(*_PAYMENT_GROUP, F.col("payment_value").cast("double").alias("value"))
        .count()
    )
    has_outliers = (F.log("low") < F.col("floor")) | (F.log("high") > F.col("ceiling"))

    iterations = [
        write_intermediate_table(_compute_group_bounds(value_counts, num_stddevs))
    ]
    while not (unconverged_groups := iterations[-1].filter(has_outliers)).isEmpty():
        in_current_range = F.col("value").between(F.col("low"), F.col("high"))
        in_clip_bounds = F.log("value").between(F.col("floor"), F.col("ceiling"))
        inliers = skew_join(
            value_counts, unconverged_groups, _PAYMENT_GROUP, nulls_match=True
        ).filter(in_current_range & in_clip_bounds)
        iterations.append(
            write_intermediate_table(
                _compute_group_bounds(
                    inliers.select(*value_counts.columns), num_stddevs
                )
            )
        )

    return (
        union_by_name(iterations)
        .groupBy(*_PAYMENT_GROUP)
        .agg(
            F.max("kept").alias("payments"),
            F.min("kept").alias("kept"),
            (F.count("*") - 1).cast("int").alias("rounds"),
            F.max("low").alias("low"),
            F.min("high").alias("high"),
            F.exp(F.min_by("mean", "kept")).alias("typical_value"),
        )
    )


def _compute_group_bounds(value_counts: DataFrame, num_stddevs: float) -> DataFrame:
    """Compute each group's size, range, mean log value and next clipping bounds (null if all values are equal)."""
    log_value = F.log("value")
    count = F.col("count")
    mean = F.col("mean")
    # Use two-pass variance: the sum-of-squares formula suffers catastrophic cancellation when values are close.
    means = value_counts.groupBy(*_PAYMENT_GROUP).agg(
        (F.sum(count * log_value) / F.sum(count)).alias("mean")
    )
    variance = F.try_divide(F.sum(count * (log_value - mean) ** 2), F.sum(count) - 1)
    margin = F.when(F.min(log_value) < F.max(log_value), num_stddevs * F.sqrt(variance))
    return (
        skew_join(value_counts, means, _PAYMENT_GROUP, nulls_match=True)
        .groupBy(*_PAYMENT_GROUP)
        .agg(
            F.sum(count).alias("kept"),
            F.min(mean).alias("mean"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            (F.min(mean) - margin).alias("floor"),
            (F.min(mean) + margin).alias("ceiling"),
        )
    )
