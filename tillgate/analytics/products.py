"""Product reports: revenue Pareto analysis and market basket analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillgate.functions.numbers import zero_if_null, safe_divide, round_money
from tillgate.operators.cooccurrence import find_frequent_pairs
from tillgate.operators.running import with_running_aggregates
from tillgate.session import materialize


def revenue_pareto(items: DataFrame) -> DataFrame:
    """Rank products by descending revenue (positive prices only), with ``position`` and ``cumulative_share``."""
    revenue = F.col("revenue")
    product_totals = (
        items.filter(F.col("product_id").isNotNull() & (F.col("price") > 0))
        .groupBy("product_id")
        .agg(F.count("*").alias("items_sold"), F.sum("price").alias("revenue"))
    )
    ranked = with_running_aggregates(
        product_totals.withColumn("falling", -revenue),
        [],
        ["falling", "product_id"],
        before={"products_ahead": (F.sum, F.lit(1)), "revenue_ahead": (F.sum, revenue)},
        after={"revenue_behind": (F.sum, revenue)},
    )
    cumulative_revenue = zero_if_null("revenue_ahead") + revenue
    return ranked.select(
        "product_id",
        "items_sold",
        round_money(revenue).alias("revenue"),
        (zero_if_null("products_ahead") + 1).alias("position"),
        safe_divide(
            cumulative_revenue, cumulative_revenue + zero_if_null("revenue_behind")
        ).alias("cumulative_share"),
    )


def bought_together(items: DataFrame, min_orders: int = 3) -> DataFrame:
    """Return the product pairs that co-occur in at least ``min_orders`` orders, with their ``lift``."""
    baskets = materialize(
        items.select("order_id", "product_id")
        .dropna()
        .distinct()
        .toDF("basket", "item")
    )
    basket_count = baskets.agg(F.count_distinct("basket")).scalar()
    lift = (
        F.col("baskets_both") / F.col("baskets_a") * basket_count / F.col("baskets_b")
    )
    return find_frequent_pairs(baskets, min_orders).select(
        F.col("item_a").alias("product_a"),
        F.col("item_b").alias("product_b"),
        F.col("baskets_both").alias("orders_both"),
        F.col("baskets_a").alias("orders_a"),
        F.col("baskets_b").alias("orders_b"),
        lift.alias("lift"),
    )
