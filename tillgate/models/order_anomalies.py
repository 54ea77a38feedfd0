"""Unsupervised anomaly detection for orders.

Uses the histogram-based outlier score (HBOS; Goldstein and Dengel, 2012). Each feature is binned, and an
order's score sums the log rarity of its bins relative to each feature's most frequent bin. Missing values
get their own bin, so they are anomalous only in features where they are rare.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillgate.analytics.sales import DELIVERED_STATUS
from tillgate.datasets import (
    APPROVED_AT,
    DELIVERED_AT,
    ORDER_TIMESTAMP_COLUMNS,
    ESTIMATED_DELIVERY,
    PURCHASED_AT,
    SHIPPED_AT,
)
from tillgate.functions.numbers import safe_divide
from tillgate.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    seconds_between,
    get_shop_timestamp,
)
from tillgate.operators.joins import skew_join
from tillgate.session import materialize

# Sentinel bin for nulls. Bins widen geometrically on both sides of zero, so even the largest double maps far below it.
_MISSING_BIN = 10_000


def build_order_features(
    customers: DataFrame, orders: DataFrame, items: DataFrame, payments: DataFrame
) -> DataFrame:
    """Build one row of numeric features per order id, covering amounts, line items, payments, timing and customer."""
    known_customers = (
        customers.select("customer_id").distinct().withColumn("is_known", F.lit(True))
    )
    order_headers = (
        skew_join(
            orders.filter(F.col("order_id").isNotNull()),
            known_customers,
            "customer_id",
            "left",
        )
        .groupBy("order_id")
        .agg(
            F.count("*").alias("versions"),
            F.bool_or(F.col("is_known").isNull()).alias("unknown_customer"),
            F.bool_or(F.col("order_status").eqNullSafe(DELIVERED_STATUS)).alias(
                "is_delivered"
            ),
            *(
                F.min(get_shop_timestamp(orders, name)).alias(name)
                for name in ORDER_TIMESTAMP_COLUMNS
            ),
        )
    )
    item_stats = items.groupBy("order_id").agg(
        F.count("*").alias("lines"),
        F.max("price").alias("highest_price"),
        F.min(F.least("price", "freight_value")).alias("lowest_amount"),
        F.sum(F.col("price") + F.col("freight_value")).alias("billed"),
    )
    payment_stats = payments.groupBy("order_id").agg(
        F.count("*").alias("payments"),
        F.max("payment_installments").alias("installments"),
        F.sum("payment_value").alias("paid"),
    )

    def duration(start_col: str, end_col: str, unit_seconds: int) -> Column:
        return seconds_between(F.col(start_col), F.col(end_col)) / unit_seconds

    return (
        order_headers.join(item_stats, "order_id", "left")
        .join(payment_stats, "order_id", "left")
        .select(
            "order_id",
            "versions",
            "unknown_customer",
            "lines",
            "highest_price",
            "lowest_amount",
            "payments",
            "installments",
            (100 * safe_divide(F.col("paid") - F.col("billed"), F.abs("billed"))).alias(
                "percent_overpaid"
            ),
            duration(PURCHASED_AT, APPROVED_AT, SECONDS_PER_HOUR).alias(
                "hours_to_approval"
            ),
            duration(APPROVED_AT, SHIPPED_AT, SECONDS_PER_DAY).alias("days_to_carrier"),
            duration(SHIPPED_AT, DELIVERED_AT, SECONDS_PER_DAY).alias(
                "days_in_transit"
            ),
            duration(PURCHASED_AT, ESTIMATED_DELIVERY, SECONDS_PER_DAY).alias(
                "days_promised"
            ),
            (F.col("is_delivered") != F.col(DELIVERED_AT).isNotNull()).alias(
                "status_contradicts_times"
            ),
        )
    )


def score_anomalies(features: DataFrame, key: str = "order_id") -> DataFrame:
    """Return each row's ``anomaly_score`` (0 if entirely typical) and top contributing feature, ``main_reason``."""
    names = [name for name in features.columns if name != key]
    binned = materialize(
        features.select(key, *(_to_bin(F.col(name)).alias(name) for name in names))
    )

    # There are under 3,000 possible bins, so the histograms are safe to collect regardless of table size.
    histograms: dict[str, dict[int, int]] = {name: {} for name in names}
    for feature, bin_id, count in (
        binned.unpivot([], names, "trait", "bin")
        .groupBy("trait", "bin")
        .count()
        .collect()
    ):
        histograms[feature][bin_id] = count

    feature_scores = binned.select(
        key, *(_surprisal(F.col(name), histograms[name]).alias(name) for name in names)
    )
    top_feature = F.array_max(
        F.array(
            *(
                F.struct(F.col(name).alias("size"), F.lit(name).alias("trait"))
                for name in names
            )
        )
    )
    return feature_scores.select(
        key,
        F.round(sum(map(F.col, names)), 6).alias("anomaly_score"),
        F.when(top_feature["size"] > 0, top_feature["trait"]).alias("main_reason"),
    )


def _to_bin(value: Column) -> Column:
    return F.coalesce(
        F.round(2 * F.asinh(value.cast("double"))).cast("int"), F.lit(_MISSING_BIN)
    )


def _surprisal(bin_col: Column, histogram: dict[int, int]) -> Column:
    max_count = max(histogram.values(), default=1)
    entries = ", ".join(
        f"{bin_id}, {math.log(max_count / count)!r}D"
        for bin_id, count in sorted(histogram.items())
    )
    return F.expr(f"map({entries})").cast("map<int,double>")[bin_col]
