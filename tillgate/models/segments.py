"""Buyer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillgate.analytics.customers import get_customer_id_mapping
from tillgate.analytics.sales import sum_payments_by_order
from tillgate.datasets import PURCHASED_AT
from tillgate.functions.numbers import zero_if_null, round_money
from tillgate.functions.times import get_shop_timestamp
from tillgate.operators.frames import union_by_name
from tillgate.operators.joins import skew_join
from tillgate.operators.ranking import top_n_per_group
from tillgate.operators.sampling import bounded_sample
from tillgate.session import materialize

FEATURES = ("recency_days", "order_count", "spend")

_PERSON = "customer_unique_id"
# Sample size for centroid initialization. The fit itself uses all buyers.
_SEED_BUYERS = 20_000
# The fit has converged when no centroid moves more than this many standard deviations.
_TOLERANCE = 0.002


def build_buyer_features(
    customers: DataFrame, orders: DataFrame, payments: DataFrame, as_of: date
) -> DataFrame:
    """Compute each buyer's recency, distinct order count and total positive payments for orders before ``as_of``."""
    day = get_shop_timestamp(orders, PURCHASED_AT).cast("date")
    purchases = (
        orders.filter(day < as_of)
        .groupBy("order_id", "customer_id")
        .agg(F.max(day).alias("day"))
        .dropna()
    )
    order_stats = (
        purchases.groupBy("order_id")
        .agg((F.count("*") > 1).alias("is_shared"))
        .join(
            sum_payments_by_order(payments.filter(F.col("payment_value") > 0)).drop(
                "payments"
            ),
            "order_id",
            "left",
        )
    )
    purchases = materialize(skew_join(purchases, order_stats, "order_id"))

    # Pre-aggregate by account to limit join fan-out, since a guest account can map to many buyers.
    account_totals = purchases.groupBy("customer_id", "is_shared").agg(
        F.max("day").alias("day"),
        F.count("*").alias("orders"),
        F.sum("paid").alias("paid"),
    )
    buyer_accounts = materialize(
        skew_join(get_customer_id_mapping(customers), account_totals, "customer_id")
    )
    shared_totals = buyer_accounts.filter("is_shared")
    partial_aggregates = [
        buyer_accounts.filter(~F.col("is_shared")),
        shared_totals.select(_PERSON, "day"),
        _deduplicate_shared_orders(shared_totals, purchases.filter("is_shared")),
    ]
    return (
        union_by_name(partial_aggregates)
        .groupBy(_PERSON)
        .agg(
            F.datediff(F.lit(as_of), F.max("day")).alias("recency_days"),
            F.sum("orders").alias("order_count"),
            round_money(zero_if_null(F.sum("paid"))).alias("spend"),
        )
    )


def segment_buyers(
    buyers: DataFrame, segments: int = 5, restarts: int = 8, seed: int = 42
) -> DataFrame:
    """Add a ``segment`` column using k-means on standardized log features. Segment 0 has the lowest spend.

    Each iteration recomputes the centroids from the exact features of all buyers. Few iterations are needed, because
    the centroids are initialized from the best of several fits on a bounded sample.
    """
    buyers = materialize(buyers)
    logs = [F.log1p(name) for name in FEATURES]
    means, stddevs = buyers.agg(
        F.array(*(F.round(F.avg(log), 6) for log in logs)),
        F.array(*(F.round(F.stddev_pop(log), 6) for log in logs)),
    ).first()
    if None in means:
        return buyers.withColumn("segment", F.lit(0))
    scaled = [
        (log - mean) / (stddev or 1)
        for log, mean, stddev in zip(logs, means, stddevs, strict=True)
    ]

    sample = np.array(bounded_sample(buyers, _SEED_BUYERS).select(*scaled).collect())
    centroids = _init_centroids(sample, segments, restarts, np.random.default_rng(seed))
    max_shift = np.inf
    while max_shift > _TOLERANCE:
        previous = centroids.copy()
        # Round for reproducibility: the last digits of a distributed mean depend on summation order.
        cluster_means = buyers.groupBy(_nearest_centroid(scaled, previous)).agg(
            *(F.round(F.avg(x), 6) for x in scaled)
        )
        for segment, *cluster_mean in cluster_means.collect():
            centroids[segment] = cluster_mean
        max_shift = np.abs(centroids - previous).max()
    return buyers.withColumn(
        "segment", _nearest_centroid(scaled, centroids[np.lexsort(centroids.T)])
    )


def _deduplicate_shared_orders(accounts: DataFrame, purchases: DataFrame) -> DataFrame:
    """Return order counts and payments, counting an order once even if it is under several of a buyer's accounts.

    The account with the most shared orders contributes its totals; only the other accounts are expanded to order level.
    """
    main = top_n_per_group(accounts, [_PERSON], [F.desc("orders"), "customer_id"], 1)
    main_account = F.col("customer_id").alias("main_account")
    with_main = skew_join(
        accounts.select(_PERSON, "customer_id"),
        main.select(_PERSON, main_account),
        _PERSON,
    )
    other_orders = skew_join(
        with_main.filter(F.col("customer_id") != F.col("main_account")),
        purchases,
        "customer_id",
    )
    uncounted = skew_join(
        other_orders,
        purchases.select("order_id", main_account),
        ["order_id", "main_account"],
        "anti",
    )
    additional_orders = (
        uncounted.select(_PERSON, "order_id", "paid")
        .distinct()
        .select(_PERSON, F.lit(1), "paid")
    )
    return main.select(_PERSON, "orders", "paid").union(additional_orders)


def _nearest_centroid(features: list[Column], centroids: np.ndarray) -> Column:
    distances = (
        F.struct(
            sum((x - c) ** 2 for x, c in zip(features, centroid, strict=True)),
            F.lit(segment).alias("segment"),
        )
        for segment, centroid in enumerate(centroids.tolist())
    )
    return F.array_min(F.array(*distances))["segment"]


def _init_centroids(
    sample: np.ndarray, segments: int, restarts: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the lowest-inertia centroids from several randomly initialized k-means fits.

    Returns fewer than ``segments`` centroids if the sample has too few distinct points.
    """
    unique_points = np.unique(sample, axis=0)

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return (
            (sample**2).sum(axis=1)[:, None]
            - 2 * sample @ centroids.T
            + (centroids**2).sum(axis=1)
        )

    def fit() -> np.ndarray:
        centroids = rng.permutation(unique_points)[:segments]
        previous = np.inf
        while np.abs(centroids - previous).max() > _TOLERANCE:
            previous = centroids.copy()
            labels = squared_distances(centroids).argmin(axis=1)
            for segment in np.unique(labels):
                centroids[segment] = sample[labels == segment].mean(axis=0)
        return centroids

    return min(
        (fit() for _ in range(restarts)),
        key=lambda centroids: squared_distances(centroids).min(axis=1).sum(),
    )
