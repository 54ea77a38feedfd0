"""Predict the probability that an order arrives after its estimated delivery date, using purchase-time features.

A logistic regression combines the promised lead time with target encodings of the customer's state and the
order's sellers. The encodings are aggregates joined back to the orders, so the model has only a few
coefficients regardless of seller cardinality.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillgate.analytics.customers import resolve_customer_states
from tillgate.datasets import DELIVERED_AT, ESTIMATED_DELIVERY, PURCHASED_AT
from tillgate.functions.numbers import zero_if_null
from tillgate.functions.times import (
    SECONDS_PER_DAY,
    seconds_between,
    get_shop_timestamp,
)
from tillgate.operators.joins import skew_join
from tillgate.session import materialize

_FEATURES = ("promised", "state_pace", "worst_seller", "mean_seller", "sellers")
_NUM_FOLDS = 5
# Smooth target encodings with this many average orders, which shrinks low-volume keys towards the mean.
_PRIOR_ORDERS = 20
# The duration that maps to the midpoint of the scale in scale_duration.
_TYPICAL_DURATION_DAYS = 20


def late_delivery_risk(
    customers: DataFrame, orders: DataFrame, items: DataFrame, cutoff: date
) -> DataFrame:
    """Train on orders purchased before ``cutoff`` and predict ``risk`` for those purchased on or after it.

    ``was_late`` is the actual outcome, for evaluation; it is null until delivery. Order ids with conflicting
    rows, or without a parseable purchase time and delivery estimate, are excluded.
    """
    facts = materialize(
        skew_join(
            _build_order_facts(orders, cutoff),
            resolve_customer_states(customers),
            "customer_id",
            "left",
        )
    )
    late_rate, mean_duration = facts.agg(
        F.avg("label"), F.round(F.avg("took"), 6)
    ).first()
    if late_rate in (None, 0, 1):
        return _select_new_orders(facts, F.lit(0.5 if late_rate is None else late_rate))

    # Encode sellers on the residual after the destination state's effect, so they are not penalized for distance.
    encoded = _with_target_encoding(
        facts, "customer_state", F.col("took") - mean_duration, "state_pace"
    )
    encoded = materialize(
        encoded.withColumn(
            "excess", F.col("took") - mean_duration - F.col("state_pace")
        )
    )
    order_sellers = items.select("order_id", "seller_id").dropna().distinct()
    seller_residuals = skew_join(
        order_sellers, encoded.select("order_id", "fold", "excess"), "order_id"
    )
    seller_features = (
        _with_target_encoding(seller_residuals, "seller_id", F.col("excess"), "record")
        .groupBy("order_id")
        .agg(
            F.max("record").alias("worst_seller"),
            F.avg("record").alias("mean_seller"),
            F.log(F.count("*")).alias("sellers"),
        )
    )
    examples = materialize(
        encoded.join(seller_features, "order_id", "left").fillna(0, list(_FEATURES))
    )

    training_data = examples.filter(F.col("label").isNotNull())
    model = LogisticRegression(regParam=1e-4).fit(
        training_data.select(
            "label", array_to_vector(F.array(*_FEATURES)).alias("features")
        )
    )
    # Round for reproducibility: the last digits of a distributed fit depend on summation order.
    weights = model.coefficients.toArray().round(4).tolist()
    log_odds = sum(
        F.col(name) * weight for name, weight in zip(_FEATURES, weights, strict=True)
    )
    return _select_new_orders(
        examples, F.round(1 / (1 + F.exp(-log_odds - round(model.intercept, 4))), 6)
    )


def scale_duration(start: Column, end: Column) -> Column:
    """Map the duration between two timestamps smoothly onto the range 0 to 1.

    The mapping is monotonic but bounded, so outliers from placeholder years cannot dominate a fit.
    """
    days = seconds_between(start, end) / SECONDS_PER_DAY
    return 1 / (1 + 2 * _TYPICAL_DURATION_DAYS * F.exp(-F.asinh(days)))


def _build_order_facts(orders: DataFrame, cutoff: date) -> DataFrame:
    """Return one row per valid order. The targets ``label`` and ``took`` are null outside the training set."""
    purchased, promised, delivered = map(
        F.col, (PURCHASED_AT, ESTIMATED_DELIVERY, DELIVERED_AT)
    )
    valid_orders = (
        orders.groupBy("order_id")
        .agg(
            F.count("*").alias("versions"),
            F.min("customer_id").alias("customer_id"),
            *(
                F.min(get_shop_timestamp(orders, name)).alias(name)
                for name in (PURCHASED_AT, ESTIMATED_DELIVERY, DELIVERED_AT)
            ),
        )
        .filter(F.col("versions") == 1)
        .dropna(subset=["order_id", PURCHASED_AT, ESTIMATED_DELIVERY])
    )
    is_new = purchased.cast("date") >= cutoff
    is_training = ~is_new & delivered.isNotNull()
    was_late = delivered.cast("date") > promised.cast("date")
    return valid_orders.select(
        "order_id",
        "customer_id",
        is_new.alias("is_new"),
        was_late.alias("was_late"),
        scale_duration(purchased, promised).alias("promised"),
        F.when(is_training, was_late.cast("double")).alias("label"),
        F.when(is_training, scale_duration(purchased, delivered)).alias("took"),
        F.when(is_training, F.pmod(F.hash("order_id"), F.lit(_NUM_FOLDS)))
        .otherwise(_NUM_FOLDS)
        .alias("fold"),
    )


def _with_target_encoding(
    df: DataFrame, key: str, target: Column, output_col: str
) -> DataFrame:
    """Add the smoothed mean of ``target`` per key, computed out of fold to prevent target leakage."""

    def out_of_fold_mean(fold: int) -> Column:
        out_of_fold_target = F.when(F.col("fold") != fold, target)
        return zero_if_null(F.sum(out_of_fold_target)) / (
            F.count(out_of_fold_target) + _PRIOR_ORDERS
        )

    encodings = df.groupBy(key).agg(
        F.array(*map(out_of_fold_mean, range(_NUM_FOLDS + 1))).alias(output_col)
    )
    return skew_join(df, encodings, key, nulls_match=True).withColumn(
        output_col, F.get(output_col, "fold")
    )


def _select_new_orders(orders: DataFrame, risk: Column) -> DataFrame:
    return orders.filter("is_new").select("order_id", "was_late", risk.alias("risk"))
