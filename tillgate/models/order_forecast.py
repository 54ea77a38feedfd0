"""Forecast daily order volume as a per-state trend multiplied by a weekly seasonality shared by all states.

The full order history is used in one weighted fit. Days are downweighted by age and by how far they exceed their
monthly mean, so placeholder years and sales spikes do not need to be filtered out.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillgate.analytics.customers import filter_valid_states
from tillgate.datasets import PURCHASED_AT
from tillgate.functions.numbers import zero_if_null, safe_divide
from tillgate.functions.times import get_shop_timestamp
from tillgate.operators.joins import skew_join
from tillgate.session import materialize

# Half-life of the exponential decay applied to each day's weight.
_HALF_LIFE_DAYS = 180
# The fitted slope is halved when the history's dates have this standard deviation (about eight weeks of data).
_TREND_SHRINKAGE_DAYS = 16


def count_daily_orders(
    customers: DataFrame, orders: DataFrame, states: DataFrame
) -> DataFrame:
    """Count distinct ``orders`` per valid state and ``day``. Days without orders are omitted."""
    purchases = orders.select(
        "order_id",
        "customer_id",
        get_shop_timestamp(orders, PURCHASED_AT).cast("date").alias("day"),
    )
    customer_states = filter_valid_states(customers, states).select(
        "customer_id", F.col("customer_state").alias("state_code")
    )
    return (
        skew_join(
            purchases.dropna().distinct(), customer_states.distinct(), "customer_id"
        )
        .groupBy("state_code", "day")
        .agg(F.count_distinct("order_id").alias("orders"))
    )


def forecast_order_volume(
    customers: DataFrame,
    orders: DataFrame,
    states: DataFrame,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Return forecast and actual volumes from ``start_date`` through ``end_date``, fitting on all earlier days."""
    volumes = materialize(count_daily_orders(customers, orders, states))
    offset = F.datediff("day", F.lit(start_date)).cast("double")
    weekday = F.weekday("day").alias("weekday")
    days = materialize(
        _weighted_days(volumes.filter(offset < 0), start_date).select("*", weekday)
    )
    seasonality = days.groupBy("weekday").agg(
        _weighted_ratio(F.col("total"), F.col("level")).alias("factor")
    )

    # Least-squares fit of orders to factor * (level + slope * offset). Zero-order days affect only these three sums.
    factor = F.col("factor")
    exposure, mean_offset, mean_squared_offset = (
        F.lit(value).cast("double")
        for value in days.join(seasonality, "weekday")
        .agg(
            F.sum(F.col("weight") * factor),
            *(_weighted_ratio(factor * offset**power, factor) for power in (1, 2)),
        )
        .first()
    )
    regularized_variance = (
        mean_squared_offset - mean_offset**2 + _TREND_SHRINKAGE_DAYS**2
    )
    share = safe_divide(F.col("weight") * F.col("orders"), exposure)
    trends = (
        volumes.join(days, "day")
        .groupBy("state_code")
        .agg(
            F.sum(share).alias("level"),
            F.sum(share * (offset - mean_offset) / regularized_variance).alias("slope"),
        )
    )

    trend = F.col("level") + F.col("slope") * (offset - mean_offset)
    forecast = F.round(
        F.greatest(trend * F.coalesce(factor, F.lit(1.0)), F.lit(0.0)), 6
    )
    return (
        states.select(
            "state_code",
            F.explode(F.sequence(F.lit(start_date), F.lit(end_date))).alias("day"),
        )
        .select("*", weekday)
        .join(volumes, ["state_code", "day"], "left")
        .join(trends, "state_code", "left")
        .join(seasonality, "weekday", "left")
        .select(
            "state_code",
            "day",
            zero_if_null("orders").alias("actual_orders"),
            forecast.alias("forecast_orders"),
        )
    )


def _weighted_days(history: DataFrame, forecast_start: date) -> DataFrame:
    """Return each day the shop was open, with its ``total``, monthly mean ``level`` and ``weight``.

    The shop is treated as closed from the start of a month with no orders until the next order is placed.
    """
    daily_totals = history.groupBy("day").agg(F.sum("orders").alias("total"))
    monthly_totals = daily_totals.groupBy(F.trunc("day", "month").alias("month")).agg(
        F.min("day").alias("first_order"), F.sum("total").alias("orders")
    )
    next_months = monthly_totals.select(
        F.add_months("month", 1).alias("month"),
        F.add_months("month", 1).alias("opening"),
    )
    last_open_day = F.least(F.last_day("month"), F.lit(forecast_start - timedelta(1)))
    open_days = F.sequence(F.coalesce("opening", "first_order"), last_open_day)

    # Small counts are noisy, so the outlier scale includes three standard deviations of Poisson noise.
    level = F.col("level")
    excess = F.greatest(F.col("total") - level, F.lit(0)) / (
        level + 3 * F.sqrt(level + 1)
    )
    recency_weight = F.pow(
        2, F.datediff("day", F.lit(forecast_start)) / _HALF_LIFE_DAYS
    )
    return (
        monthly_totals.join(next_months, "month", "left")
        .select(
            F.explode(open_days).alias("day"),
            (F.col("orders") / F.size(open_days)).alias("level"),
        )
        .join(daily_totals, "day", "left")
        .withColumns(
            {"total": zero_if_null("total"), "weight": recency_weight / (1 + excess**4)}
        )
    )


def _weighted_ratio(numerator: Column, denominator: Column) -> Column:
    return safe_divide(
        F.sum(F.col("weight") * numerator), F.sum(F.col("weight") * denominator)
    )
