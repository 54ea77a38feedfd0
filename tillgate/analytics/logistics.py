"""Logistics reports: delivery times, seller shipping delays, open order backlog and status history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillgate.analytics.customers import resolve_customer_states
from tillgate.analytics.sales import filter_by_status
from tillgate.datasets import (
    DELIVERED_AT,
    ESTIMATED_DELIVERY,
    PURCHASED_AT,
    SHIPPED_AT,
    SHIPPING_LIMIT,
)
from tillgate.functions.numbers import zero_if_null, safe_divide
from tillgate.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    to_month_index,
    format_month_index,
    seconds_between,
    get_shop_timestamp,
)
from tillgate.operators.frames import evaluate_once
from tillgate.operators.joins import skew_join
from tillgate.operators.ranking import latest_per_key
from tillgate.operators.running import (
    exact_percentile,
    with_value_ranks,
    with_running_aggregates,
)

# Orders with one of these statuses will never be delivered.
ABANDONED_STATUSES = ("canceled", "unavailable")


def delivery_performance(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute delivery days (mean, exact median and p90) and the share of late deliveries by state and month."""
    delivered_orders = evaluate_once(
        filter_by_status(orders),
        purchased=get_shop_timestamp(orders, PURCHASED_AT),
        delivered=get_shop_timestamp(orders, DELIVERED_AT),
        promised=get_shop_timestamp(orders, ESTIMATED_DELIVERY),
    )
    purchased_at = F.col("purchased")
    delivered_at = F.col("delivered")
    estimated_delivery = F.col("promised")
    deliveries = delivered_orders.filter(
        (delivered_at >= purchased_at) & estimated_delivery.isNotNull()
    ).select(
        "customer_id",
        to_month_index(purchased_at).alias("month"),
        seconds_between(purchased_at, delivered_at).alias("seconds"),
        (delivered_at.cast("date") > estimated_delivery.cast("date")).alias("is_late"),
        F.lit(1).alias("count"),
    )
    group_keys = ["customer_state", "month"]
    with_state = skew_join(
        deliveries, resolve_customer_states(customers), "customer_id", "left"
    ).drop("customer_id")
    return (
        with_value_ranks(with_state, group_keys, "seconds")
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("deliveries"),
            (F.avg("seconds") / SECONDS_PER_DAY).alias("mean_days"),
            (exact_percentile("seconds", 50) / SECONDS_PER_DAY).alias("median_days"),
            (exact_percentile("seconds", 90) / SECONDS_PER_DAY).alias("p90_days"),
            safe_divide(F.count_if("is_late"), F.count("*")).alias("late_share"),
        )
        .withColumn("month", format_month_index(F.col("month")))
    )


def seller_shipping_delays(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compute how often, and by how many hours, each seller's items reached the carrier after the shipping deadline."""
    ship_times = orders.groupBy("order_id").agg(
        F.min(get_shop_timestamp(orders, SHIPPED_AT)).alias("handover")
    )
    line_items = items.filter(F.col("seller_id").isNotNull()).select(
        "order_id",
        "seller_id",
        get_shop_timestamp(items, SHIPPING_LIMIT).alias("limit"),
    )
    delay_seconds = seconds_between(F.col("limit"), F.col("handover"))
    return (
        skew_join(line_items, ship_times, "order_id", "left")
        .groupBy("seller_id")
        .agg(
            F.count("*").alias("line_count"),
            F.count(delay_seconds).alias("judged_lines"),
            F.count_if(delay_seconds > 0).alias("late_lines"),
            safe_divide(F.count_if(delay_seconds > 0), F.count(delay_seconds)).alias(
                "late_share"
            ),
            (F.avg(F.when(delay_seconds > 0, delay_seconds)) / SECONDS_PER_HOUR).alias(
                "mean_hours_late"
            ),
        )
    )


def open_order_backlog(orders: DataFrame) -> DataFrame:
    """Count the orders opened, closed and still open on each day from the first purchase to the last."""
    open_date = F.col("opens")
    close_date = F.col("closes")
    order_intervals = (
        orders.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.min(get_shop_timestamp(orders, PURCHASED_AT)).cast("date").alias("opens"),
            F.min(get_shop_timestamp(orders, DELIVERED_AT))
            .cast("date")
            .alias("closes"),
            F.count_if(F.col("order_status").isin(*ABANDONED_STATUSES)).alias(
                "abandoned"
            ),
        )
        .filter(
            (F.col("abandoned") == 0) & (F.coalesce(close_date, open_date) >= open_date)
        )
    )
    daily_counts = (
        order_intervals.select(
            F.posexplode(F.array_compact(F.array(open_date, close_date))).alias(
                "is_close", "day"
            )
        )
        .groupBy("day")
        .agg(
            F.count_if(F.col("is_close") == 0).alias("opened"),
            F.sum("is_close").alias("closed"),
        )
    )

    # With one row per day, these unpartitioned windows are bounded by the date range, not the order count.
    day_window = Window.orderBy("day")
    day = F.col("day")
    full_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    backlog_intervals = daily_counts.withColumns(
        {
            "backlog": F.sum(F.col("opened") - F.col("closed")).over(day_window),
            "quiet_until": F.date_sub(F.lead(day).over(day_window), 1),
            "last_day": F.max(F.when(F.col("opened") > 0, day)).over(full_window),
        }
    ).filter(day <= F.col("last_day"))
    return backlog_intervals.withColumn(
        "date", F.explode(F.sequence(day, F.least("quiet_until", "last_day")))
    ).select(
        F.col("date").alias("day"),
        *(
            F.when(F.col("date") == day, F.col(name)).otherwise(0).alias(name)
            for name in ("opened", "closed")
        ),
        "backlog",
    )


def status_history(updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of order statuses, with validity intervals based on export time.

    Only the last update received per order and export is kept. Returning to an earlier status starts a new version.
    """
    partition_keys = ["order_id"]
    status = F.col("order_status")
    exported_at = F.col("exported_at")
    valid_updates = updates.filter(F.col("order_id").isNotNull())
    latest_updates = latest_per_key(
        valid_updates, ["order_id", "exported_at"], ["update_id"]
    )
    with_previous = with_running_aggregates(
        latest_updates.select("order_id", exported_at, status),
        partition_keys,
        ["exported_at"],
        before={"previous": (F.max, F.struct(exported_at, status))},
    )
    changes = with_previous.filter(
        F.col("previous").isNull() | ~status.eqNullSafe(F.col("previous.order_status"))
    )
    versions = with_running_aggregates(
        changes.drop("previous"),
        partition_keys,
        ["exported_at"],
        before={"earlier": (F.sum, F.lit(1))},
        after={"valid_to": (F.min, exported_at)},
    )
    return versions.select(
        "order_id",
        (zero_if_null("earlier") + 1).cast("int").alias("version_no"),
        status,
        exported_at.alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )
