"""Incremental updates to the monthly revenue mart from separate order and payment streams.

A stream-stream join would keep every row of both sides in state and join all rows for an order id in one task.
Instead, the state holds counts and sums per order. For each affected order, a micro-batch emits both running totals
and aggregates for its own files. The mart is then incremented by the joined pairs in which at least one side is new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillgate.analytics.sales import FIRST_YEAR, is_purchased_since, purchase_month
from tillgate.datasets import ORDERS, PAYMENTS
from tillgate.functions.numbers import fingerprint, zero_if_null
from tillgate.functions.times import format_month_index
from tillgate.operators.frames import union_by_name
from tillgate.sources.store import Store, Transaction
from tillgate.streaming.dedup import deduplicate_stream
from tillgate.streaming.runner import CATCH_UP, Pace, read_landing_stream, start

MONTHLY_REVENUE = "monthly_revenue"
# The sketch has capacity for every month of every four-digit year, so counts are exact. It grows only with months seen.
_ROWS_PER_MONTH = "approx_top_k(month, 120000, 120000)"


def stream_monthly_revenue(
    store: Store,
    orders_folder: str,
    payments_folder: str,
    pace: Pace = CATCH_UP,
    from_year: int = FIRST_YEAR,
) -> StreamingQuery:
    """Maintain the joined row count and exact revenue per purchase month, regardless of arrival order or lateness."""
    orders = read_landing_stream(store.spark, orders_folder, ORDERS.schema, pace)
    payments = read_landing_stream(store.spark, payments_folder, PAYMENTS.schema, pace)
    # A row hash replaces the columns that are needed for deduplication but not by the mart.
    filtered_orders = orders.filter(is_purchased_since(orders, from_year))
    file_id = F.xxhash64("_metadata.file_path").alias("file")
    streams = [
        filtered_orders.select(
            fingerprint(*orders.columns).alias("digest"),
            file_id,
            "order_id",
            purchase_month(orders),
        ),
        payments.select(
            fingerprint(*payments.columns).alias("digest"),
            file_id,
            "order_id",
            "payment_value",
        ),
    ]
    order_aggregates = (
        deduplicate_stream(
            union_by_name(streams).filter(F.col("order_id").isNotNull()), "digest"
        )
        .withColumn("file", F.explode(F.array("file", F.lit(None))))
        .groupBy("order_id", "file")
        .agg(
            F.expr(_ROWS_PER_MONTH).alias("months"),
            F.count_if(F.col("month").isNull()).alias("payments"),
            F.sum("payment_value").alias("paid"),
        )
    )
    return start(
        store, MONTHLY_REVENUE, order_aggregates, _update_revenue_mart, pace, "update"
    )


def _update_revenue_mart(change: Transaction, tallies: DataFrame) -> None:
    """Add each order's join delta to the mart: all order rows x new payments, plus new order rows x prior payments."""
    is_new = F.col("file").isNotNull()
    order_window = Window.partitionBy("order_id")

    def sum_matching_payments(col_name: str) -> Column:
        new, total = (
            F.sum(F.when(condition, F.col(col_name))).over(order_window)
            for condition in (is_new, ~is_new)
        )
        return F.when(is_new, total - zero_if_null(new)).otherwise(new).alias(col_name)

    partial_totals = (
        tallies.select(
            "months", sum_matching_payments("payments"), sum_matching_payments("paid")
        )
        .select(F.inline("months").alias("month", "rows"), "payments", "paid")
        .filter(F.col("month").isNotNull() & (F.col("payments") > 0))
        .select(
            format_month_index(F.col("month")).alias("month"),
            (F.col("rows") * F.col("payments")).alias("orders"),
            (F.col("rows") * F.col("paid")).alias("revenue"),
        )
    )
    if MONTHLY_REVENUE in change.base:
        partial_totals = partial_totals.unionByName(change.base.read(MONTHLY_REVENUE))
    mart = partial_totals.groupBy("month").agg(
        F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue")
    )
    change.replace(MONTHLY_REVENUE, mart)
