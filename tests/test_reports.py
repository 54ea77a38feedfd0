"""Tests for analytics reports, using a shop dataset small enough to verify by hand."""

from __future__ import annotations

from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_rows,
    executed_plan,
    parse_utc_datetime,
    money,
    collect_rows,
)
from tillgate.analytics import finance, logistics, operations, sales, weather
from tillgate.datasets import DELIVERED_AT, ORDERS, PURCHASED_AT, TASK_RUN_SCHEMA
from tillgate.quality.cleaning import parse_timestamps
from tillgate.session import scoped_conf, create_local_dataframe


@pytest.fixture(params=["times as text", "times parsed"])
def shop(request, spark):
    orders = create_local_dataframe(
        spark,
        [
            ("o1", "c1", "delivered", "2017-01-05 10:00:00"),
            ("o2", "c2", "delivered", "2016-12-31 23:59:59"),
            ("o3", "c3", "canceled", "2017-01-20 10:00:00"),
            ("o4", "c3", "delivered", None),
            ("o5", "c4", "delivered", "2017-03-01 00:00:00"),
            ("o6", "c1", "delivered", "2017-03-02 10:00:00"),
        ],
        f"order_id string, customer_id string, order_status string, {PURCHASED_AT} string",
    )
    payments = [
        ("o1", "card", 3, 100),
        ("o1", "voucher", 1, "20.50"),
        ("o2", "card", 0, 30),
    ]
    payments += [("o3", "card", 1, 70), ("o4", "slip", 1, 40), ("o5", "card", None, 10)]
    items = [("o1", "s1", 60, "20.49"), ("o1", "s1", 40, None), ("o3", "s2", 100, 5)]
    return SimpleNamespace(
        customers=create_local_dataframe(
            spark,
            [("c1", "SP"), ("c2", "SP"), ("c3", "RJ"), ("c4", None)],
            "customer_id string, customer_state string",
        ),
        orders=(
            parse_timestamps(orders, ORDERS.times)
            if request.param == "times parsed"
            else orders
        ),
        items=create_local_dataframe(
            spark,
            [
                (order_id, seller_id, money(price), money(freight))
                for order_id, seller_id, price, freight in items
            ],
            "order_id string, seller_id string, price decimal(18,2), freight_value decimal(18,2)",
        ),
        payments=create_local_dataframe(
            spark,
            [(*row, money(value)) for *row, value in payments],
            "order_id string, payment_type string, payment_installments bigint, payment_value decimal(18,2)",
        ),
    )


def test_state_revenue_includes_only_delivered_paid_orders_sorted_descending(shop):
    expected = [("SP", 2, 150.5), ("RJ", 1, 40.0), (None, 1, 10.0)]
    assert (
        collect_rows(sales.revenue_by_state(shop.customers, shop.orders, shop.payments))
        == expected
    )
    assert (
        collect_rows(
            sales.top_states(shop.customers, shop.orders, shop.payments, limit=2)
        )
        == expected[:2]
    )


def test_status_and_payment_type_summaries_sort_descending_and_include_shares(shop):
    assert collect_rows(sales.order_status_counts(shop.orders)) == [
        ("delivered", 5, 5 / 6),
        ("canceled", 1, 1 / 6),
    ]
    totals = [("card", 4, 210.0), ("slip", 1, 40.0), ("voucher", 1, 20.5)]
    assert collect_rows(sales.payment_type_summary(shop.payments)) == [
        (*row, row[2] / 270.5) for row in totals
    ]


def test_monthly_revenue_counts_orders_once_per_payment(shop):
    expected = [("2017-01", 3, 2, 190.5), ("2017-03", 1, 1, 10.0)]
    assert (
        collect_rows(sales.monthly_orders_revenue(shop.orders, shop.payments))
        == expected
    )


def test_overview_kpis_and_seller_tie_breaking(shop):
    assert collect_rows(
        sales.overview_kpis(shop.customers, shop.orders, shop.items, shop.payments)
    ) == [(6, 4, 270.5, 2)]
    assert collect_rows(sales.top_sellers(shop.items)) == [
        (1, "s1", 2, 100.0),
        (2, "s2", 1, 100.0),
    ]


def test_revenue_bridge_reconciles_with_report_totals(shop):
    bridge = finance.revenue_bridge(shop.customers, shop.orders, shop.payments)
    assert_rows(
        bridge.groupBy().sum("kpi_revenue", "state_revenue", "monthly_revenue"),
        [(270.5, 200.5, 200.5)],
    )


def test_payment_reconciliation_tolerates_one_cent_difference(shop):
    results = finance.payment_reconciliation(shop.items, shop.payments).select(
        "order_id", "difference", "result"
    )
    orders_without_items = [
        (order_id, None, "no_items") for order_id in ("o2", "o4", "o5")
    ]
    assert_rows(
        results,
        [("o1", 0.01, "matched"), ("o3", -35.0, "underpaid"), *orders_without_items],
    )


def test_first_installment_includes_rounding_remainder(shop):
    assert_rows(
        finance.installment_schedule(shop.orders, shop.payments),
        [
            ("2016-12", "card", 1, 30.0),
            ("2017-01", "card", 2, 103.34),
            ("2017-01", "voucher", 1, 20.5),
            ("2017-02", "card", 1, 33.33),
            ("2017-03", "card", 2, 43.33),
        ],
    )


def test_duplicate_join_keys_are_weighted_without_join_explosion(spark):
    """A naive join of these tables would produce 10^15 rows."""
    base_df = spark.range(100_000)
    customers = base_df.select(
        F.lit("c").alias("customer_id"), F.lit("SP").alias("customer_state")
    )
    orders = base_df.selectExpr(
        "'o' AS order_id", "'c' AS customer_id", "'delivered' AS order_status"
    )
    payments = base_df.select(
        F.lit("o").alias("order_id"), F.lit(money("0.01")).alias("payment_value")
    )
    assert collect_rows(sales.revenue_by_state(customers, orders, payments)) == [
        ("SP", 1, 1e13)
    ]


def test_reports_use_predicate_pushdown_and_column_pruning(spark, store, shop):
    store.replace(
        {
            "orders": parse_timestamps(shop.orders, ORDERS.times),
            "payments": shop.payments,
        }
    )
    orders = store.read("orders")
    payments = store.read("payments")
    with scoped_conf(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        monthly_plan = executed_plan(sales.monthly_orders_revenue(orders, payments))
        state_plan = executed_plan(
            sales.revenue_by_state(shop.customers, orders, payments)
        )
    assert f"GreaterThanOrEqual({PURCHASED_AT},2017-01-01T00:00)" in monthly_plan
    assert "EqualTo(order_status,delivered)" in state_plan
    assert (
        "ReadSchema: struct<order_id:string,payment_value:decimal(18,2)>" in state_plan
    )


def test_backlog_includes_inactive_days_and_ends_at_last_purchase(spark):
    def format_noon(day):
        return day and f"2018-01-0{day} 12:00:00"

    intervals = [
        ("a", "delivered", 1, 3),
        ("a", "shipped", 2, None),
        ("b", None, 1, None),
        ("c", "delivered", 4, 9),
    ]
    intervals += [
        ("d", "canceled", 2, None),
        ("d", "shipped", 2, None),
        ("e", "delivered", 6, 5),
    ]
    orders = create_local_dataframe(
        spark,
        [
            (order_id, status, format_noon(purchase_day), format_noon(delivery_day))
            for order_id, status, purchase_day, delivery_day in intervals
        ],
        f"order_id string, order_status string, {PURCHASED_AT} string, {DELIVERED_AT} string",
    )
    daily_counts = [(1, 2, 0, 2), (2, 0, 0, 2), (3, 0, 1, 1), (4, 1, 0, 2)]
    assert_rows(
        logistics.open_order_backlog(orders),
        [(date(2018, 1, day), *counts) for day, *counts in daily_counts],
    )


def test_recurring_status_starts_new_history_version(spark, many_tasks):
    def make_timestamp(hour):
        return hour and parse_utc_datetime(f"2019-01-01 0{hour}:00")

    exports = [
        (9, 1, "a"),
        (1, 2, "a"),
        (2, 3, "lost"),
        (3, 3, None),
        (4, 4, None),
        (5, 5, "a"),
        (5, 5, "a"),
    ]
    updates = create_local_dataframe(
        spark,
        [
            ("o", update_id, make_timestamp(hour), status)
            for update_id, hour, status in exports
        ],
        "order_id string, update_id bigint, exported_at timestamp, order_status string",
    )
    versions = [(1, "a", 1, 3), (2, None, 3, 5), (3, "a", 5, None)]
    expected = [
        ("o", version, status, make_timestamp(start), make_timestamp(end), end is None)
        for version, status, start, end in versions
    ]
    assert_rows(logistics.status_history(updates), expected)


def test_feed_gap_must_strictly_exceed_threshold(spark):
    timestamps = [
        parse_utc_datetime(text)
        for text in (
            "2018-01-01 00:00",
            "2018-01-02 12:00",
            "2018-01-04 00:00:00.000001",
        )
    ]
    rows = [(1.0, 2.0, 20.0, ts) for ts in timestamps * 2] + [
        (1.0, 2.0, None, parse_utc_datetime("2018-01-03 00:00"))
    ]
    schema = "latitude double, longitude double, temperature_2m double, ingested_at timestamp"
    readings = create_local_dataframe(spark, rows, schema)
    assert_rows(
        weather.feed_gaps(readings),
        [(1.0, 2.0, timestamps[1], timestamps[2], 36 + 1 / 3.6e9)],
    )


def test_day_without_attempts_ends_failure_streak(spark):
    attempts = [
        (1, "failed"),
        (1, "failed"),
        (2, "failed"),
        (4, "failed"),
        (5, "failed"),
        (5, "success"),
    ]
    rows = [
        (
            attempt_id,
            "shop",
            "load",
            parse_utc_datetime(f"2018-01-0{day}"),
            parse_utc_datetime("2018-02-01"),
            state,
            None,
        )
        for attempt_id, (day, state) in enumerate(attempts)
    ]
    streaks = operations.failure_streaks(
        create_local_dataframe(spark, rows + rows[:1], TASK_RUN_SCHEMA)
    )
    jan_1, jan_2, _, jan_4, jan_5 = (date(2018, 1, day) for day in range(1, 6))
    assert_rows(
        streaks.drop("dag_id", "task_id"),
        [(jan_1, jan_2, 2, 3, jan_5), (jan_4, jan_4, 1, 1, jan_5)],
    )
