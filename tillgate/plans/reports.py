"""Plans for building exports and data marts from a freshly loaded store, and for reporting task failures."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillgate.analytics.operations import failure_streaks
from tillgate.datasets import (
    CUSTOMERS,
    DELIVERED_AT,
    ORDER_TIMESTAMP_COLUMNS,
    SHOP_DATASETS,
)
from tillgate.functions.numbers import round_money
from tillgate.jobs import reports
from tillgate.jobs.error_log import ERROR_LOG, log_failed_attempts
from tillgate.jobs.order_facts import ORDER_FACTS, publish_order_facts
from tillgate.jobs.weather import append_responses
from tillgate.operators.frames import union_by_name
from tillgate.plans import sales, weather
from tillgate.plans.sql_parts import (
    CONTACT_REPORT_ROW,
    ORDER_COLUMNS,
    PURCHASE_TIME,
    SHOP_CTES,
    as_double,
    time_of,
)
from tillgate.session import run_concurrently
from tillgate.sources.csv_files import read_report
from tillgate.sources.dumps import DumpReader
from tillgate.sources.store import Store

# Expressions that map each mart to a common (label, n, amount) schema. Each tuple yields one row per mart row.
_MART_COLUMNS = {
    "states": [("customer_state", "total_orders", "total_revenue")],
    "statuses": [("order_status", "order_count", "NULL")],
    "payment_types": [("payment_type", "payment_count", "total_value")],
    "months": [("month", "orders", "revenue")],
    "top_sellers": [("seller_id", "items_sold", "revenue")],
    "recent_readings": [("response_id", "NULL", "temperature_2m")],
    "kpis": [
        ("'orders'", "total_orders", "NULL"),
        ("'customers'", "unique_customers", "NULL"),
        ("'sellers'", "unique_sellers", "NULL"),
        ("'revenue'", "NULL", "total_revenue"),
    ],
}


def job_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load contacts and customers, then write and return the data quality report comparing them."""
    dumps = DumpReader(spark, data_dir)
    store = Store.scratch(spark)
    store.replace(
        {"contacts": dumps.raw("contacts"), "customers": dumps.distinct("customers")}
    )
    return reports.write_quality_report(store)


JOB_QUALITY_REPORT_SQL = f"""
WITH {SHOP_CTES} {CONTACT_REPORT_ROW}
UNION ALL
SELECT 'customers', count(*), 0, NULL, count(*) - count(customer_state) FROM shop_customers
"""


def job_summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the shop tables, export the top ten states by revenue as CSV and read the export back."""
    dumps = DumpReader(spark, data_dir)
    store = Store.scratch(spark)
    store.replace(
        {name: dumps.distinct(name) for name in ("customers", "orders", "payments")}
    )
    path = f"{store.root}/reports/summary_report.csv"
    reports.write_summary_report(store, path)
    return read_report(
        spark, path, "customer_state string, total_orders bigint, total_revenue double"
    )


JOB_SUMMARY_REPORT_SQL = sales.TOP_STATES_BY_REVENUE_SQL


def job_refresh_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the shop tables and the weather log, rebuild the marts and return their union."""
    dumps = DumpReader(spark, data_dir)
    store = Store.scratch(spark)
    load_tasks = {
        "shop": partial(
            store.replace, {name: dumps.distinct(name) for name in SHOP_DATASETS}
        ),
        "weather": partial(append_responses, store, dumps.spread("weather_responses")),
    }
    run_concurrently(spark, load_tasks)
    reports.refresh_marts(store)

    snapshot = store.snapshot()
    return union_by_name(
        snapshot.read(reports.MART_PREFIX + mart).select(
            F.lit(mart).alias("mart"),
            F.expr(label_expr).cast("string").alias("label"),
            F.expr(count_expr).cast("bigint").alias("n"),
            F.expr(amount_expr).cast("double").alias("amount"),
        )
        for mart, projections in _MART_COLUMNS.items()
        for label_expr, count_expr, amount_expr in projections
    )


JOB_REFRESH_MARTS_SQL = f"""
SELECT 'states' AS mart, customer_state AS label, total_orders AS n, total_revenue AS amount
FROM ({sales.REVENUE_BY_STATE_SQL})
UNION ALL SELECT 'statuses', order_status, order_count, NULL FROM ({sales.ORDER_STATUS_COUNTS_SQL})
UNION ALL SELECT 'payment_types', payment_type, payment_count, total_value FROM ({sales.PAYMENT_TYPE_SUMMARY_SQL})
UNION ALL SELECT 'months', month, orders, revenue FROM ({sales.MONTHLY_ORDERS_REVENUE_SQL})
UNION ALL SELECT 'top_sellers', seller_id, items_sold, revenue FROM ({sales.TOP_SELLERS_SQL})
UNION ALL SELECT 'recent_readings', response_id::VARCHAR, NULL, temperature_2m FROM ({weather.RECENT_READINGS_SQL})
UNION ALL
SELECT 'kpis', unnest(['orders', 'customers', 'sellers', 'revenue']),
       unnest([total_orders, unique_customers, unique_sellers, NULL]), unnest([NULL, NULL, NULL, total_revenue])
FROM ({sales.OVERVIEW_KPIS_SQL})
"""


def job_order_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return one fact row per order with its customer and totals, quarantining conflicts and orphans."""
    store = Store.scratch(spark)
    publish_order_facts(store, **DumpReader(spark, data_dir).shop())
    rounded_amounts = {
        name: round_money(F.col(name)) for name in ("goods", "freight", "paid")
    }
    return store.read(ORDER_FACTS).withColumns(rounded_amounts)


JOB_ORDER_FACTS_SQL = f"""
WITH {SHOP_CTES},
best_orders AS (
    FROM shop_orders WHERE order_id IS NOT NULL QUALIFY 1 = row_number() OVER (
        PARTITION BY order_id ORDER BY list_count([{", ".join(map(time_of, ORDER_TIMESTAMP_COLUMNS))}]) DESC, {ORDER_COLUMNS})
),
best_customers AS (
    FROM shop_customers QUALIFY 1 = row_number() OVER (
        PARTITION BY customer_id
        ORDER BY list_count([{", ".join(CUSTOMERS.columns)}]) DESC, {", ".join(CUSTOMERS.columns)})
),
lines AS (
    SELECT order_id, count(*) AS n, {as_double("sum(price)")} AS goods, {as_double("sum(freight_value)")} AS freight
    FROM shop_items GROUP BY 1
),
receipts AS (SELECT order_id, count(*) AS n, {as_double("sum(payment_value)")} AS paid FROM shop_payments GROUP BY 1)
SELECT order_id, customer_id, customer_unique_id, customer_state, order_status, {PURCHASE_TIME} AS purchased_at,
       {time_of(DELIVERED_AT)} AS delivered_at, coalesce(lines.n, 0) AS line_count,
       coalesce(receipts.n, 0) AS payment_count, goods, freight, paid
FROM best_orders LEFT JOIN best_customers USING (customer_id) LEFT JOIN lines USING (order_id)
LEFT JOIN receipts USING (order_id)
"""


def job_error_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log every failed attempt in the scheduler's task runs and return the error log."""
    store = Store.scratch(spark)
    log_failed_attempts(store, DumpReader(spark, data_dir).raw("task_runs"))
    return store.read(ERROR_LOG)


def task_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive days on which a scheduled task's last attempt failed."""
    return failure_streaks(DumpReader(spark, data_dir).raw("task_runs"))


TASK_FAILURE_STREAKS_SQL = """
WITH daily AS (
    SELECT dag_id, task_id, timezone('UTC', execution_date)::DATE AS day,
           last(task_state ORDER BY ended_at, attempt_id) AS state,
           count(DISTINCT attempt_id) FILTER (task_state = 'failed') AS failures
    FROM task_runs GROUP BY 1, 2, 3
),
streaks AS (
    SELECT dag_id, task_id, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS days,
           sum(failures)::BIGINT AS failed_attempts
    FROM (
        SELECT *, day - row_number() OVER (PARTITION BY dag_id, task_id ORDER BY day)::INT AS island
        FROM daily WHERE state = 'failed'
    )
    GROUP BY dag_id, task_id, island
)
SELECT *, (
    SELECT min(day) FROM daily d
    WHERE d.dag_id = s.dag_id AND d.task_id = s.task_id AND state = 'success' AND day > last_day
) AS recovered_on
FROM streaks s
"""
