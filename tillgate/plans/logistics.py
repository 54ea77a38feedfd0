"""Plans for delivery performance, shipping delays, order backlog and status history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillgate.analytics import logistics
from tillgate.jobs.derived_tables import write_status_history
from tillgate.plans.sql_parts import PURCHASE_TIME, SHOP_CTES, time_of
from tillgate.sources.dumps import DumpReader
from tillgate.sources.store import Store


def delivery_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivery durations and the late delivery rate by state and purchase month."""
    dumps = DumpReader(spark, data_dir)
    return logistics.delivery_performance(
        dumps.raw("customers"), dumps.distinct("orders")
    )


DELIVERY_PERFORMANCE_SQL = f"""
WITH {SHOP_CTES},
homes AS (SELECT customer_id, min(customer_state) AS customer_state FROM shop_customers GROUP BY 1),
times AS (
    SELECT customer_state, {PURCHASE_TIME} AS purchased, {time_of("order_delivered_customer_date")} AS delivered,
           {time_of("order_estimated_delivery_date")} AS promised,
           date_diff('second', purchased, delivered) / 86400 AS took
    FROM shop_orders LEFT JOIN homes USING (customer_id) WHERE order_status = 'delivered'
)
SELECT customer_state, strftime(purchased, '%Y-%m') AS month, count(*) AS deliveries, avg(took) AS mean_days,
       list_sort(list(took))[(count(*) + 1) // 2] AS median_days,
       list_sort(list(took))[(9 * count(*) + 9) // 10] AS p90_days,
       avg((delivered::DATE > promised::DATE)::INT) AS late_share
FROM times WHERE delivered >= purchased AND promised IS NOT NULL GROUP BY 1, 2
"""


def seller_shipping_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how often each seller missed the shipping deadline and the mean delay."""
    dumps = DumpReader(spark, data_dir)
    return logistics.seller_shipping_delays(
        dumps.raw("orders"), dumps.distinct("items")
    )


SELLER_SHIPPING_DELAYS_SQL = f"""
WITH {SHOP_CTES},
handovers AS (
    SELECT order_id, min({time_of("order_delivered_carrier_date")}) AS handover FROM shop_orders GROUP BY 1
),
delays AS (
    SELECT seller_id, date_diff('second', {time_of("shipping_limit_date")}, handover) / 3600 AS late
    FROM shop_items LEFT JOIN handovers USING (order_id) WHERE seller_id IS NOT NULL
)
SELECT seller_id, count(*) AS line_count, count(late) AS judged_lines, count(*) FILTER (late > 0) AS late_lines,
       late_lines / nullif(judged_lines, 0) AS late_share, avg(late) FILTER (late > 0) AS mean_hours_late
FROM delays GROUP BY 1
"""


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily count of orders purchased but not yet delivered."""
    return logistics.open_order_backlog(DumpReader(spark, data_dir).raw("orders"))


OPEN_ORDER_BACKLOG_SQL = f"""
WITH spans AS (
    SELECT min({PURCHASE_TIME})::DATE AS opens, min({time_of("order_delivered_customer_date")})::DATE AS closes
    FROM raw_orders WHERE order_id IS NOT NULL GROUP BY order_id
    HAVING opens IS NOT NULL AND (closes IS NULL OR closes >= opens)
       AND count(*) FILTER (order_status IN ('canceled', 'unavailable')) = 0
),
calendar AS (SELECT unnest(generate_series(min(opens), max(opens), INTERVAL 1 DAY))::DATE AS day FROM spans)
SELECT day, (SELECT count(*) FROM spans WHERE opens = day) AS opened,
       (SELECT count(*) FROM spans WHERE closes = day) AS closed,
       (SELECT count(*) FROM spans WHERE opens <= day AND coalesce(closes, DATE 'infinity') > day) AS backlog
FROM calendar
"""


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the order status history (SCD Type 2), with one validity interval per status change."""
    return write_status_history(
        Store.scratch(spark), DumpReader(spark, data_dir).raw("order_updates")
    )


ORDER_STATUS_HISTORY_SQL = """
WITH states AS (
    SELECT order_id, exported_at, order_status FROM order_updates WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id, exported_at ORDER BY update_id DESC) = 1
),
changes AS (
    SELECT * FROM states WINDOW w AS (PARTITION BY order_id ORDER BY exported_at)
    QUALIFY row_number() OVER w = 1 OR order_status IS DISTINCT FROM lag(order_status) OVER w
)
SELECT order_id, (row_number() OVER v)::INT AS version_no, order_status, exported_at AS valid_from,
       lead(exported_at) OVER v AS valid_to, valid_to IS NULL AS is_current
FROM changes WINDOW v AS (PARTITION BY order_id ORDER BY exported_at)
"""
