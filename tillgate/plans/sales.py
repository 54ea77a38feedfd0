"""Plans for revenue, order, payment and seller metrics. Exact duplicates count once in each table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillgate.analytics import sales
from tillgate.datasets import PURCHASED_AT
from tillgate.functions import times
from tillgate.operators.ranking import with_share
from tillgate.plans.sql_parts import PURCHASE_MONTH, PURCHASE_TIME, SHOP_CTES, as_double
from tillgate.sources.dumps import DumpReader

_PAYMENT_TOTAL = as_double("sum(payment_value)")
_FACT_JOIN = "shop_customers JOIN shop_orders USING (customer_id) JOIN shop_payments USING (order_id)"


def _read_fact_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        DumpReader(spark, data_dir).distinct(name)
        for name in ("customers", "orders", "payments")
    ]


def filter_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivered orders."""
    return sales.filter_by_status(DumpReader(spark, data_dir).distinct("orders"))


FILTER_STATUS_SQL = (
    f"WITH {SHOP_CTES} SELECT * FROM shop_orders WHERE order_status = 'delivered'"
)


def filter_from_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with a parseable purchase timestamp in 2017 or later."""
    orders = DumpReader(spark, data_dir).distinct("orders")
    return orders.filter(sales.is_purchased_since(orders))


FILTER_FROM_YEAR_SQL = (
    f"WITH {SHOP_CTES} SELECT * FROM shop_orders WHERE year({PURCHASE_TIME}) >= 2017"
)


def month_year_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's purchase month and year as strings."""
    orders = DumpReader(spark, data_dir).distinct("orders")
    purchased_at = times.get_shop_timestamp(orders, PURCHASED_AT)
    return orders.select(
        "order_id",
        times.month_label(purchased_at).alias("purchase_month"),
        times.format_year(purchased_at).alias("purchase_year"),
    )


MONTH_YEAR_LABELS_SQL = f"""
WITH {SHOP_CTES}
SELECT order_id, {PURCHASE_MONTH} AS purchase_month, strftime({PURCHASE_TIME}, '%Y') AS purchase_year
FROM shop_orders
"""


def round_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's total paid and its mean payment rounded to cents."""
    return sales.average_payments_by_order(
        DumpReader(spark, data_dir).distinct("payments")
    )


ROUND_MONEY_SQL = f"""
WITH {SHOP_CTES},
totals AS (
    SELECT order_id, count(payment_value) AS n, (sum(payment_value) * 100)::HUGEINT AS cents
    FROM shop_payments WHERE order_id IS NOT NULL GROUP BY 1
)
SELECT order_id, cents / 100 AS paid, sign(cents) * ((2 * abs(cents) + n) // (2 * n)) / 100 AS mean_payment
FROM totals
"""


def join_orders_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each payment to its order."""
    dumps = DumpReader(spark, data_dir)
    return sales.join_order_payments(
        dumps.distinct("orders"), dumps.distinct("payments")
    )


JOIN_ORDERS_PAYMENTS_SQL = (
    f"WITH {SHOP_CTES} SELECT * FROM shop_orders JOIN shop_payments USING (order_id)"
)


def join_customers_orders_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the payment-level fact table: each payment with its order, state and purchase month."""
    return sales.payment_facts(*_read_fact_tables(spark, data_dir))


JOIN_CUSTOMERS_ORDERS_PAYMENTS_SQL = f"""
WITH {SHOP_CTES}
SELECT order_id, customer_id, customer_state, order_status, {PURCHASE_MONTH} AS purchase_month,
       strftime({PURCHASE_TIME}, '%Y') AS purchase_year, payment_sequential, payment_type, payment_value
FROM {_FACT_JOIN}
"""


def revenue_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivered order count and revenue by state, highest revenue first."""
    return sales.revenue_by_state(*_read_fact_tables(spark, data_dir))


REVENUE_BY_STATE_SQL = f"""
WITH {SHOP_CTES}
SELECT customer_state, count(DISTINCT order_id) AS total_orders, {_PAYMENT_TOTAL} AS total_revenue
FROM {_FACT_JOIN} WHERE order_status = 'delivered'
GROUP BY 1 ORDER BY total_revenue DESC NULLS LAST, customer_state NULLS FIRST
"""


def top_states_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten states by revenue from delivered orders."""
    return sales.top_states(*_read_fact_tables(spark, data_dir))


TOP_STATES_BY_REVENUE_SQL = f"{REVENUE_BY_STATE_SQL} LIMIT 10"


def order_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of orders in each status."""
    return sales.order_status_counts(DumpReader(spark, data_dir).distinct("orders"))


ORDER_STATUS_COUNTS_SQL = f"""
WITH {SHOP_CTES}
SELECT order_status, count(*) AS order_count, count(*) / sum(count(*)) OVER () AS share
FROM shop_orders GROUP BY 1
"""


def payment_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment count, total value and revenue share for each payment type."""
    return sales.payment_type_summary(DumpReader(spark, data_dir).distinct("payments"))


PAYMENT_TYPE_SUMMARY_SQL = f"""
WITH {SHOP_CTES}
SELECT payment_type, count(*) AS payment_count, {_PAYMENT_TOTAL} AS total_value,
       sum(payment_value) / nullif(sum(sum(payment_value)) OVER (), 0) AS share
FROM shop_payments GROUP BY 1
"""


def monthly_orders_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order volume and revenue for each purchase month since 2017."""
    dumps = DumpReader(spark, data_dir)
    return sales.monthly_orders_revenue(
        dumps.distinct("orders"), dumps.distinct("payments")
    )


MONTHLY_ORDERS_REVENUE_SQL = f"""
WITH {SHOP_CTES}
SELECT {PURCHASE_MONTH} AS month, count(*) AS orders, count(DISTINCT order_id) AS distinct_orders,
       {_PAYMENT_TOTAL} AS revenue
FROM shop_orders JOIN shop_payments USING (order_id) WHERE year({PURCHASE_TIME}) >= 2017 GROUP BY 1
"""


def seller_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seller's units sold and revenue."""
    return sales.seller_revenue(DumpReader(spark, data_dir).distinct("items"))


SELLER_REVENUE_SQL = f"""
WITH {SHOP_CTES}
SELECT seller_id, count(*) AS items_sold, {as_double("sum(price)")} AS revenue FROM shop_items GROUP BY 1
"""


def sort_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sellers sorted by revenue in descending order."""
    return seller_revenue(spark, data_dir).orderBy(F.desc("revenue"), "seller_id")


SORT_RESULTS_SQL = (
    f"{SELLER_REVENUE_SQL} ORDER BY revenue DESC NULLS LAST, seller_id NULLS FIRST"
)


def share_of_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seller's share of all units sold."""
    return with_share(seller_revenue(spark, data_dir), "items_sold")


SHARE_OF_TOTAL_SQL = f"SELECT *, items_sold / sum(items_sold) OVER () AS share FROM ({SELLER_REVENUE_SQL})"


def top_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten sellers by revenue."""
    return sales.top_sellers(DumpReader(spark, data_dir).distinct("items"))


TOP_SELLERS_SQL = f"""
SELECT row_number() OVER (ORDER BY revenue DESC NULLS LAST, seller_id NULLS FIRST)::INT AS position, *
FROM ({SELLER_REVENUE_SQL}) QUALIFY position <= 10
"""


def kpi_total_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the deduplicated order rows."""
    return sales.total_orders(DumpReader(spark, data_dir).distinct("orders"))


KPI_TOTAL_ORDERS_SQL = (
    f"WITH {SHOP_CTES} SELECT count(*) AS total_orders FROM shop_orders"
)


def kpi_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct customer accounts."""
    return sales.unique_customers(DumpReader(spark, data_dir).raw("customers"))


KPI_UNIQUE_CUSTOMERS_SQL = (
    "SELECT count(DISTINCT customer_id) AS unique_customers FROM raw_customers"
)


def kpi_total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sum of all payments."""
    return sales.total_revenue(DumpReader(spark, data_dir).distinct("payments"))


KPI_TOTAL_REVENUE_SQL = (
    f"WITH {SHOP_CTES} SELECT {_PAYMENT_TOTAL} AS total_revenue FROM shop_payments"
)


def kpi_unique_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct sellers."""
    return sales.unique_sellers(DumpReader(spark, data_dir).raw("items"))


KPI_UNIQUE_SELLERS_SQL = (
    "SELECT count(DISTINCT seller_id) AS unique_sellers FROM raw_order_items"
)


def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order, customer, revenue and seller KPIs in one row."""
    dumps = DumpReader(spark, data_dir)
    # Duplicates do not affect a distinct count, so only the ID column of customers and items is read.
    return sales.overview_kpis(
        dumps.raw("customers"),
        dumps.distinct("orders"),
        dumps.raw("items"),
        dumps.distinct("payments"),
    )


OVERVIEW_KPIS_SQL = f"""
SELECT ({KPI_TOTAL_ORDERS_SQL}) AS total_orders, ({KPI_UNIQUE_CUSTOMERS_SQL}) AS unique_customers,
       ({KPI_TOTAL_REVENUE_SQL}) AS total_revenue, ({KPI_UNIQUE_SELLERS_SQL}) AS unique_sellers
"""


def state_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's monthly delivered revenue with growth, running total and share of the monthly total."""
    return sales.state_monthly_growth(*_read_fact_tables(spark, data_dir))


STATE_MONTHLY_GROWTH_SQL = f"""
WITH {SHOP_CTES},
months AS (
    SELECT customer_state, date_trunc('month', {PURCHASE_TIME}) AS start, coalesce(sum(payment_value), 0) AS paid
    FROM {_FACT_JOIN} WHERE order_status = 'delivered' AND year({PURCHASE_TIME}) >= 2017 GROUP BY 1, 2
)
SELECT m.customer_state, strftime(m.start, '%Y-%m') AS month, {as_double("m.paid")} AS revenue,
       (m.paid - earlier.paid) / nullif(earlier.paid, 0) AS growth,
       {as_double("sum(m.paid) OVER (PARTITION BY m.customer_state ORDER BY m.start)")} AS running_revenue,
       m.paid / nullif(sum(m.paid) OVER (PARTITION BY m.start), 0) AS month_share
FROM months m LEFT JOIN months earlier
  ON earlier.customer_state IS NOT DISTINCT FROM m.customer_state AND earlier.start = m.start - INTERVAL 1 MONTH
"""


def top_sellers_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten sellers in each customer state by revenue from delivered orders."""
    dumps = DumpReader(spark, data_dir)
    return sales.top_sellers_per_state(
        dumps.distinct("customers"), dumps.distinct("orders"), dumps.distinct("items")
    )


TOP_SELLERS_PER_STATE_SQL = f"""
WITH {SHOP_CTES}
SELECT customer_state,
       row_number() OVER (PARTITION BY customer_state ORDER BY sum(price) DESC, seller_id)::INT AS position,
       seller_id, count(*) AS items_sold, {as_double("sum(price)")} AS revenue,
       sum(price) / nullif(sum(sum(price)) OVER (PARTITION BY customer_state), 0) AS state_share
FROM shop_customers JOIN shop_orders USING (customer_id) JOIN shop_items USING (order_id)
WHERE order_status = 'delivered' AND seller_id IS NOT NULL AND price IS NOT NULL
GROUP BY customer_state, seller_id QUALIFY position <= 10
"""
