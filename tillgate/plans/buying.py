"""Product revenue, market basket analysis and cohort retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillgate.analytics import customers, products
from tillgate.plans.sql_parts import PURCHASE_TIME, SHOP_CTES, as_double
from tillgate.sources.dumps import DumpReader


def product_revenue_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by revenue, with cumulative revenue share."""
    return products.revenue_pareto(DumpReader(spark, data_dir).distinct("items"))


PRODUCT_REVENUE_PARETO_SQL = f"""
WITH {SHOP_CTES}
SELECT product_id, count(*) AS items_sold, {as_double("sum(price)")} AS revenue, row_number() OVER w AS position,
       sum(sum(price)) OVER w / sum(sum(price)) OVER () AS cumulative_share
FROM shop_items WHERE product_id IS NOT NULL AND price > 0
GROUP BY product_id WINDOW w AS (ORDER BY sum(price) DESC, product_id)
"""


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that appear together in at least three orders, with their lift."""
    return products.bought_together(DumpReader(spark, data_dir).raw("items"))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH baskets AS (
    SELECT order_id, product_id, count(*) OVER (PARTITION BY product_id) AS n
    FROM raw_order_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL GROUP BY 1, 2
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_both,
       a.n AS orders_a, b.n AS orders_b,
       count(*) * (SELECT count(DISTINCT order_id) FROM baskets) / (a.n * b.n) AS lift
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2, 4, 5 HAVING count(*) >= 3
"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for buyer cohorts defined by first order month."""
    reader = DumpReader(spark, data_dir)
    return customers.cohort_retention(reader.raw("customers"), reader.raw("orders"))


COHORT_RETENTION_SQL = f"""
WITH active AS (
    SELECT DISTINCT customer_unique_id AS person, date_trunc('month', {PURCHASE_TIME}) AS start
    FROM raw_orders JOIN raw_customers USING (customer_id) WHERE person IS NOT NULL AND start IS NOT NULL
),
people AS (
    SELECT person, min(start) AS cohort, count(*) OVER (PARTITION BY min(start)) AS cohort_size
    FROM active GROUP BY 1
)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, date_diff('month', cohort, start)::INT AS months_since,
       count(*) AS active_people, cohort_size, count(*) / cohort_size AS retention
FROM active JOIN people USING (person) GROUP BY 1, 2, 4
"""
