"""Payment reconciliation, revenue reconciliation and installment schedules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillgate.analytics import finance
from tillgate.plans.sql_parts import PURCHASE_TIME, SHOP_CTES, as_double
from tillgate.sources.dumps import DumpReader


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the billed and paid amounts for each order."""
    reader = DumpReader(spark, data_dir)
    return finance.payment_reconciliation(
        reader.distinct("items"), reader.distinct("payments")
    )


PAYMENT_RECONCILIATION_SQL = f"""
WITH {SHOP_CTES},
b AS (
    SELECT order_id, count(*) AS n, sum(coalesce(price, 0)) + sum(coalesce(freight_value, 0)) AS total
    FROM shop_items GROUP BY 1
),
p AS (SELECT order_id, count(*) AS n, sum(coalesce(payment_value, 0)) AS total FROM shop_payments GROUP BY 1)
SELECT order_id, coalesce(b.n, 0) AS line_count, coalesce(p.n, 0) AS payment_count,
       {as_double("b.total")} AS billed, {as_double("p.total")} AS paid,
       {as_double("p.total - b.total")} AS difference,
       CASE WHEN b.n IS NULL THEN 'no_items' WHEN p.n IS NULL THEN 'no_payment'
            WHEN abs(p.total - b.total) <= 0.01 THEN 'matched'
            WHEN p.total > b.total THEN 'overpaid' ELSE 'underpaid' END AS result
FROM b FULL JOIN p USING (order_id) WHERE order_id IS NOT NULL
"""


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the differences between the KPI, state and monthly revenue totals."""
    reader = DumpReader(spark, data_dir)
    return finance.revenue_bridge(
        reader.distinct("customers"),
        reader.distinct("orders"),
        reader.distinct("payments"),
    )


REVENUE_BRIDGE_SQL = f"""
WITH {SHOP_CTES},
uses AS (
    SELECT coalesce(payment_value, 0) AS paid,
           (SELECT count(*) FROM shop_orders o JOIN shop_customers USING (customer_id)
            WHERE o.order_id = p.order_id AND order_status = 'delivered') AS state_uses,
           (SELECT count(*) FROM shop_orders o
            WHERE o.order_id = p.order_id AND year({PURCHASE_TIME}) >= 2017) AS month_uses
    FROM shop_payments p
)
SELECT state_uses, month_uses, count(*) AS payments, {as_double("sum(paid)")} AS kpi_revenue,
       {as_double("sum(paid) * state_uses")} AS state_revenue,
       {as_double("sum(paid) * month_uses")} AS monthly_revenue
FROM uses GROUP BY 1, 2
"""


def installment_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the installment amount due by month and payment type."""
    reader = DumpReader(spark, data_dir)
    return finance.installment_schedule(
        reader.raw("orders"), reader.distinct("payments")
    )


INSTALLMENT_SCHEDULE_SQL = f"""
WITH {SHOP_CTES},
purchases AS (SELECT order_id, min({PURCHASE_TIME}) AS purchased FROM shop_orders GROUP BY 1),
plans AS (
    SELECT payment_type, purchased, (payment_value::DECIMAL(30, 2) * 100)::BIGINT AS cents,
           CASE WHEN payment_installments BETWEEN 1 AND 120 THEN payment_installments ELSE 1 END AS n
    FROM shop_payments JOIN purchases USING (order_id)
    WHERE payment_value IS NOT NULL AND purchased IS NOT NULL
)
SELECT strftime(purchased + to_months(k::INT), '%Y-%m') AS due_month, payment_type, count(*) AS installments,
       sum(cents // n + CASE WHEN k = 0 THEN cents % n ELSE 0 END) / 100 AS amount_due
FROM (SELECT *, unnest(range(n)) AS k FROM plans) GROUP BY 1, 2
"""
