"""Finance reports: payment reconciliation, revenue bridge and installment schedule."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillgate.analytics.sales import (
    DELIVERED_STATUS,
    FIRST_YEAR,
    is_purchased_since,
    sum_payments_by_order,
)
from tillgate.datasets import PURCHASED_AT
from tillgate.functions.numbers import zero_if_null, round_money
from tillgate.functions.times import (
    to_month_index,
    format_month_index,
    get_shop_timestamp,
)
from tillgate.operators.joins import skew_join

MAX_INSTALLMENTS = 120


def payment_reconciliation(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Reconcile each order's prices and freight against its payments, with a one-cent tolerance."""
    billed_totals = items.groupBy("order_id").agg(
        F.count("*").alias("lines"),
        F.sum(zero_if_null("price") + zero_if_null("freight_value")).alias("billed"),
    )
    paid_totals = sum_payments_by_order(payments).withColumn(
        "paid", zero_if_null("paid")
    )
    difference = F.col("paid") - F.col("billed")
    result = (
        F.when(F.col("billed").isNull(), "no_items")
        .when(F.col("paid").isNull(), "no_payment")
        .when(F.abs(difference) * 100 <= 1, "matched")
        .when(difference > 0, "overpaid")
        .otherwise("underpaid")
    )
    return (
        billed_totals.join(paid_totals, "order_id", "full")
        .filter(F.col("order_id").isNotNull())
        .select(
            "order_id",
            zero_if_null("lines").alias("line_count"),
            zero_if_null("payments").alias("payment_count"),
            round_money(F.col("billed")).alias("billed"),
            round_money(F.col("paid")).alias("paid"),
            round_money(difference).alias("difference"),
            result.alias("result"),
        )
    )


def revenue_bridge(
    customers: DataFrame,
    orders: DataFrame,
    payments: DataFrame,
    from_year: int = FIRST_YEAR,
) -> DataFrame:
    """Group payments by how many times the state report and the monthly report count them.

    Each revenue column sums to the total of its report, which explains discrepancies between those totals.
    """
    account_counts = customers.groupBy("customer_id").agg(
        F.count("*").alias("accounts")
    )
    flagged_orders = orders.select(
        "order_id",
        "customer_id",
        (F.col("order_status") == DELIVERED_STATUS).alias("in_states"),
        is_purchased_since(orders, from_year).alias("in_months"),
    )
    order_weights = (
        skew_join(flagged_orders, account_counts, "customer_id", "left")
        .groupBy("order_id")
        .agg(
            F.sum(F.when(F.col("in_states"), F.col("accounts"))).alias("state_uses"),
            F.count_if("in_months").alias("month_uses"),
        )
    )
    total_paid = zero_if_null(F.sum("paid"))
    return (
        sum_payments_by_order(payments)
        .join(order_weights, "order_id", "left")
        .fillna(0, ["state_uses", "month_uses"])
        .groupBy("state_uses", "month_uses")
        .agg(
            F.sum("payments").alias("payments"),
            round_money(total_paid).alias("kpi_revenue"),
            round_money(total_paid * F.col("state_uses")).alias("state_revenue"),
            round_money(total_paid * F.col("month_uses")).alias("monthly_revenue"),
        )
    )


def installment_schedule(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute the installment count and amount due by month and payment type.

    Each payment is split into equal monthly installments, truncated to whole cents, starting in the order's
    purchase month. The first includes the remainder. A null or out-of-range installment count is treated as 1.
    """
    purchase_months = (
        orders.groupBy("order_id")
        .agg(
            to_month_index(F.min(get_shop_timestamp(orders, PURCHASED_AT))).alias(
                "first_month"
            )
        )
        .dropna()
    )
    installments = F.col("payment_installments")
    valid_payments = payments.filter(F.col("payment_value").isNotNull()).select(
        "order_id",
        "payment_type",
        F.when(installments.between(1, MAX_INSTALLMENTS), installments)
        .otherwise(1)
        .cast("int")
        .alias("parts"),
        (F.col("payment_value") * 100).cast("bigint").alias("cents"),
    )
    # Pre-aggregate payments by installment plan, so only the plans are exploded into monthly rows.
    installment_plans = (
        skew_join(valid_payments, purchase_months, "order_id")
        .groupBy("first_month", "payment_type", "parts")
        .agg(
            F.count("*").alias("payments"),
            F.sum(F.expr("cents DIV parts").cast("decimal(18,0)")).alias("monthly"),
            F.sum(F.col("cents") % F.col("parts")).alias("remainder"),
        )
    )
    cents_due = F.col("monthly") + F.when(
        F.col("offset") == 0, F.col("remainder")
    ).otherwise(0)
    return (
        installment_plans.withColumn(
            "offset", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
        )
        .groupBy(
            format_month_index(F.col("first_month") + F.col("offset")).alias(
                "due_month"
            ),
            "payment_type",
        )
        .agg(
            F.sum("payments").alias("installments"),
            round_money(F.sum(cents_due) / 100).alias("amount_due"),
        )
    )
