"""Dashboard metrics: revenue by state, month, payment type and seller, plus overview KPIs.

Loaded tables may contain duplicate ids, which cause join fan-out. These reports return exactly the totals of
that join without materializing it: one side is pre-aggregated to a sum or count per id, and the count is used
as a weight. The cost stays linear even if one hot key accounts for a third of every table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillgate.datasets import PURCHASED_AT
from tillgate.functions.numbers import zero_if_null, safe_divide, round_money
from tillgate.functions.times import (
    month_label,
    to_month_index,
    format_month_index,
    get_shop_timestamp,
    format_year,
)
from tillgate.operators.frames import combine_metrics
from tillgate.operators.joins import skew_join
from tillgate.operators.ranking import top_n, top_n_per_group, with_share

# Defaults: the order status counted in state revenue, the first year of trend reports, and the top-N size.
DELIVERED_STATUS = "delivered"
FIRST_YEAR = 2017
DEFAULT_TOP_N = 10


def filter_by_status(orders: DataFrame, status: str = DELIVERED_STATUS) -> DataFrame:
    """Return the orders whose status exactly matches ``status``."""
    return orders.filter(F.col("order_status") == status)


def is_purchased_since(orders: DataFrame, year: int = FIRST_YEAR) -> Column:
    """Return a range predicate for purchases in ``year`` or later, which can be pushed down to a loaded table scan."""
    return get_shop_timestamp(orders, PURCHASED_AT) >= F.lit(f"{year:04d}-01-01").cast(
        "timestamp_ntz"
    )


def purchase_month(orders: DataFrame) -> Column:
    """Return the purchase month index (see :func:`to_month_index`), aliased as ``month``."""
    return to_month_index(get_shop_timestamp(orders, PURCHASED_AT)).alias("month")


def sum_payments_by_order(payments: DataFrame) -> DataFrame:
    """Return the payment count (``payments``) and total (``paid``) for each ``order_id``."""
    return payments.groupBy("order_id").agg(
        F.count("*").alias("payments"), F.sum("payment_value").alias("paid")
    )


def average_payments_by_order(payments: DataFrame) -> DataFrame:
    """Return the total and mean of each order's non-null payment values, rounded to whole cents."""
    total_paid = F.sum("payment_value")
    mean_payment = F.try_divide(total_paid, F.count("payment_value"))
    per_order = payments.dropna(subset="order_id").groupBy("order_id")
    return per_order.agg(
        round_money(total_paid).alias("paid"),
        round_money(mean_payment).alias("mean_payment"),
    )


def count_accounts_by_state(customers: DataFrame) -> DataFrame:
    """Return the row count (``accounts``) for each ``customer_id`` and ``customer_state``."""
    return customers.groupBy("customer_id", "customer_state").agg(
        F.count("*").alias("accounts")
    )


def join_order_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Inner join orders to payments, returning one row per matching pair. Unpaid orders are dropped."""
    return skew_join(orders, payments, "order_id")


def payment_facts(
    customers: DataFrame, orders: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return one row per matching customer, order and payment row, with the purchase month and year as strings."""
    purchased_at = get_shop_timestamp(orders, PURCHASED_AT)
    with_period = orders.select(
        "order_id",
        "customer_id",
        "order_status",
        month_label(purchased_at).alias("purchase_month"),
        format_year(purchased_at).alias("purchase_year"),
    )
    with_state = skew_join(
        with_period, customers.select("customer_id", "customer_state"), "customer_id"
    )
    payment_columns = ["payment_sequential", "payment_type", "payment_value"]
    return join_order_payments(
        with_state, payments.select("order_id", *payment_columns)
    ).select(
        "order_id",
        "customer_id",
        "customer_state",
        "order_status",
        "purchase_month",
        "purchase_year",
        *payment_columns,
    )


def revenue_by_state(
    customers: DataFrame,
    orders: DataFrame,
    payments: DataFrame,
    status: str = DELIVERED_STATUS,
) -> DataFrame:
    """Return each state's distinct paid order count and revenue for ``status``, highest revenue first."""
    filtered_orders = filter_by_status(orders, status).select("order_id", "customer_id")
    return (
        _with_payments_and_state(filtered_orders, customers, payments)
        .groupBy("customer_state")
        .agg(
            F.count_distinct("order_id").alias("total_orders"),
            round_money(F.sum(F.col("paid") * F.col("accounts"))).alias(
                "total_revenue"
            ),
        )
        .orderBy(F.desc("total_revenue"), "customer_state")
    )


def top_states(
    customers: DataFrame,
    orders: DataFrame,
    payments: DataFrame,
    limit: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Return the top ``limit`` rows of :func:`revenue_by_state`, breaking ties by ascending state code."""
    return revenue_by_state(customers, orders, payments).limit(limit)


def order_status_counts(orders: DataFrame) -> DataFrame:
    """Return the row count and share of all rows for each order status, highest count first."""
    counts = orders.groupBy("order_status").agg(F.count("*").alias("order_count"))
    return with_share(counts, "order_count").orderBy(
        F.desc("order_count"), "order_status"
    )


def payment_type_summary(payments: DataFrame) -> DataFrame:
    """Return the count, total value and revenue share for each payment type, highest value first."""
    totals = payments.groupBy("payment_type").agg(
        F.count("*").alias("payment_count"), F.sum("payment_value").alias("total_value")
    )
    return (
        with_share(totals, "total_value")
        .withColumn("total_value", round_money(F.col("total_value")))
        .orderBy(F.desc("total_value"), "payment_type")
    )


def monthly_orders_revenue(
    orders: DataFrame, payments: DataFrame, from_year: int = FIRST_YEAR
) -> DataFrame:
    """Return order volume and revenue per purchase month across all statuses, oldest first.

    ``orders`` counts an order once for each of its payments; ``distinct_orders`` counts it once.
    """
    order_months = orders.filter(is_purchased_since(orders, from_year)).select(
        "order_id", purchase_month(orders)
    )
    per_order = order_months.groupBy("order_id", "month").agg(
        F.count("*").alias("versions")
    )
    return (
        per_order.join(sum_payments_by_order(payments), "order_id")
        .groupBy("month")
        .agg(
            F.sum(F.col("versions") * F.col("payments")).alias("orders"),
            F.count("*").alias("distinct_orders"),
            round_money(F.sum(F.col("versions") * F.col("paid"))).alias("revenue"),
        )
        .withColumn("month", format_month_index(F.col("month")))
        .orderBy("month")
    )


def seller_revenue(items: DataFrame) -> DataFrame:
    """Return each seller's item count and revenue, excluding freight and regardless of order status."""
    return items.groupBy("seller_id").agg(
        F.count("*").alias("items_sold"), round_money(F.sum("price")).alias("revenue")
    )


def top_sellers(items: DataFrame, limit: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the top ``limit`` sellers by revenue with their ``position``, breaking ties by ascending id."""
    return top_n(seller_revenue(items), [F.desc("revenue"), "seller_id"], limit)


def total_orders(orders: DataFrame) -> DataFrame:
    """Return the number of order rows."""
    return orders.agg(F.count("*").alias("total_orders"))


def unique_customers(customers: DataFrame) -> DataFrame:
    """Return the exact distinct count of accounts. A person with several accounts is counted once per account."""
    return customers.agg(F.count_distinct("customer_id").alias("unique_customers"))


def total_revenue(payments: DataFrame) -> DataFrame:
    """Return the sum of all payments, including those with no matching order, or null if there are no payments."""
    return payments.agg(round_money(F.sum("payment_value")).alias("total_revenue"))


def unique_sellers(items: DataFrame) -> DataFrame:
    """Return the exact distinct count of sellers."""
    return items.agg(F.count_distinct("seller_id").alias("unique_sellers"))


def overview_kpis(
    customers: DataFrame, orders: DataFrame, items: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return the four overview KPIs in a single row."""
    return combine_metrics(
        [
            total_orders(orders),
            unique_customers(customers),
            total_revenue(payments),
            unique_sellers(items),
        ]
    )


def state_monthly_growth(
    customers: DataFrame,
    orders: DataFrame,
    payments: DataFrame,
    from_year: int = FIRST_YEAR,
) -> DataFrame:
    """Return delivered revenue by state and month, with month-over-month growth, running total and monthly share."""
    delivered = filter_by_status(orders).filter(is_purchased_since(orders, from_year))
    monthly_revenue = (
        _with_payments_and_state(
            delivered.select("order_id", "customer_id", purchase_month(orders)),
            customers,
            payments,
        )
        .groupBy("customer_state", "month")
        .agg(zero_if_null(F.sum(F.col("paid") * F.col("accounts"))).alias("revenue"))
    )
    # These windows run over one row per state and month, not over individual orders.
    state_window = Window.partitionBy("customer_state").orderBy("month")
    revenue = F.col("revenue")
    prev_month_revenue = F.sum("revenue").over(state_window.rangeBetween(-1, -1))
    return monthly_revenue.select(
        "customer_state",
        format_month_index(F.col("month")).alias("month"),
        round_money(revenue).alias("revenue"),
        safe_divide(revenue - prev_month_revenue, prev_month_revenue).alias("growth"),
        round_money(F.sum(revenue).over(state_window)).alias("running_revenue"),
        safe_divide(revenue, F.sum(revenue).over(Window.partitionBy("month"))).alias(
            "month_share"
        ),
    )


def top_sellers_per_state(
    customers: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    limit: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Return each state's top ``limit`` sellers by delivered revenue, with their share of the state total."""
    totals = _seller_revenue_by_state(customers, filter_by_status(orders), items)
    # Rank each state's total row ahead of its sellers, so the share window only covers that row and the top N.
    is_total = F.col("seller_id").isNull()
    ranked = top_n_per_group(
        totals,
        ["customer_state"],
        [is_total.desc(), F.desc("revenue"), "seller_id"],
        limit + 1,
    )
    state_revenue = F.max(F.when(is_total, F.col("revenue"))).over(
        Window.partitionBy("customer_state")
    )
    return ranked.select(
        "customer_state",
        (F.col("position") - 1).alias("position"),
        "seller_id",
        "items_sold",
        round_money(F.col("revenue")).alias("revenue"),
        safe_divide(F.col("revenue"), state_revenue).alias("state_share"),
    ).filter(~is_total)


def _with_payments_and_state(
    orders: DataFrame, customers: DataFrame, payments: DataFrame
) -> DataFrame:
    return skew_join(
        skew_join(orders, count_accounts_by_state(customers), "customer_id"),
        sum_payments_by_order(payments),
        "order_id",
    )


def _seller_revenue_by_state(
    customers: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Aggregate sales by state and seller, computing state totals (null ``seller_id``) in the same pass.

    Multi-state accounts are pre-aggregated by seller to avoid fanning out their orders to each state.
    """

    def build_weighted_sums(weight: Column) -> list[Column]:
        return [
            F.sum(F.col(name) * weight).alias(name)
            for name in ("items_sold", "revenue")
        ]

    account_window = Window.partitionBy("customer_id")
    has_one_state = F.col("states") == 1
    accounts = count_accounts_by_state(
        customers.filter(F.col("customer_id").isNotNull())
    ).select(
        "*",
        F.row_number().over(account_window.orderBy("customer_state")).alias("state_no"),
        F.count("*").over(account_window).alias("states"),
    )
    state_lookup = accounts.filter(F.col("state_no") == 1).select(
        "customer_id",
        F.when(has_one_state, F.col("customer_state")).alias("only_state"),
        F.when(~has_one_state, F.col("customer_id")).alias("spread_account"),
        F.when(has_one_state, F.col("accounts")).otherwise(1).alias("weight"),
    )
    order_weights = (
        skew_join(orders.select("order_id", "customer_id"), state_lookup, "customer_id")
        .groupBy("order_id", "only_state", "spread_account")
        .agg(F.sum("weight").alias("weight"))
    )
    order_seller_totals = (
        items.dropna(subset=["order_id", "seller_id", "price"])
        .groupBy("order_id", "seller_id")
        .agg(F.count("*").alias("items_sold"), F.sum("price").alias("revenue"))
    )
    seller_subtotals = (
        skew_join(order_seller_totals, order_weights, "order_id")
        .groupBy("only_state", "spread_account", "seller_id")
        .agg(*build_weighted_sums(F.col("weight")))
    )
    # Most rows have no account to look up. Partition them by seller, since a null key would skew them into one task.
    join_key = F.coalesce("spread_account", "seller_id")
    join_condition = F.col("spread_account").isNotNull() & join_key.eqNullSafe(
        F.col("customer_id")
    )
    return (
        seller_subtotals.join(accounts.filter(~has_one_state), join_condition, "left")
        .withColumn("customer_state", F.coalesce("only_state", "customer_state"))
        .groupingSets(
            [["customer_state", "seller_id"], ["customer_state"]],
            "customer_state",
            "seller_id",
        )
        .agg(*build_weighted_sums(F.coalesce("accounts", F.lit(1))))
    )
