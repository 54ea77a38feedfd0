"""Customer analytics: state lookups, account-to-customer mapping and cohort retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillgate.analytics.sales import purchase_month
from tillgate.functions.numbers import safe_divide
from tillgate.functions.times import format_month_index
from tillgate.operators.joins import skew_join


def resolve_customer_states(customers: DataFrame) -> DataFrame:
    """Return one ``customer_state`` per ``customer_id``, taking the minimum when its rows conflict."""
    return customers.groupBy("customer_id").agg(
        F.min("customer_state").alias("customer_state")
    )


def filter_valid_states(customers: DataFrame, states: DataFrame) -> DataFrame:
    """Return the customer rows whose state exactly matches a valid state code."""
    return skew_join(
        customers,
        states.select(F.col("state_code").alias("customer_state")),
        "customer_state",
        "semi",
    )


def get_customer_id_mapping(customers: DataFrame) -> DataFrame:
    """Return the distinct non-null pairs of ``customer_id`` (account) and ``customer_unique_id`` (person)."""
    return customers.select("customer_id", "customer_unique_id").dropna().distinct()


def cohort_retention(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute monthly retention of unique customers, grouped into cohorts by first purchase month."""
    account_months = (
        orders.select("customer_id", purchase_month(orders)).distinct().dropna()
    )
    activity = skew_join(
        account_months, get_customer_id_mapping(customers), "customer_id"
    )
    # Both windows are bounded by the number of months: one row per month for each person here and each cohort below.
    cohort = F.min("month").over(Window.partitionBy("customer_unique_id"))
    active_counts = (
        activity.select("customer_unique_id", "month")
        .distinct()
        .withColumn("cohort", cohort)
        .groupBy("cohort", "month")
        .agg(F.count("*").alias("active_people"))
    )
    cohort_size = F.max("active_people").over(Window.partitionBy("cohort"))
    return active_counts.select(
        format_month_index(F.col("cohort")).alias("cohort_month"),
        (F.col("month") - F.col("cohort")).alias("months_since"),
        "active_people",
        cohort_size.alias("cohort_size"),
        safe_divide(F.col("active_people"), cohort_size).alias("retention"),
    )
