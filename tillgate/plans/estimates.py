"""Sketches and models. Results are approximate, so they are tested against error bounds, not reference SQL."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillgate.analytics import sketches
from tillgate.jobs.derived_tables import write_monthly_sketches
from tillgate.models import (
    delivery_risk,
    order_anomalies,
    order_forecast,
    segments,
    state_imputation,
)
from tillgate.quality.rules import list_state_codes
from tillgate.sources.dumps import DumpReader
from tillgate.sources.store import Store


def approx_overview_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly sketches and estimate distinct customers, sellers and products per month and overall."""
    reader = DumpReader(spark, data_dir)
    sketches_df = write_monthly_sketches(
        Store.scratch(spark), reader.raw("orders"), reader.raw("items")
    )
    return sketches.estimate_distinct_by_period(sketches_df, F.col("month")).union(
        sketches.estimate_distinct_by_period(sketches_df, F.lit("all"))
    )


def approx_payment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile payment value for each payment type."""
    return sketches.payment_quantiles(DumpReader(spark, data_dir).distinct("payments"))


def approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which sellers and products account for at least 0.5% of raw order lines."""
    return sketches.frequent_values(
        DumpReader(spark, data_dir).raw("items"), ["seller_id", "product_id"]
    )


def customer_segments(
    spark: SparkSession, data_dir: str, as_of: date = date(2019, 1, 1)
) -> DataFrame:
    """Group buyers into five segments by recency, frequency and monetary value (RFM)."""
    reader = DumpReader(spark, data_dir)
    features_df = segments.build_buyer_features(
        reader.raw("customers"),
        reader.raw("orders"),
        reader.distinct("payments"),
        as_of,
    )
    return segments.segment_buyers(features_df)


def late_delivery_risk(
    spark: SparkSession, data_dir: str, cutoff: date = date(2018, 7, 1)
) -> DataFrame:
    """Predict the late-delivery probability of each order since ``cutoff``, training on earlier orders."""
    reader = DumpReader(spark, data_dir)
    customers_df = reader.raw("customers")
    orders_df = reader.distinct("orders")
    items_df = reader.raw("items")
    return delivery_risk.late_delivery_risk(customers_df, orders_df, items_df, cutoff)


def order_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2018, 12, 1),
    end_date: date = date(2018, 12, 31),
) -> DataFrame:
    """Return forecast and actual daily order counts per state over the date range."""
    reader = DumpReader(spark, data_dir)
    return order_forecast.forecast_order_volume(
        reader.raw("customers"),
        reader.raw("orders"),
        reader.raw("state_codes"),
        start_date,
        end_date,
    )


def impute_customer_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a state for every customer. ``held_out`` rows are excluded from training to measure accuracy."""
    reader = DumpReader(spark, data_dir)
    is_labelled = F.col("customer_state").isin(
        list_state_codes(reader.raw("state_codes"))
    )
    is_held_out = (is_labelled & F.col("customer_id").rlike(r"\A[01]")).eqNullSafe(True)
    customers_df = reader.distinct("customers").withColumn("held_out", is_held_out)
    state_lookup = state_imputation.fit_state_lookup(
        customers_df.filter(is_labelled & ~F.col("held_out"))
    )
    return state_imputation.with_predicted_state(customers_df, state_lookup)


def order_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each order for anomalies in amounts, lines, payments and timing, and report the main contributor."""
    reader = DumpReader(spark, data_dir)
    tables = [reader.distinct(name) for name in ("orders", "items", "payments")]
    return order_anomalies.score_anomalies(
        order_anomalies.build_order_features(reader.raw("customers"), *tables)
    )
