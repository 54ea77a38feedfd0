"""Weather analytics: latest readings, feed health and the weather at the time of each order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillgate.analytics.customers import resolve_customer_states, filter_valid_states
from tillgate.datasets import PURCHASED_AT
from tillgate.functions.documents import member_types
from tillgate.functions.numbers import safe_divide
from tillgate.functions.times import (
    SECONDS_PER_HOUR,
    get_shop_timestamp,
    utc_date,
    ntz_to_utc,
    to_epoch_bucket,
)
from tillgate.operators.joins import asof_join, skew_join
from tillgate.operators.ranking import latest_per_key, top_n
from tillgate.session import (
    ALLOW_DUPLICATE_KEYS_CONF,
    scoped_conf,
    write_intermediate_table,
)
from tillgate.sources.responses import (
    CURRENT_MEASURES,
    LOCATION,
    extract_temperatures,
    parse_json_payloads,
)

_MICROS_PER_SECOND = 1_000_000
_RECENCY_COLUMNS = ("ingested_at", "response_id")


def recent_readings(readings: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most recent readings across all locations, with their rank in ``position``."""
    return top_n(readings, [F.desc(name) for name in _RECENCY_COLUMNS], limit)


def latest_readings(readings: DataFrame) -> DataFrame:
    """Return the latest reading for each location. Nulls are not forward-filled from older readings."""
    return latest_per_key(readings, LOCATION, _RECENCY_COLUMNS).select(
        *LOCATION, "response_id", *CURRENT_MEASURES, "ingested_at", "raw_json"
    )


def daily_figures(readings: DataFrame) -> DataFrame:
    """Aggregate temperature and wind speed by location and UTC day. Accepts a batch or streaming DataFrame."""
    return (
        readings.dropna(subset=list(LOCATION))
        .groupBy(*LOCATION, utc_date(F.col("ingested_at")).alias("day"))
        .agg(
            F.count("*").alias("readings"),
            F.min("temperature_2m").alias("min_temperature"),
            F.max("temperature_2m").alias("max_temperature"),
            F.avg("temperature_2m").alias("mean_temperature"),
            F.max("wind_speed_10m").alias("max_wind_speed"),
        )
    )


def feed_gaps(readings: DataFrame, threshold_hours: int = 36) -> DataFrame:
    """Find gaps longer than ``threshold_hours`` between each location's non-null temperature readings."""
    # Such a gap cannot fit inside a time bucket of that length, so only each bucket's first and last timestamps
    # are needed. This limits a location's window to one row per bucket, regardless of polling frequency.
    bucket = to_epoch_bucket(F.col("ingested_at"), threshold_hours * SECONDS_PER_HOUR)
    bucket_bounds = (
        readings.dropna(subset=[*LOCATION, "temperature_2m"])
        .groupBy(*LOCATION, bucket.alias("period"))
        .agg(F.min("ingested_at").alias("gap_end"), F.max("ingested_at").alias("last"))
    )
    gap_start = F.lag("last").over(Window.partitionBy(*LOCATION).orderBy("period"))
    gap_hours = (F.unix_micros("gap_end") - F.unix_micros("gap_start")) / (
        SECONDS_PER_HOUR * _MICROS_PER_SECOND
    )
    return (
        bucket_bounds.select(*LOCATION, gap_start.alias("gap_start"), "gap_end")
        .withColumn("gap_hours", gap_hours)
        .filter(F.col("gap_hours") > threshold_hours)
    )


def payload_schema_drift(payloads: DataFrame) -> DataFrame:
    """Return each field path and JSON type, with its share of payloads and when it was first and last seen."""
    raw_json = F.col("raw_json")
    open_brace_count = F.octet_length(raw_json) - F.octet_length(
        F.replace(raw_json, F.lit("{"))
    )
    # Append a null sentinel to each payload's fields, so the null group gives the total count in the same pass.
    field_types = F.array_append(
        member_types(F.col("document"), open_brace_count), F.lit(None)
    )
    counts = (
        parse_json_payloads(payloads)
        .select("ingested_at", F.inline(field_types))
        .groupBy("path", "json_type")
        .agg(
            F.count("*").alias("payloads"),
            F.min("ingested_at").alias("first_seen"),
            F.max("ingested_at").alias("last_seen"),
        )
    )
    with scoped_conf(payloads.sparkSession, ALLOW_DUPLICATE_KEYS_CONF):
        field_stats = write_intermediate_table(counts)
    share = safe_divide(F.col("payloads"), field_stats.agg(F.max("payloads")).scalar())
    return field_stats.filter(F.col("path").isNotNull()).select(
        "path", "json_type", "payloads", share.alias("share"), "first_seen", "last_seen"
    )


def forecast_accuracy(payloads: DataFrame) -> DataFrame:
    """Compute the MAE and RMSE of temperature forecasts against the observed hourly mean, by lead time in hours."""
    readings = write_intermediate_table(extract_temperatures(payloads))
    received_hour = to_epoch_bucket(F.col("ingested_at"), SECONDS_PER_HOUR)
    observations = (
        readings.groupBy(*LOCATION, received_hour.alias("hour"))
        .agg(F.avg("temperature_2m").alias("observed"))
        .dropna()
    )
    target_hour = to_epoch_bucket(ntz_to_utc(F.col("time")), SECONDS_PER_HOUR)
    forecasts = (
        readings.select(*LOCATION, "ingested_at", F.inline("forecasts"))
        .filter(F.minute("time") == 0)
        .select(
            *LOCATION,
            "temperature",
            target_hour.alias("hour"),
            (target_hour - received_hour).cast("int").alias("lead_hours"),
        )
        .filter((F.col("lead_hours") >= 1) & F.col("temperature").isNotNull())
    )
    error = F.col("temperature") - F.col("observed")
    return (
        skew_join(forecasts, observations, [*LOCATION, "hour"])
        .groupBy("lead_hours")
        .agg(
            F.count("*").alias("forecasts"),
            F.avg(F.abs(error)).alias("mean_abs_error"),
            F.sqrt(F.avg(error * error)).alias("rms_error"),
        )
    )


def weather_at_purchase(
    customers: DataFrame, orders: DataFrame, states: DataFrame, readings: DataFrame
) -> DataFrame:
    """As-of join each dated order to its state's latest reading at purchase time, with no limit on reading age."""
    purchased_at = ntz_to_utc(get_shop_timestamp(orders, PURCHASED_AT)).alias(
        "purchased_at"
    )
    purchases = (
        orders.select("order_id", "customer_id", purchased_at).distinct().dropna()
    )
    purchases_with_state = skew_join(
        purchases,
        resolve_customer_states(filter_valid_states(customers, states)),
        "customer_id",
        "left",
    )

    state_locations = states.select(
        *LOCATION, F.col("state_code").alias("customer_state")
    )
    state_readings = skew_join(readings, state_locations, LOCATION).select(
        "customer_state", *_RECENCY_COLUMNS, *CURRENT_MEASURES
    )
    age_micros = F.unix_micros("purchased_at") - F.unix_micros("ingested_at")
    age_seconds = F.call_function("div", age_micros, F.lit(_MICROS_PER_SECOND))
    return asof_join(
        purchases_with_state,
        state_readings,
        ["customer_state"],
        "purchased_at",
        _RECENCY_COLUMNS,
    ).select(
        *purchases_with_state.columns,
        "response_id",
        *CURRENT_MEASURES,
        age_seconds.alias("age_seconds"),
    )
