"""Read and write landed weather responses, and extract their readings and hourly series.

A *response* is the envelope written by the poller. A *payload* consists of ``response_id``, ``ingested_at`` and
``raw_json``. The stored log also has those columns, so any function that accepts payloads can replay the log.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillgate.datasets import RESPONSE_SCHEMA
from tillgate.functions.documents import as_array, as_number, as_text, parse_object
from tillgate.functions.times import JSON_TIMESTAMP_OPTIONS, parse_forecast_time
from tillgate.operators.frames import evaluate_once

HTTP_OK = 200
LOCATION = ("latitude", "longitude")
# The measures in a payload's current conditions and hourly series.
CURRENT_MEASURES = ("temperature_2m", "wind_speed_10m")
HOURLY_MEASURES = ("temperature_2m", "relative_humidity_2m", "wind_speed_10m")
# Spark stores the raw text of a malformed line in _corrupt_record.
LANDED_SCHEMA = f"{RESPONSE_SCHEMA}, _corrupt_record string"

_READING_PATHS = {name: name for name in LOCATION} | {
    name: f"current.{name}" for name in CURRENT_MEASURES
}


def read_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Read all JSON Lines files under a landing folder. A line that is not a valid envelope yields nulls."""
    return (
        spark.read.schema(LANDED_SCHEMA)
        .options(recursiveFileLookup=True)
        .json(str(folder))
    )


def write_responses(responses: DataFrame, folder: str) -> None:
    """Append responses to a landing folder as JSON Lines files."""
    responses.write.mode("append").options(**JSON_TIMESTAMP_OPTIONS).json(str(folder))


def extract_payloads(responses: DataFrame) -> DataFrame:
    """Return the raw bodies of successful responses, timestamped with ``received_at`` or, if null, the current time."""
    successful_df = responses.filter(F.col("status") == HTTP_OK)
    return successful_df.select(
        "response_id", _ingested_at(), F.col("body").alias("raw_json")
    )


def parse_json_payloads(
    payloads: DataFrame, paths: Sequence[str] | None = None
) -> DataFrame:
    """Parse the fields at ``paths`` (default: all) once into ``document``, keeping only JSON object payloads."""
    projected_df = payloads.select("response_id", "ingested_at", "raw_json")
    parsed_df = evaluate_once(
        projected_df, document=parse_object(F.col("raw_json"), paths)
    )
    return parsed_df.filter(F.col("document").isNotNull())


def extract_readings(payloads: DataFrame) -> DataFrame:
    """Flatten each JSON object to one row. Missing or non-numeric values become null without affecting others."""
    documents = parse_json_payloads(payloads, list(_READING_PATHS.values()))
    return documents.select(
        "response_id", *_reading_columns(), "ingested_at", "raw_json"
    )


def with_outcome(responses: DataFrame) -> DataFrame:
    """Add the reading columns, ``ingested_at`` and a rejection ``reason``, which is null for valid responses."""
    body = F.when(F.col("status") == HTTP_OK, F.col("body"))
    reason = (
        F.when(F.col("status").isNull(), "unreadable_envelope")
        .when(F.col("status") != HTTP_OK, "error_status")
        .when(F.col("document").isNull(), "not_a_json_object")
    )
    parsed_df = evaluate_once(
        responses, document=parse_object(body, list(_READING_PATHS.values()))
    )
    return parsed_df.select(
        *responses.columns, *_reading_columns(), _ingested_at(), reason.alias("reason")
    )


def extract_rejected_responses(responses: DataFrame) -> DataFrame:
    """Return the responses that yield no reading, with their status and rejection ``reason``."""
    return (
        with_outcome(responses)
        .dropna(subset="reason")
        .select("response_id", "status", "received_at", "reason")
    )


def extract_hourly_series(payloads: DataFrame) -> DataFrame:
    """Explode each payload to one row per element of ``hourly.time``, with the measures at the same ``position``."""
    document = F.col("document")
    paths = {name: f"hourly.{name}" for name in ("time", *HOURLY_MEASURES)}
    series_df = evaluate_once(
        parse_json_payloads(payloads, [*LOCATION, *paths.values()]),
        **{name: as_number(document[name]) for name in LOCATION},
        **{name: as_array(document[path]) for name, path in paths.items()},
    )
    hourly_df = evaluate_once(
        series_df.select("*", F.posexplode("time").alias("position", "hour")),
        forecast_time=parse_forecast_time(as_text(F.col("hour"))),
    )
    measures = (
        as_number(F.get(name, "position")).alias(name) for name in HOURLY_MEASURES
    )
    return hourly_df.select(
        "response_id", "position", *LOCATION, "forecast_time", *measures, "ingested_at"
    )


def extract_temperatures(payloads: DataFrame) -> DataFrame:
    """Return one reading per JSON object, with an hourly ``forecasts`` array of ``time`` and ``temperature``."""

    def parse_forecast(time: Column, temperature: Column) -> Column:
        return F.struct(
            parse_forecast_time(as_text(time)).alias("time"),
            as_number(temperature).alias("temperature"),
        )

    hourly_paths = ["hourly.time", "hourly.temperature_2m"]
    forecasts = F.zip_with(
        *(as_array(F.col("document")[path]) for path in hourly_paths), parse_forecast
    )
    documents = parse_json_payloads(payloads, [*_READING_PATHS.values(), *hourly_paths])
    return documents.select(
        *_reading_columns(), "ingested_at", forecasts.alias("forecasts")
    )


def _reading_columns() -> list[Column]:
    return [
        as_number(F.col("document")[path]).alias(name)
        for name, path in _READING_PATHS.items()
    ]


def _ingested_at() -> Column:
    return F.coalesce("received_at", F.current_timestamp()).alias("ingested_at")
