"""Streaming aggregates over weather responses landed as JSON Lines files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillgate.analytics.weather import daily_figures
from tillgate.datasets import RESPONSE_SCHEMA
from tillgate.sources.responses import LOCATION, extract_payloads, extract_readings
from tillgate.sources.store import Store, Transaction
from tillgate.streaming.runner import CATCH_UP, Pace, read_landing_stream, start

WEATHER_DAILY = "weather_daily"


def stream_daily_weather(
    store: Store, folder: str, pace: Pace = CATCH_UP
) -> StreamingQuery:
    """Maintain daily aggregates per location. There is no watermark, so late responses update their event-time day."""

    def upsert_batch(change: Transaction, batch_df: DataFrame) -> None:
        change.upsert(WEATHER_DAILY, batch_df, [*LOCATION, "day"])

    responses = read_landing_stream(store.spark, folder, RESPONSE_SCHEMA, pace, "json")
    return start(
        store,
        WEATHER_DAILY,
        daily_figures(extract_readings(extract_payloads(responses))),
        upsert_batch,
        pace,
        "update",
    )
