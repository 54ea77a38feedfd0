"""Append-only weather log ingestion, the recent-readings mart, and replay of the log's raw payloads."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillgate.analytics.weather import recent_readings
from tillgate.datasets import RESPONSE_SCHEMA
from tillgate.functions.numbers import fingerprint
from tillgate.functions.times import utc_date
from tillgate.operators.ranking import top_n_per_group
from tillgate.session import run_concurrently, scratch_tables, create_local_dataframe
from tillgate.sources.responses import (
    CURRENT_MEASURES,
    LANDED_SCHEMA,
    LOCATION,
    extract_hourly_series,
    extract_payloads,
    extract_readings,
    with_outcome,
)
from tillgate.sources.store import INGEST_DATE, Snapshot, Store, Transaction
from tillgate.streaming.runner import CATCH_UP, Pace, read_landing_stream, start

log = logging.getLogger(__name__)

WEATHER_LOG = "weather_data"
WEATHER_REJECTS = "weather_rejects"
WEATHER_HOURLY = "weather_hourly"
WEATHER_MART = "mart_recent_readings"
MART_ROWS = 10

# Responses without an id are deduplicated on a digest of the input line instead.
LINE_DIGEST = "line_digest"
_DEDUP_KEY = ["response_id", LINE_DIGEST]


def append_responses(store: Store, responses: DataFrame) -> dict[str, int]:
    """Append each new response to the log or the rejects table, and return the number of rows added to each.

    Redelivered responses are skipped. If a batch has duplicate ids, the first valid response is kept.
    """
    with store.transaction() as txn:
        return _append_responses(txn, responses)


def stream_weather_log(
    store: Store, folder: str, pace: Pace = CATCH_UP
) -> StreamingQuery:
    """Stream the JSON Lines files in ``folder`` as :func:`append_responses` would. Each file is read once."""
    return start(
        store,
        WEATHER_LOG,
        read_landing_stream(store.spark, folder, LANDED_SCHEMA, pace, "json"),
        _append_responses,
        pace,
    )


def ingest_landed_responses(store: Store, folder: str) -> dict[str, int]:
    """Ingest the files that have landed since the last run, and return the number of rows added to each table."""
    before = store.snapshot()
    stream_weather_log(store, folder).awaitTermination()
    if WEATHER_LOG not in (after := store.snapshot()):
        return append_responses(
            store, create_local_dataframe(store.spark, [], RESPONSE_SCHEMA)
        )
    tables = (WEATHER_LOG, WEATHER_REJECTS)
    return {
        table: after.row_count(table)
        - (before.row_count(table) if table in before else 0)
        for table in tables
    }


def refresh_feed(store: Store, folder: str) -> None:
    """Ingest newly landed files and refresh the weather mart. Other marts are not refreshed."""
    ingest_landed_responses(store, folder)
    with store.transaction() as txn:
        # The log is append-only, so its row count shows whether the mart is stale, even after an interrupted run.
        log_row_count = txn.base.row_count(WEATHER_LOG)
        if txn.base.mark(WEATHER_MART) != log_row_count:
            txn.replace(WEATHER_MART, build_weather_mart(txn.base))
            txn.mark(WEATHER_MART, log_row_count)


def build_weather_mart(snapshot: Snapshot) -> DataFrame:
    """Return the latest readings with raw payloads. If the mart is full, days before its oldest row are pruned."""
    if WEATHER_LOG not in snapshot:
        return recent_readings(
            extract_readings(
                extract_payloads(
                    create_local_dataframe(snapshot.store.spark, [], RESPONSE_SCHEMA)
                )
            )
        )
    readings = snapshot.read(WEATHER_LOG)
    if WEATHER_MART in snapshot and snapshot.row_count(WEATHER_MART) == MART_ROWS:
        (min_ingest_date,) = (
            snapshot.read(WEATHER_MART).agg(utc_date(F.min("ingested_at"))).first()
        )
        readings = readings.filter(F.col(INGEST_DATE) >= min_ingest_date)
    return recent_readings(readings.drop(INGEST_DATE, LINE_DIGEST), MART_ROWS)


def replay_hourly_series(store: Store) -> int:
    """Rebuild the hourly table from the log's raw payloads, and return its row count."""
    return store.replace(
        {WEATHER_HOURLY: extract_hourly_series(store.read(WEATHER_LOG))}
    )[WEATHER_HOURLY]


def _append_responses(change: Transaction, responses: DataFrame) -> dict[str, int]:
    """Append to the log and the rejects table from one materialized copy of the batch, so no response is lost."""
    keyed = responses.withColumn(
        LINE_DIGEST,
        F.when(F.col("response_id").isNull(), fingerprint(*responses.columns)),
    )
    with scratch_tables(change.store.spark) as materialize:
        classified = materialize(
            top_n_per_group(
                with_outcome(keyed), _DEDUP_KEY, ["reason", "received_at", "body"], 1
            )
        )
        readings = classified.filter("reason IS NULL").select(
            "response_id",
            *LOCATION,
            *CURRENT_MEASURES,
            "ingested_at",
            utc_date(F.col("ingested_at")).alias(INGEST_DATE),
            F.col("body").alias("raw_json"),
            LINE_DIGEST,
        )
        rejects = classified.dropna(subset="reason").select(
            "response_id", "status", "received_at", "reason", LINE_DIGEST
        )
        id_filter = (
            _build_id_range_filter(classified) if WEATHER_LOG in change.base else None
        )
        append_tasks = {
            table: partial(change.append_new, table, df, _DEDUP_KEY, id_filter)
            for table, df in {WEATHER_LOG: readings, WEATHER_REJECTS: rejects}.items()
        }
        rows_added = {
            table: result.count
            for table, result in run_concurrently(
                change.store.spark, append_tasks
            ).items()
        }
    if rows_added[WEATHER_REJECTS]:
        log.warning(
            "%d responses gave no reading; %s has their statuses.",
            rows_added[WEATHER_REJECTS],
            WEATHER_REJECTS,
        )
    return rows_added


def _build_id_range_filter(responses: DataFrame) -> Column:
    """Build a predicate on the batch's id range. Ids increase over time, so deduplication scans only recent files."""
    min_id, max_id, n_digests = responses.agg(
        F.min("response_id"), F.max("response_id"), F.count(LINE_DIGEST)
    ).first()
    return F.col("response_id").between(min_id, max_id) | (
        F.col("response_id").isNull() & F.lit(n_digests > 0)
    )
