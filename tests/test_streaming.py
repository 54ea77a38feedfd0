"""Tests for exactly-once stream processing across crashes and restarts."""

from __future__ import annotations

import itertools
from datetime import date
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.shop_files import (
    NOON,
    PAYLOAD,
    write_landing_responses,
    make_valid_records,
    make_records_with_bad_keys,
)
from tests.support import assert_matches_sql, assert_rows, parse_utc_datetime, money
from tillgate.datasets import ORDER_UPDATE_SCHEMA, ORDERS, PAYMENTS
from tillgate.jobs.weather import stream_weather_log
from tillgate.plans import streams
from tillgate.session import create_local_dataframe
from tillgate.sources.dumps import DumpReader
from tillgate.sources.store import Transaction
from tillgate.streaming import orders, revenue, runner, uploads, weather
from tillgate.streaming.backfill import land_in_deliveries

STREAMS = {
    "weather_data": (
        stream_weather_log,
        "weather_responses",
        streams.STREAM_FEED_INGEST_SQL,
    ),
    "weather_daily": (
        weather.stream_daily_weather,
        "weather_responses",
        streams.STREAM_WEATHER_WINDOWS_SQL,
    ),
    "order_rows": (
        orders.stream_distinct_orders,
        "order_updates",
        streams.STREAM_DEDUP_UPDATES_SQL,
    ),
    "order_status_counts": (
        orders.stream_status_counts,
        "order_updates",
        streams.STREAM_ORDER_STATUS_COUNTS_SQL,
    ),
    "upload_progress": (
        uploads.stream_upload_progress,
        "upload_files",
        streams.STREAM_UPLOAD_COMPLETION_SQL,
    ),
}


@pytest.fixture
def crash(monkeypatch):
    """Run a stream and inject a failure just before or just after it commits a micro-batch."""

    def run_until_crash(start_query, *, published: bool):
        original_commit = Transaction.commit

        def failing_commit(txn):
            if published:
                original_commit(txn)
            raise OSError("machine lost")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="machine lost"
        ):
            patch.setattr(Transaction, "commit", failing_commit)
            start_query().awaitTermination()

    return run_until_crash


@pytest.fixture
def land(spark, tmp_path):
    batch_ids = itertools.count()

    def write_batch(folder, rows, schema):
        create_local_dataframe(spark, rows, schema).coalesce(1).write.parquet(
            str(tmp_path / folder / str(next(batch_ids)))
        )
        return str(tmp_path / folder)

    return write_batch


@pytest.mark.parametrize("table", STREAMS)
def test_stream_recovers_from_crash_before_or_after_commit(
    spark, store, odd_dir, tmp_path, crash, table
):
    start_stream, source_table, reference_sql = STREAMS[table]
    source_df = DumpReader(spark, odd_dir).raw(source_table)
    landing_dir = tmp_path / "landing"
    file_format = "json" if source_table == "weather_responses" else "parquet"
    for batch_index in land_in_deliveries(
        source_df, landing_dir, 3, source_df.columns[:1], file_format
    ):
        if batch_index < 2:
            crash(lambda: start_stream(store, landing_dir), published=batch_index == 1)
        start_stream(store, landing_dir).awaitTermination()

    final_snapshot = store.snapshot()
    start_stream(store, landing_dir).awaitTermination()
    assert store.snapshot() == final_snapshot
    assert_matches_sql(store.read(table).drop("line_digest"), reference_sql, odd_dir)


def test_very_late_response_is_aggregated_by_event_date(store, tmp_path):
    for i, received_at in enumerate(
        ["2016-07-01 23:59:59", NOON, "2016-07-01 00:00:00"]
    ):
        body = PAYLOAD.replace("20.5", str(i))
        landing_dir = write_landing_responses(
            tmp_path / "landing" / f"{i}.json", [(i, 200, body)], received_at
        )
        weather.stream_daily_weather(store, landing_dir).awaitTermination()
    assert_rows(
        store.read("weather_daily").select(
            "day", "readings", "mean_temperature", "max_wind_speed"
        ),
        [(date(2016, 7, 1), 2, 1.0, None), (date(2018, 3, 4), 1, 1.0, None)],
    )


def test_running_stream_drops_status_with_no_remaining_orders(store, land):
    def write_update(update_id, hour, status):
        row = (
            update_id,
            1,
            parse_utc_datetime(f"2019-01-01 0{hour}:00"),
            "o1",
            None,
            status,
            *[None] * 5,
        )
        return land("updates", [row], ORDER_UPDATE_SCHEMA)

    query = orders.stream_status_counts(
        store, write_update(1, 2, "shipped"), runner.Pace("100 milliseconds")
    )
    try:
        query.processAllAvailable()
        assert_rows(store.read("order_status_counts"), [("shipped", 1, 1.0)])
        for out_of_order_update in ((2, 3, None), (3, 1, "created")):
            write_update(*out_of_order_update)
            query.processAllAvailable()
            assert_rows(store.read("order_status_counts"), [(None, 1, 1.0)])
    finally:
        query.stop()


def test_revenue_join_matches_late_rows_on_either_side_across_restarts(
    store, land, crash
):
    def prepare_stream(order_rows, payment_rows):
        order_rows = [
            (order_id, None, status, NOON, *[None] * 4)
            for order_id, status in order_rows
        ]
        payment_rows = [
            (order_id, sequence, None, 1, money(value))
            for order_id, sequence, value in payment_rows
        ]
        landing_dirs = land("orders", order_rows, ORDERS.schema), land(
            "payments", payment_rows, PAYMENTS.schema
        )
        return lambda: revenue.stream_monthly_revenue(store, *landing_dirs)

    prepare_stream([("a", "shipped")], [("b", 1, "5.00")])().awaitTermination()
    assert_rows(store.read("monthly_revenue"), [])

    restart_query = prepare_stream(
        [("b", "shipped"), ("a", "shipped")], [("a", 1, "0.10"), ("b", 1, "5.00")]
    )
    crash(restart_query, published=True)
    restart_query().awaitTermination()
    assert_rows(store.read("monthly_revenue"), [("2018-03", 2, money("5.10"))])

    prepare_stream(
        [("a", "delivered"), ("b", "shipped")], [("a", 2, None)]
    )().awaitTermination()
    assert_rows(store.read("monthly_revenue"), [("2018-03", 5, money("5.20"))])
    assert list(store.snapshot().tables) == ["monthly_revenue"]


def test_deduplicates_after_restart_with_earlier_processing_time(
    store, land, monkeypatch
):
    rows = [
        (n, 1, parse_utc_datetime(NOON), *record)
        for n, record in enumerate(make_valid_records("orders")[1:])
    ]
    for processing_time in ("2030-01-01", "2020-01-01"):
        monkeypatch.setattr(
            F, "current_timestamp", partial(F.lit, parse_utc_datetime(processing_time))
        )
        orders.stream_distinct_orders(
            store, land("updates", rows, ORDER_UPDATE_SCHEMA)
        ).awaitTermination()
    assert store.read("order_rows").count() == 10


def test_hot_key_is_deduplicated_across_multiple_salts(store, land):
    for _ in range(6):
        landing_dir = land(
            "updates",
            [(1, 1, parse_utc_datetime(NOON), *make_valid_records("orders")[1])] * 50,
            ORDER_UPDATE_SCHEMA,
        )
    query = orders.stream_distinct_orders(store, landing_dir)
    query.awaitTermination()
    unsalted_count, salted_count = (
        state.numRowsTotal for state in query.recentProgress[0].stateOperators
    )
    assert unsalted_count == store.read("order_rows").count() == 1 < salted_count


def test_rate_limited_backlog_is_validated_without_splitting_source_batches(
    spark, store, tmp_path
):
    for batch_id, bad_row_count in ((1, 3), (2, 4)):
        records = make_records_with_bad_keys("orders", bad_row_count)[1:]
        rows = [
            (batch_id * 100 + n, batch_id, parse_utc_datetime(NOON), *record)
            for n, record in enumerate(records)
        ]
        create_local_dataframe(spark, rows, ORDER_UPDATE_SCHEMA).repartition(
            2
        ).write.parquet(f"{tmp_path}/in 1%/day={batch_id}")
    query = orders.stream_gated_batches(
        store, tmp_path / "in 1%", runner.Pace(max_bytes=1)
    )
    query.awaitTermination()

    assert len(query.recentProgress) == 4
    assert_rows(store.read("updates_published").groupBy("batch_id").count(), [(1, 10)])
    assert_rows(store.read("updates_quarantine").groupBy("batch_id").count(), [(2, 10)])
    assert store.read("pipeline_errors").count() == 1


def test_invalid_batch_is_quarantined_and_logged_once_while_valid_batches_publish(
    store, land, crash
):
    def make_batch(batch_id, records):
        return [
            (batch_id * 100 + n, batch_id, parse_utc_datetime(NOON), *record)
            for n, record in enumerate(records[1:])
        ]

    initial_rows = make_batch(1, make_records_with_bad_keys("orders", 3)) + make_batch(
        2, make_records_with_bad_keys("orders", 4)
    )
    landing_dir = land("updates", initial_rows + initial_rows[:2], ORDER_UPDATE_SCHEMA)
    crash(lambda: orders.stream_gated_batches(store, landing_dir), published=False)
    assert store.snapshot().version == 0
    orders.stream_gated_batches(store, landing_dir).awaitTermination()
    late_row = (199, *initial_rows[5][1:])
    land(
        "updates",
        [*initial_rows, late_row, *make_batch(3, make_valid_records("orders"))],
        ORDER_UPDATE_SCHEMA,
    )
    orders.stream_gated_batches(store, landing_dir).awaitTermination()

    assert_rows(
        store.read("updates_published").groupBy("batch_id").count(), [(1, 10), (3, 10)]
    )
    assert_rows(
        store.read("updates_quarantine").groupBy("batch_id").count(), [(1, 1), (2, 10)]
    )
    assert_rows(
        store.read("pipeline_errors").select("error_message"),
        [("Batch 2 of dataset orders has score 6/10.",)],
    )


def test_stream_restart_fails_when_checkpoint_is_missing(store, tmp_path, monkeypatch):
    landing_dir = write_landing_responses(
        tmp_path / "landing" / "1.json", [(1, 200, PAYLOAD)]
    )
    stream_weather_log(store, landing_dir).awaitTermination()
    monkeypatch.setattr(
        runner, "checkpoint_path", lambda store, name: str(tmp_path / "elsewhere")
    )
    with pytest.raises(StreamingQueryException, match="lost its checkpoint"):
        stream_weather_log(store, landing_dir).awaitTermination()
    assert store.read("weather_data").count() == 1
