"""Query plans that backfill the streaming jobs from the dumps.

Each dump is written to a landing directory in several deliveries. After each delivery, the stream starts, processes
the available data and stops, so every delivery after the first also restarts the stream from its checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillgate.functions.numbers import round_money
from tillgate.jobs.weather import LINE_DIGEST, WEATHER_LOG, stream_weather_log
from tillgate.plans.merges import LATEST_UPDATES_CTE
from tillgate.plans.sales import MONTHLY_ORDERS_REVENUE_SQL
from tillgate.plans.sql_parts import (
    ORDER_COLUMNS,
    READINGS_CTE,
    VALIDITY_PREDICATES,
    quality_score_sql,
)
from tillgate.session import new_scratch_path
from tillgate.sources.dumps import DumpReader
from tillgate.sources.store import Store
from tillgate.streaming import orders, revenue, uploads, weather
from tillgate.streaming.backfill import land_in_deliveries
from tillgate.streaming.runner import Pace

NUM_DELIVERIES = 3


def _build_stream_config(spark: SparkSession) -> Pace:
    """Use one state partition per core; unlike shuffle partitions, these are never coalesced at runtime."""
    return Pace(state_partitions=spark.sparkContext.defaultParallelism)


def _backfill(
    start_stream: Callable[[Store, str, Pace], StreamingQuery],
    df: DataFrame,
    group_keys: Sequence[str],
    file_format: str = "parquet",
) -> Store:
    spark = df.sparkSession
    store = Store.scratch(spark)
    landing_dir = new_scratch_path(spark, "landing")
    for _ in land_in_deliveries(
        df, landing_dir, NUM_DELIVERIES, group_keys, file_format
    ):
        start_stream(store, landing_dir, _build_stream_config(spark)).awaitTermination()
    return store


def stream_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the weather responses into the log, and return the log."""
    responses = DumpReader(spark, data_dir).spread("weather_responses")
    return (
        _backfill(stream_weather_log, responses, ["response_id"], "json")
        .read(WEATHER_LOG)
        .drop(LINE_DIGEST)
    )


STREAM_FEED_INGEST_SQL = f"""
WITH {READINGS_CTE}
SELECT * EXCLUDE (raw_json), timezone('UTC', ingested_at)::DATE AS ingest_date, raw_json FROM readings
"""


def stream_weather_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the weather responses, and return daily aggregates per location."""
    responses = DumpReader(spark, data_dir).spread("weather_responses")
    return _backfill(
        weather.stream_daily_weather, responses, ["response_id"], "json"
    ).read(weather.WEATHER_DAILY)


STREAM_WEATHER_WINDOWS_SQL = f"""
WITH {READINGS_CTE}
SELECT latitude, longitude, timezone('UTC', ingested_at)::DATE AS day, count(*) AS readings,
       min(temperature_2m) AS min_temperature, max(temperature_2m) AS max_temperature,
       avg(temperature_2m) AS mean_temperature, max(wind_speed_10m) AS max_wind_speed
FROM readings WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY 1, 2, 3
"""


def stream_dedup_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order exports, and return the deduplicated rows."""
    updates = DumpReader(spark, data_dir).raw("order_updates")
    return _backfill(orders.stream_distinct_orders, updates, ["batch_id"]).read(
        orders.DISTINCT_ORDER_ROWS
    )


STREAM_DEDUP_UPDATES_SQL = f"SELECT DISTINCT {ORDER_COLUMNS} FROM order_updates"


def stream_order_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order exports, and return the running count of orders by current status."""
    updates = DumpReader(spark, data_dir).raw("order_updates")
    return _backfill(orders.stream_status_counts, updates, ["batch_id"]).read(
        orders.STATUS_COUNTS
    )


STREAM_ORDER_STATUS_COUNTS_SQL = f"""
WITH {LATEST_UPDATES_CTE}
SELECT order_status, count(*) AS order_count, count(*) / sum(count(*)) OVER () AS share FROM newest GROUP BY 1
"""


def stream_gated_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate streamed order exports, and return each batch's verdict with published and quarantined row counts."""
    updates = DumpReader(spark, data_dir).raw("order_updates")
    snapshot = _backfill(orders.stream_gated_batches, updates, ["batch_id"]).snapshot()
    sinks = {
        "published_rows": orders.PUBLISHED_UPDATES,
        "quarantined_rows": orders.QUARANTINED_UPDATES,
    }
    report = snapshot.read(orders.BATCH_VALIDATION_RESULTS).drop("exported_at")
    for label, table in sinks.items():
        report = report.join(
            snapshot.read(table).groupBy("batch_id").agg(F.count("*").alias(label)),
            "batch_id",
            "left",
        )
    return report.fillna(0, list(sinks))


STREAM_GATED_BATCHES_SQL = f"""
SELECT batch_id, count(*) AS row_count, count(*) FILTER ({" AND ".join(VALIDITY_PREDICATES["orders"].values())}) AS clean_rows,
       {quality_score_sql("clean_rows", "row_count")} AS score, if(score >= 7, 'PASSED', 'FAILED') AS status,
       if(score >= 7, row_count, 0) AS published_rows, if(score >= 7, 0, row_count) AS quarantined_rows
FROM (SELECT DISTINCT * FROM order_updates) GROUP BY 1
"""


def stream_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream orders and payments, which arrive independently, and return the monthly revenue mart."""
    reader = DumpReader(spark, data_dir)
    store = Store.scratch(spark)
    sources_by_path = {
        new_scratch_path(spark, name): reader.raw(name)
        for name in ("orders", "payments")
    }
    deliveries = (
        land_in_deliveries(df, path, NUM_DELIVERIES, df.columns)
        for path, df in sources_by_path.items()
    )
    for _ in zip(*deliveries, strict=True):
        revenue.stream_monthly_revenue(
            store, *sources_by_path, _build_stream_config(spark)
        ).awaitTermination()
    return store.read(revenue.MONTHLY_REVENUE).withColumn(
        "revenue", round_money(F.col("revenue"))
    )


STREAM_MONTHLY_REVENUE_SQL = (
    f"SELECT month, orders, revenue FROM ({MONTHLY_ORDERS_REVENUE_SQL})"
)


def stream_upload_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream file arrival events, and return the completion status of each upload."""
    arrivals = DumpReader(spark, data_dir).raw("upload_files").drop("csv_text")
    return _backfill(uploads.stream_upload_progress, arrivals, ["file_id"]).read(
        uploads.UPLOAD_PROGRESS
    )


STREAM_UPLOAD_COMPLETION_SQL = """
WITH arrivals AS (
    SELECT load_id, dataset, count(*) AS n, min(uploaded_at) AS came FROM upload_files
    WHERE dataset IN ('customers', 'orders', 'items', 'payments') GROUP BY 1, 2
),
loads AS (
    SELECT load_id, sum(n)::BIGINT AS files, min(came) AS started_at,
           CASE WHEN count(*) = 4 THEN max(came) END AS ready_at, list(dataset) AS present
    FROM arrivals GROUP BY 1
)
SELECT * EXCLUDE (present), coalesce(array_to_string(
    [name FOR name IN ['customers', 'orders', 'items', 'payments'] IF NOT list_contains(present, name)], ','
), '') AS missing_datasets
FROM loads
"""
