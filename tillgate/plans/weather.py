"""Query plans for ingesting, replaying and analyzing the weather feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillgate.analytics import weather
from tillgate.jobs.weather import (
    LINE_DIGEST,
    WEATHER_HOURLY,
    WEATHER_LOG,
    WEATHER_MART,
    append_responses,
    ingest_landed_responses,
    refresh_feed,
    replay_hourly_series,
)
from tillgate.operators.frames import union_by_name
from tillgate.plans.sql_parts import PURCHASE_TIME, READINGS_CTE, json_number, time_of
from tillgate.session import new_scratch_path
from tillgate.sources import responses
from tillgate.sources.dumps import DumpReader
from tillgate.sources.store import INGEST_DATE, Store

_HOURLY = f"""
elements AS (
    SELECT *, generate_subscripts(times, 1) AS n, unnest(times) AS element
    FROM (
        SELECT response_id, latitude, longitude, ingested_at,
               json_extract(raw_json, '$.hourly.time[*]') AS times,
               json_extract(raw_json, '$.hourly.temperature_2m[*]') AS temperatures,
               json_extract(raw_json, '$.hourly.relative_humidity_2m[*]') AS humidities,
               json_extract(raw_json, '$.hourly.wind_speed_10m[*]') AS winds
        FROM readings
    )
),
hourly AS (
    SELECT response_id, (n - 1)::INT AS position, latitude, longitude, {time_of("clock")} AS forecast_time,
           {json_number("temperatures[n]")} AS temperature_2m,
           {json_number("humidities[n]")} AS relative_humidity_2m,
           {json_number("winds[n]")} AS wind_speed_10m, ingested_at
    FROM (SELECT *, translate(element->>'$', 'T ', ' T') || ':00' AS clock FROM elements)
)"""


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return DumpReader(spark, data_dir).spread("weather_responses")


def _read_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.extract_payloads(_read_responses(spark, data_dir))


def _load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.extract_readings(_read_payloads(spark, data_dir))


def _write_landing_files(spark: SparkSession, data_dir: str) -> str:
    landing_dir = new_scratch_path(spark, "responses")
    responses.write_responses(_read_responses(spark, data_dir), landing_dir)
    return landing_dir


def scan_json_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the responses as JSON files, and read back the payloads of the successful ones."""
    return responses.extract_payloads(
        responses.read_responses(spark, _write_landing_files(spark, data_dir))
    )


SCAN_JSON_PAYLOADS_SQL = """
SELECT response_id, received_at AS ingested_at, body AS raw_json FROM weather_responses WHERE status = 200
"""


def flatten_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the location and current measurements from each valid payload."""
    return _load_readings(spark, data_dir).drop("ingested_at", "raw_json")


FLATTEN_PAYLOAD_SQL = (
    f"WITH {READINGS_CTE} SELECT * EXCLUDE (ingested_at, raw_json) FROM readings"
)


def get_raw_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid raw payload with its ingestion timestamp, which is sufficient to replay the feed."""
    return responses.parse_json_payloads(_read_payloads(spark, data_dir), []).drop(
        "document"
    )


STAMP_AND_KEEP_RAW_SQL = (
    f"WITH {READINGS_CTE} SELECT response_id, ingested_at, raw_json FROM readings"
)


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full ingestion log for display, dropping raw payloads and adding units to measurement names."""
    column_renames = {
        "temperature_2m": "temperature_c",
        "wind_speed_10m": "wind_speed_kmh",
    }
    return (
        _load_readings(spark, data_dir)
        .drop("raw_json")
        .withColumnsRenamed(column_renames)
    )


PROJECT_COLUMNS_SQL = f"""
WITH {READINGS_CTE}
SELECT response_id, latitude, longitude, temperature_2m AS temperature_c, wind_speed_10m AS wind_speed_kmh,
       ingested_at
FROM readings
"""


def job_weather_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the responses to a landing directory as JSON, ingest them and return the stored log."""
    store = Store.scratch(spark)
    ingest_landed_responses(store, _write_landing_files(spark, data_dir))
    return store.read(WEATHER_LOG).drop(INGEST_DATE, LINE_DIGEST)


JOB_WEATHER_INGEST_SQL = f"WITH {READINGS_CTE} SELECT * FROM readings"


def job_feed_refresh(
    spark: SparkSession, data_dir: str, num_deliveries: int = 3
) -> DataFrame:
    """Split the responses into deliveries, refresh the feed after each and return a mart snapshot per refresh."""
    store = Store.scratch(spark)
    landing_dir = new_scratch_path(spark, "responses")
    mart_dfs = []
    for delivery in range(num_deliveries):
        delivery_df = _read_responses(spark, data_dir).filter(
            F.pmod("response_id", F.lit(num_deliveries)) == delivery
        )
        responses.write_responses(delivery_df, landing_dir)
        refresh_feed(store, landing_dir)
        snapshot = store.snapshot()
        log_row_count = (
            F.lit(snapshot.row_count(WEATHER_LOG)).cast("bigint").alias("log_rows")
        )
        mart_dfs.append(
            snapshot.read(WEATHER_MART).select(
                F.lit(delivery).alias("delivery"), "*", log_row_count
            )
        )
    return union_by_name(mart_dfs)


JOB_FEED_REFRESH_SQL = f"""
WITH {READINGS_CTE}
SELECT delivery,
       row_number() OVER (PARTITION BY delivery ORDER BY ingested_at DESC, response_id DESC)::INT AS position,
       readings.*, count(*) OVER (PARTITION BY delivery) AS log_rows
FROM readings JOIN (VALUES (0), (1), (2)) AS deliveries(delivery) ON (response_id % 3 + 3) % 3 <= delivery
QUALIFY position <= 10
"""


def get_rejected_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the responses that produce no reading, with their status and rejection reason."""
    return responses.extract_rejected_responses(_read_responses(spark, data_dir))


REJECTED_RESPONSES_SQL = f"""
WITH {READINGS_CTE}
SELECT response_id, status, received_at, if(status = 200, 'not_a_json_object', 'error_status') AS reason
FROM weather_responses ANTI JOIN readings USING (response_id)
"""


def job_feed_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate the weather log, then replay its raw payloads to build the hourly table."""
    store = Store.scratch(spark)
    append_responses(store, _read_responses(spark, data_dir))
    replay_hourly_series(store)
    return store.read(WEATHER_HOURLY)


JOB_FEED_REPLAY_SQL = f"WITH {READINGS_CTE}, {_HOURLY} SELECT * FROM hourly"


def recent_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recent readings."""
    return weather.recent_readings(_load_readings(spark, data_dir).drop("raw_json"))


RECENT_READINGS_SQL = f"""
WITH {READINGS_CTE}
SELECT row_number() OVER (ORDER BY ingested_at DESC, response_id DESC)::INT AS position, * EXCLUDE (raw_json)
FROM readings QUALIFY position <= 10
"""


def latest_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading for each location, with its raw payload."""
    return weather.latest_readings(_load_readings(spark, data_dir))


LATEST_READING_SQL = f"""
WITH {READINGS_CTE}
SELECT latitude, longitude, * EXCLUDE (latitude, longitude) FROM readings
QUALIFY row_number() OVER (PARTITION BY latitude, longitude ORDER BY ingested_at DESC, response_id DESC) = 1
"""


def find_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than 36 hours between valid temperature readings for each location."""
    return weather.feed_gaps(_load_readings(spark, data_dir))


FEED_GAPS_SQL = f"""
WITH {READINGS_CTE}
SELECT latitude, longitude,
       lag(ingested_at) OVER (PARTITION BY latitude, longitude ORDER BY ingested_at) AS gap_start,
       ingested_at AS gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 3600000000 AS gap_hours
FROM readings WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND temperature_2m IS NOT NULL
QUALIFY gap_hours > 36
"""


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each field path and JSON type in the payloads, with first-seen and last-seen timestamps."""
    return weather.payload_schema_drift(_read_payloads(spark, data_dir))


PAYLOAD_SCHEMA_DRIFT_SQL = f"""
WITH RECURSIVE {READINGS_CTE},
members(response_id, ingested_at, path, value) AS (
    SELECT response_id, ingested_at, NULL::VARCHAR, raw_json::JSON FROM readings
    UNION ALL
    SELECT response_id, ingested_at, concat_ws('.', path, unnest(json_keys(value))),
           unnest(json_extract(value, '$.*'))
    FROM members WHERE json_type(value) = 'OBJECT'
)
SELECT path,
       CASE coalesce(json_type(value), 'NULL')
           WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
           WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type,
       count(DISTINCT response_id) AS payloads, payloads / (SELECT count(*) FROM readings) AS share,
       min(ingested_at) AS first_seen, max(ingested_at) AS last_seen
FROM members WHERE path IS NOT NULL GROUP BY 1, 2
"""


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MAE and RMSE of hourly temperature forecasts by lead time in hours."""
    return weather.forecast_accuracy(_read_payloads(spark, data_dir))


FORECAST_ACCURACY_SQL = f"""
WITH {READINGS_CTE}, {_HOURLY},
observations AS (
    SELECT latitude, longitude, date_trunc('hour', timezone('UTC', ingested_at)) AS forecast_time,
           avg(temperature_2m) AS observed
    FROM readings GROUP BY 1, 2, 3
)
SELECT date_diff('hour', date_trunc('hour', timezone('UTC', ingested_at)), forecast_time)::INT AS lead_hours,
       count(*) AS forecasts, avg(abs(temperature_2m - observed)) AS mean_abs_error,
       sqrt(avg((temperature_2m - observed) ** 2)) AS rms_error
FROM hourly JOIN observations USING (latitude, longitude, forecast_time)
WHERE lead_hours >= 1 AND temperature_2m - observed IS NOT NULL GROUP BY 1
"""


def orders_weather_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each order to the latest weather reading for the customer's state at purchase time."""
    reader = DumpReader(spark, data_dir)
    return weather.weather_at_purchase(
        reader.raw("customers"),
        reader.raw("orders"),
        reader.raw("state_codes"),
        _load_readings(spark, data_dir),
    )


ORDERS_WEATHER_ASOF_SQL = f"""
WITH {READINGS_CTE},
homes AS (
    SELECT customer_id, min(state_code) AS customer_state
    FROM raw_customers JOIN state_codes ON customer_state = state_code GROUP BY 1
),
purchases AS (
    SELECT DISTINCT order_id, customer_id, timezone('UTC', {PURCHASE_TIME}) AS purchased_at, customer_state
    FROM raw_orders LEFT JOIN homes USING (customer_id)
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND purchased_at IS NOT NULL
),
history AS (
    SELECT * FROM readings JOIN state_codes USING (latitude, longitude)
    QUALIFY row_number() OVER (PARTITION BY state_code, ingested_at ORDER BY response_id DESC) = 1
)
SELECT purchases.*, response_id, temperature_2m, wind_speed_10m,
       (epoch_us(purchased_at) - epoch_us(ingested_at)) // 1000000 AS age_seconds
FROM purchases ASOF LEFT JOIN history ON customer_state = state_code AND purchased_at >= ingested_at
"""
