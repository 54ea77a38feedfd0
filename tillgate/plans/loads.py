"""Plans that load the shop dumps into a table store: CSV ingestion, quality-gated loads and the daily pipeline."""

from __future__ import annotations

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillgate.datasets import (
    CUSTOMERS,
    DATASETS,
    ORDER_TIMESTAMP_COLUMNS,
    SHOP_DATASETS,
)
from tillgate.functions.times import utc_date
from tillgate.jobs.daily import TASK_TABLES, DailySources, run_daily_pipeline
from tillgate.jobs.loading import (
    LoadRefusedError,
    LoadReport,
    ingest_folder,
    ingest_upload,
    load_tables,
    load_undeclared,
)
from tillgate.operators.frames import union_by_name
from tillgate.plans.sql_parts import (
    READINGS_CTE,
    SHOP_CTES,
    VALIDITY_PREDICATES,
    as_double,
    csv_round_trip_sql,
    quality_score_sql,
    time_of,
    union_over,
    valid_ids,
)
from tillgate.quality.cleaning import drop_copies_then_parse
from tillgate.quality.gates import Gate, ModelGate, RuleGate
from tillgate.quality.rules import list_state_codes, standard_rules
from tillgate.quality.scorers import HostedModel
from tillgate.quality.scoring import Scorer
from tillgate.quality.verdicts import (
    LENIENT_DEFAULT_SCORE,
    STRICT_DEFAULT_SCORE,
    format_issues,
)
from tillgate.session import run_concurrently, new_scratch_path, create_local_dataframe
from tillgate.sources.csv_files import (
    bundle_paths,
    read_bundle,
    read_csv,
    write_bundle,
    write_csv,
)
from tillgate.sources.dumps import DATASET_DUMPS, DumpReader
from tillgate.sources.store import INGEST_DATE, Store


def _land_bundle(reader: DumpReader) -> str:
    bundle_dir = new_scratch_path(reader.spark, "bundle")
    write_bundle(reader.spark, reader.shop(), bundle_dir)
    return bundle_dir


def _build_standard_gate(reader: DumpReader, empty_score: int) -> Gate:
    return RuleGate(
        standard_rules(list_state_codes(reader.raw("state_codes"))), empty_score
    )


def _count_table_rows(tables: dict[str, DataFrame], count_col: str) -> DataFrame:
    return union_by_name(
        df.agg(F.lit(name).alias("dataset"), F.count("*").alias(count_col))
        for name, df in tables.items()
    )


def sink_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write customers to CSV and read them back. City names contain commas, quotes and line breaks."""
    export_dir = new_scratch_path(spark, "export")
    write_csv(DumpReader(spark, data_dir).raw("customers"), export_dir)
    return read_csv(spark, export_dir, CUSTOMERS)


SINK_CSV_SQL = f"SELECT * FROM {csv_round_trip_sql('customers')}"


def scan_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the four dumps as a CSV bundle, read it back and count the rows per dataset."""
    return _count_table_rows(
        read_bundle(spark, bundle_paths(_land_bundle(DumpReader(spark, data_dir)))),
        "rows_read",
    )


SCAN_BUNDLE_SQL = union_over(
    SHOP_DATASETS,
    lambda name: f"SELECT '{name}' AS dataset, count(*) AS rows_read FROM {csv_round_trip_sql(name)}",
)


def sink_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the raw dumps, overwrite them with deduplicated rows and return the resulting row counts."""
    reader = DumpReader(spark, data_dir)
    store = Store.scratch(spark)
    store.replace(reader.shop())
    store.replace({name: store.read(name).distinct() for name in SHOP_DATASETS})
    return _count_table_rows(
        {name: store.read(name) for name in SHOP_DATASETS}, "stored_rows"
    )


SINK_REPLACE_SQL = f"WITH {SHOP_CTES} " + union_over(
    SHOP_DATASETS,
    lambda name: f"SELECT '{name}' AS dataset, count(*) AS stored_rows FROM shop_{name}",
)


def sink_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an append-only order log from the initial dump and later updates, tagged with their export date."""
    reader = DumpReader(spark, data_dir)
    store = Store.scratch(spark)
    for table, ingest_date in (
        ("orders", F.lit(None).cast("date")),
        ("order_updates", utc_date(F.col("exported_at"))),
    ):
        with store.transaction() as txn:
            txn.append(
                "order_log", reader.raw(table).withColumn(INGEST_DATE, ingest_date)
            )
    return store.read("order_log")


SINK_APPEND_SQL = """
SELECT *, NULL::DATE AS ingest_date FROM raw_orders
UNION ALL BY NAME SELECT *, timezone('UTC', exported_at)::DATE AS ingest_date FROM order_updates
"""


def scan_table_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store orders and payments under the prefix ``shop_``, and query them by name in SQL."""
    reader = DumpReader(spark, data_dir)
    store = Store.scratch(spark, prefix="shop_")
    store.replace({name: reader.distinct(name) for name in ("orders", "payments")})
    return store.sql("""
        WITH versions AS (SELECT order_id, order_status, count(*) AS weight FROM shop_orders GROUP BY ALL),
        receipts AS (
            SELECT order_id, payment_type, count(*) AS payments, sum(payment_value) AS paid
            FROM shop_payments GROUP BY ALL
        )
        SELECT order_status, payment_type, sum(weight * payments) AS payments, count(*) AS total_orders,
               CAST(sum(weight * paid) AS DOUBLE) AS total_value
        FROM versions JOIN receipts USING (order_id) GROUP BY ALL
        """)


SCAN_TABLE_SQL_SQL = f"""
WITH {SHOP_CTES}
SELECT order_status, payment_type, count(*) AS payments, count(DISTINCT order_id) AS total_orders,
       {as_double("sum(payment_value)")} AS total_value
FROM shop_orders JOIN shop_payments USING (order_id) GROUP BY 1, 2
"""


def job_batch_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the dumps as CSV, ingest them with the standard quality rules and return the load metrics."""
    reader = DumpReader(spark, data_dir)
    report: LoadReport
    try:
        report = ingest_folder(
            Store.scratch(spark),
            _land_bundle(reader),
            _build_standard_gate(reader, LENIENT_DEFAULT_SCORE),
        )
    except LoadRefusedError as exc:
        report = exc.report
    return report.to_frame(spark).select(
        "dataset",
        "rows_read",
        "rows_kept",
        "clean_rows",
        "unreadable_times",
        F.col("score").cast("int"),
        "published",
    )


def _batch_metrics_sql(name: str) -> str:
    parse_failures_sql = " + ".join(
        f"count({column}) - count({time_of(column)})" for column in DATASETS[name].times
    )
    return f"""
    SELECT '{name}' AS dataset, coalesce(sum(n), 0)::BIGINT AS rows_read, count(*) AS rows_kept,
           count(*) FILTER ({" AND ".join(VALIDITY_PREDICATES[name].values())}) AS clean_rows,
           ({parse_failures_sql or 0})::BIGINT AS unreadable_times
    FROM (SELECT *, count(*) AS n FROM {csv_round_trip_sql(name)} GROUP BY ALL)"""


JOB_BATCH_INGEST_SQL = f"""
SELECT *, coalesce({quality_score_sql("clean_rows", "rows_kept")}, 10) AS score, min(score) OVER () >= 7 AS published
FROM ({union_over(SHOP_DATASETS, _batch_metrics_sql)})
"""


def job_strict_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the dumps as CSV, ingest them as a single upload and return the validation report."""
    reader = DumpReader(spark, data_dir)
    paths = bundle_paths(_land_bundle(reader))
    return ingest_upload(
        Store.scratch(spark), paths, _build_standard_gate(reader, STRICT_DEFAULT_SCORE)
    ).summary(spark)


def _upload_metrics_sql(name: str) -> str:
    timestamps_sql = ", ".join(
        f"{time_of(column)}::VARCHAR AS {column}"
        for column in ORDER_TIMESTAMP_COLUMNS
        if "approved" not in column
    )
    issues_sql = ", ".join(
        f"CASE WHEN NOT bool_and({predicate}) THEN '{rule}' END"
        for rule, predicate in VALIDITY_PREDICATES[name].items()
    )
    return f"""
    SELECT '{name}' AS dataset, count(*) AS rows_kept, coalesce(sum(n - 1), 0)::BIGINT AS dupes_removed,
           count(*) FILTER ({" AND ".join(VALIDITY_PREDICATES[name].values())}) AS clean_rows,
           coalesce(nullif(concat_ws(', ', {issues_sql}), ''), 'None') AS issues
    FROM (
        SELECT * {f"REPLACE ({timestamps_sql})" if name == "orders" else ""}, count(*) AS n
        FROM {csv_round_trip_sql(name)} GROUP BY ALL
    )"""


JOB_STRICT_INGEST_SQL = f"""
SELECT dataset, rows_kept, dupes_removed, tenths || '/10' AS score,
       if(tenths >= 7, 'PASSED', 'FAILED') AS status, issues, min(tenths) OVER () >= 7 AS published
FROM (
    SELECT *, coalesce({quality_score_sql("clean_rows", "rows_kept")}, 0) AS tenths
    FROM ({union_over(SHOP_DATASETS, _upload_metrics_sql)})
)
"""


def job_model_gated_ingest(
    spark: SparkSession, data_dir: str, scorer: Scorer | None = None
) -> DataFrame:
    """Load the dumps only if an LLM scores a cleaned five-row sample of each at least 7 out of 10.

    Uses ``scorer`` if given, otherwise the model configured in the Spark session. If neither is set, every
    verdict is ``skipped`` and nothing is published.
    """
    gate = ModelGate(scorer or HostedModel.configured_in(spark), STRICT_DEFAULT_SCORE)
    report = load_tables(
        Store.scratch(spark),
        DumpReader(spark, data_dir).shop(),
        drop_copies_then_parse,
        gate,
    )
    return report.to_frame(spark).select(
        "dataset",
        "rows_read",
        "rows_kept",
        "verdict",
        "score",
        format_issues(F.col("issues")).alias("issues"),
        "status",
        "published",
    )


def job_undeclared_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the dumps as CSV, load them with inferred schemas and profile every stored column."""
    reader = DumpReader(spark, data_dir)
    store = Store.scratch(spark)
    landing_dir = new_scratch_path(spark, "undeclared")
    paths = {DATASET_DUMPS[name]: f"{landing_dir}/{name}.csv" for name in SHOP_DATASETS}
    run_concurrently(
        spark,
        {
            table: partial(write_csv, reader.raw(table), path)
            for table, path in paths.items()
        },
    )
    load_undeclared(store, paths)

    def profile_column(position: int, name: str, dtype: str) -> Column:
        numeric_value = {
            "bigint": F.col(name).cast("decimal(38,0)"),
            "double": F.col(name),
        }.get(dtype, F.lit(None))
        return F.struct(
            F.lit(name).alias("column_name"),
            F.lit(position).alias("column_no"),
            F.lit(dtype).alias("stored_type"),
            F.count("*").alias("stored_rows"),
            F.count_if(F.col(name).isNull()).alias("null_count"),
            F.count_distinct(name).alias("distinct_count"),
            F.sum(numeric_value).cast("double").alias("total"),
        )

    def profile_table(table: str) -> DataFrame:
        df = store.read(table)
        column_profiles = F.array(
            *(
                profile_column(position, *column)
                for position, column in enumerate(df.dtypes, 1)
            )
        )
        return df.agg(column_profiles.alias("columns")).select(
            F.lit(table).alias("table_name"), F.inline("columns")
        )

    return union_by_name(map(profile_table, paths))


def _fields_sql(name: str) -> str:
    columns = list(DATASETS[name].columns)
    return f"""
    SELECT '{DATASET_DUMPS[name]}' AS table_name, row_no, unnest({columns}) AS column_name,
           unnest({list(range(1, len(columns) + 1))}) AS column_no,
           unnest([{", ".join(f"{column}::VARCHAR" for column in columns)}]) AS field
    FROM (SELECT *, row_number() OVER () AS row_no FROM {csv_round_trip_sql(name)})"""


_DUMP_COLUMNS = ", ".join(
    str((DATASET_DUMPS[name], column, position))
    for name, dataset in SHOP_DATASETS.items()
    for position, column in enumerate(dataset.columns, 1)
)

JOB_UNDECLARED_INGEST_SQL = rf"""
WITH fields AS MATERIALIZED ({union_over(SHOP_DATASETS, _fields_sql)}),
kinds AS (
    SELECT table_name, column_name, column_no,
           CASE WHEN bool_and(regexp_full_match(field, '-?[0-9]+')) AND count(try_cast(field AS BIGINT)) = count(field)
                THEN 'bigint'
                WHEN bool_and(regexp_full_match(field, '-?[0-9]+(\.[0-9]+)?')) THEN 'double'
                WHEN bool_and(lower(field) IN ('true', 'false')) THEN 'boolean' ELSE 'string' END AS stored_type
    FROM (VALUES {_DUMP_COLUMNS}) AS declared(table_name, column_name, column_no)
    LEFT JOIN fields USING (table_name, column_name, column_no) GROUP BY ALL
),
stored AS (
    SELECT DISTINCT table_name,
           list(CASE stored_type WHEN 'bigint' THEN try_cast(field AS BIGINT)::VARCHAR
                                 WHEN 'double' THEN try_cast(field AS DOUBLE)::VARCHAR
                                 WHEN 'boolean' THEN lower(field) ELSE field END ORDER BY column_no) AS cells
    FROM fields JOIN kinds USING (table_name, column_no) GROUP BY table_name, row_no
)
SELECT table_name, column_name, column_no, stored_type, count(cells) AS stored_rows,
       count(cells) - count(cells[column_no]) AS null_count, count(DISTINCT cells[column_no]) AS distinct_count,
       fsum(try_cast(cells[column_no] AS DOUBLE)) FILTER (stored_type IN ('bigint', 'double')) AS total
FROM kinds LEFT JOIN stored USING (table_name) GROUP BY 1, 2, 3, 4
"""


def job_daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline against an empty store and return each table's task, task state and row count."""
    reader = DumpReader(spark, data_dir)
    store = Store.scratch(spark)
    sources = DailySources(
        reader.shop,
        lambda: reader.spread("weather_responses"),
        lambda: reader.raw("contacts"),
    )
    task_states = run_daily_pipeline(store, datetime.now(UTC).date(), sources)

    snapshot = store.snapshot()
    empty_df = create_local_dataframe(spark, [], "nothing int")
    return union_by_name(
        (snapshot.read(table) if table in snapshot else empty_df).agg(
            F.lit(table).alias("table_name"),
            F.lit(task).alias("task"),
            F.lit(task_states[task]).alias("task_state"),
            F.count("*").alias("stored_rows"),
        )
        for task, tables in TASK_TABLES.items()
        for table in tables
    )


def _key_metrics_sql(name: str) -> str:
    return f"SELECT '{name}', 'shop', count(*), count(*) FILTER ({valid_ids(DATASETS[name].key[0])}) FROM shop_{name}"


JOB_DAILY_RUN_SQL = f"""
WITH {SHOP_CTES}, {READINGS_CTE},
figures(table_name, task, n, sound) AS (
    {union_over(SHOP_DATASETS, _key_metrics_sql)}
    UNION ALL SELECT 'weather_data', 'weather', count(*), count(*) FROM readings
    UNION ALL SELECT 'contacts', 'contacts', count(*), count(*) FILTER (email LIKE '%@%') FROM customer_contacts
),
sources AS (SELECT *, bool_and(10 * sound >= 7 * n) OVER (PARTITION BY task) AS ok FROM figures)
SELECT table_name, task, if(ok, 'success', 'failed') AS task_state, if(ok, n, 0) AS stored_rows FROM sources
UNION ALL
SELECT 'quality_report', 'report', if(bool_and(ok), 'success', 'upstream_failed'), if(bool_and(ok), 2, 0)
FROM sources
"""
