"""Process a backlog of uploads: validate all files in one pass and publish the latest accepted upload."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillgate.datasets import ORDERS, SHOP_DATASETS
from tillgate.functions.numbers import fingerprint, zero_if_null
from tillgate.functions.times import parse_shop_time
from tillgate.jobs.error_log import append_failures
from tillgate.jobs.loading import FAILED, PASSED, SCHEMA_ERROR
from tillgate.operators.frames import any_of, evaluate_once
from tillgate.operators.ranking import latest_per_key
from tillgate.quality.cleaning import (
    OCCURRENCE_COUNT_COLUMN,
    TIMESTAMP_NAME_KEYWORDS,
    parse_then_drop_copies,
)
from tillgate.quality.rules import PASS_THRESHOLD, quality_score
from tillgate.quality.verdicts import (
    format_issues,
    format_score,
    with_validation_result,
)
from tillgate.session import materialize
from tillgate.sources.csv_files import with_declared_types
from tillgate.sources.store import Store
from tillgate.sources.uploads import field_at, parse_records, parse_table, with_header

log = logging.getLogger(__name__)

UPLOAD_REPORT = "upload_report"
GATE_AUDIT = "gate_audit"

_FILE_KEY = ["load_id", "dataset", "file_id"]
_ARRIVAL_ORDER_COLUMNS = ["uploaded_at", "file_id"]


def process_upload_queue(store: Store, files: DataFrame) -> DataFrame:
    """Atomically write the report on all complete uploads and the four tables of the live upload, if any."""
    report = validate_uploads(files)
    # At most one upload is live, so at most four ids and four headers are collected to the driver.
    live_ids = [
        row.file_id for row in report.filter("is_live").select("file_id").collect()
    ]
    tables = {UPLOAD_REPORT: report}
    if live_ids:
        live_files = materialize(
            files.filter(F.col("file_id").isin(live_ids)).repartition(len(live_ids))
        )
        for name, header in (
            with_header(live_files).select("dataset", "header").collect()
        ):
            dataset = SHOP_DATASETS[name]
            raw_df = parse_table(
                live_files.filter(F.col("dataset") == name), dataset, header
            )
            tables[name] = with_declared_types(
                parse_then_drop_copies(dataset, raw_df).drop(OCCURRENCE_COUNT_COLUMN),
                dataset,
            )
    else:
        log.warning("No upload passed; the shop tables stay as they are.")
    store.replace(tables)
    return store.read(UPLOAD_REPORT)


def log_rejected_files(store: Store, files: DataFrame) -> int:
    """Append rejected files to the error log, skipping those already logged, and return the number of new entries."""
    rejected_files = score_files(files).filter(F.col("status") != PASSED)
    status_text = F.concat_ws(" with ", "status", format_score(F.col("score")))
    message = F.format_string(
        "File %d of upload %d: %s. Issues: %s.",
        "file_id",
        "load_id",
        status_text,
        format_issues(F.col("issues")),
    )
    failures = (
        files.select("file_id", "uploaded_at")
        .join(rejected_files, "file_id")
        .select(
            F.lit(None).cast("bigint").alias("attempt_id"),
            F.lit("uploads").alias("dag_id"),
            F.col("dataset").alias("task_id"),
            F.col("uploaded_at").alias("execution_date"),
            message.alias("error_text"),
        )
    )
    with store.transaction() as txn:
        return append_failures(txn, failures)


def audit_gate(store: Store, files: DataFrame, responses: DataFrame) -> DataFrame:
    """Compare the model's recorded scores with full-file validation, write the audit and return the stored table.

    The latest file per upload and dataset gets a ``finding``: ``missed`` if it is invalid but its lowest score passed,
    ``false_alarm`` if it is valid but that score failed, ``unjudged`` if it has no score, and ``agreed`` otherwise.
    """
    model_scores = (
        with_validation_result(responses)
        .groupBy("load_id", "dataset")
        .agg(F.min("score").alias("model_score"))
    )
    file_passed = F.col("status") == PASSED
    model_passed = F.col("model_score") >= PASS_THRESHOLD
    finding = (
        F.when(model_passed.isNull(), "unjudged")
        .when(model_passed == file_passed, "agreed")
        .when(model_passed, "missed")
        .otherwise("false_alarm")
    )
    scored_files = _score_latest_files(files).join(
        model_scores, ["load_id", "dataset"], "left"
    )
    audit = scored_files.select(
        *_FILE_KEY,
        file_passed.alias("file_passed"),
        "model_score",
        finding.alias("finding"),
    )
    store.replace({GATE_AUDIT: audit})
    return store.read(GATE_AUDIT)


def validate_uploads(files: DataFrame) -> DataFrame:
    """Return metrics and status for the latest file per dataset in each upload that has all four datasets.

    An upload is ``accepted`` if all four files pass. ``is_live`` marks the accepted upload with the latest file.
    """
    shop_files = files.filter(F.col("dataset").isin(*SHOP_DATASETS))
    upload_window = Window.partitionBy("load_id")
    complete_uploads = materialize(
        _score_latest_files(shop_files)
        .withColumns(
            {
                "datasets": F.count("*").over(upload_window),
                "accepted": F.bool_and(F.col("status") == PASSED).over(upload_window),
            }
        )
        .filter(F.col("datasets") == len(SHOP_DATASETS))
    )
    live_load_id = (
        complete_uploads.filter("accepted")
        .agg(F.max_by("load_id", F.struct(*_ARRIVAL_ORDER_COLUMNS)))
        .scalar()
    )
    return complete_uploads.withColumn(
        "is_live", F.col("load_id").eqNullSafe(live_load_id)
    ).drop("uploaded_at", "datasets")


def score_files(files: DataFrame) -> DataFrame:
    """Count each file's rows after cleaning and score the file by the share of rows with all required values."""
    is_data = F.col("is_data")
    has_required_columns = F.size("missing") == 0
    row_count = F.count_if(is_data)
    complete_count = F.count_if(is_data & F.col("is_complete"))
    score = zero_if_null(quality_score(complete_count, row_count))
    row_issues = F.array_compact(
        F.array(F.when(complete_count < row_count, "missing_value"))
    )
    header_issues = F.transform(
        "missing", lambda name: F.concat(F.lit("missing column "), name)
    )
    return (
        _deduplicate_records(files)
        .groupBy(*_FILE_KEY, "missing")
        .agg(
            F.when(has_required_columns, row_count).alias("rows_kept"),
            F.when(has_required_columns, F.sum(F.col("count") - 1)).alias(
                "dupes_removed"
            ),
            F.when(has_required_columns, score).alias("score"),
            F.when(~has_required_columns, SCHEMA_ERROR)
            .when(score >= PASS_THRESHOLD, PASSED)
            .otherwise(FAILED)
            .alias("status"),
            F.when(has_required_columns, row_issues)
            .otherwise(header_issues)
            .alias("issues"),
        )
        .drop("missing")
    )


def _score_latest_files(files: DataFrame) -> DataFrame:
    latest_files = latest_per_key(
        files.select(*_FILE_KEY, "uploaded_at"),
        ["load_id", "dataset"],
        _ARRIVAL_ORDER_COLUMNS,
    )
    return latest_files.join(score_files(files), _FILE_KEY)


def _deduplicate_records(files: DataFrame) -> DataFrame:
    """Parse timestamps and count occurrences of each record per file, shuffling hashes instead of full records."""
    header = F.col("header")

    def get_column_role(name: Column, index: Column) -> Column:
        is_timestamp = (F.col("dataset") == ORDERS.name) & any_of(
            name.contains(keyword) for keyword in TIMESTAMP_NAME_KEYWORDS
        )
        return (
            F.when(F.array_position(header, name) <= index, "repeat")
            .when(is_timestamp, "time")
            .otherwise("text")
        )

    def clean_field(role: Column, index: Column) -> Column:
        should_keep = (role == "text") | (
            (role == "time") & parse_shop_time(F.get("fields", index)).isNotNull()
        )
        return F.when(should_keep, field_at(index))

    files_with_header = evaluate_once(
        with_header(files),
        roles=F.transform(header, get_column_role),
        required_at=F.transform(
            "required", lambda name: F.array_position(header, name).cast("int") - 1
        ),
    )
    # Keep the header record so files with no data rows still appear in the result. It is excluded from row counts.
    records = evaluate_once(
        parse_records(files_with_header, keep_header=True),
        values=F.transform("roles", clean_field),
    )
    is_complete = F.forall(
        "required_at", lambda index: F.get("values", index).isNotNull()
    )
    return records.groupBy(
        *_FILE_KEY,
        "missing",
        (F.col("record_no") > 0).alias("is_data"),
        is_complete.alias("is_complete"),
        fingerprint("values"),
    ).count()
