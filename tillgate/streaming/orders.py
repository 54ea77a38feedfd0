"""Structured Streaming queries over Parquet order exports."""

from __future__ import annotations

from datetime import UTC, datetime
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillgate.datasets import ORDER_UPDATE_SCHEMA, ORDERS
from tillgate.functions.numbers import fingerprint
from tillgate.jobs.error_log import ERROR_LOG, append_failures
from tillgate.jobs.loading import FAILED, PASSED
from tillgate.jobs.order_merges import VERSION_COLUMNS
from tillgate.operators.frames import any_of, union_by_name
from tillgate.operators.joins import skew_join
from tillgate.operators.ranking import with_share
from tillgate.quality.rules import PASS_THRESHOLD, Rules, quality_score, standard_rules
from tillgate.quality.verdicts import format_score
from tillgate.session import run_concurrently
from tillgate.sources.store import Snapshot, Store, Transaction
from tillgate.streaming.dedup import deduplicate_stream
from tillgate.streaming.runner import CATCH_UP, Pace, read_landing_stream, start

DISTINCT_ORDER_ROWS = "order_rows"
CURRENT_STATUS = "order_current_status"
STATUS_COUNTS = "order_status_counts"
BATCH_VALIDATION_RESULTS = "batch_verdicts"
PUBLISHED_UPDATES = "updates_published"
QUARANTINED_UPDATES = "updates_quarantine"


def stream_distinct_orders(
    store: Store, folder: str, pace: Pace = CATCH_UP
) -> StreamingQuery:
    """Deduplicate and append order rows, regardless of how late duplicates arrive."""

    def append_batch(change: Transaction, batch_df: DataFrame) -> None:
        change.append(DISTINCT_ORDER_ROWS, batch_df)

    orders = read_landing_stream(store.spark, folder, ORDER_UPDATE_SCHEMA, pace).select(
        *ORDERS.columns
    )
    deduplicated = deduplicate_stream(
        orders.withColumn("digest", fingerprint(*orders.columns)), "digest"
    )
    return start(
        store, DISTINCT_ORDER_ROWS, deduplicated.drop("digest"), append_batch, pace
    )


def stream_status_counts(
    store: Store, folder: str, pace: Pace = CATCH_UP
) -> StreamingQuery:
    """Maintain each order's current status, and the count and share of orders per status."""
    latest_status = (
        read_landing_stream(store.spark, folder, ORDER_UPDATE_SCHEMA, pace)
        .filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.max_by("order_status", F.struct(*VERSION_COLUMNS)).alias("order_status"))
    )
    return start(
        store, STATUS_COUNTS, latest_status, _update_status_counts, pace, "update"
    )


def stream_gated_batches(
    store: Store, folder: str, pace: Pace = CATCH_UP, rules: Rules | None = None
) -> StreamingQuery:
    """Publish export batches that pass validation; quarantine and log those that fail.

    An export batch must land atomically, in one file or folder. A backlog is processed in size-limited
    micro-batches, and one that ends partway through a folder reads the rest of its export batches from that folder.
    Rows that arrive after their batch was validated are quarantined, since they were not part of that validation.
    """
    source_dir = F.regexp_replace("_metadata.file_path", r"/[^/]*\z", "").alias(
        "delivery"
    )
    mtime = F.unix_seconds("_metadata.file_modification_time").alias("written")
    arrivals = read_landing_stream(
        store.spark, folder, ORDER_UPDATE_SCHEMA, pace
    ).select("batch_id", source_dir, mtime)
    return start(
        store,
        BATCH_VALIDATION_RESULTS,
        arrivals,
        partial(_validate_batches, rules or standard_rules()),
        pace,
    )


def _update_status_counts(change: Transaction, touched: DataFrame) -> None:
    """Upsert each updated order, decrementing the count for its previous status and incrementing the new one."""

    def to_count_deltas(orders: DataFrame, delta: int) -> DataFrame:
        return orders.select("order_status", F.lit(delta).alias("order_count"))

    touched = change.upsert(CURRENT_STATUS, touched, ["order_id"]).read()
    deltas = [to_count_deltas(touched, 1)]
    if STATUS_COUNTS in change.base:
        previous = skew_join(
            change.base.read(CURRENT_STATUS),
            touched.select("order_id"),
            "order_id",
            "semi",
        )
        deltas += [
            to_count_deltas(previous, -1),
            change.base.read(STATUS_COUNTS).drop("share"),
        ]
    counts = (
        union_by_name(deltas)
        .groupBy("order_status")
        .agg(F.sum("order_count").alias("order_count"))
    )
    change.replace(
        STATUS_COUNTS,
        with_share(counts.filter(F.col("order_count") > 0), "order_count"),
    )


def _validate_batches(rules: Rules, change: Transaction, arrivals: DataFrame) -> None:
    updates, in_range = _read_affected_batches(arrivals)
    valid_count = F.count_if(~any_of(rules(ORDERS, updates).values()))
    score = quality_score(valid_count, F.count("*"))
    batch_scores = updates.groupBy("batch_id").agg(
        F.count("*").alias("row_count"),
        valid_count.alias("clean_rows"),
        score.alias("score"),
        F.when(score >= PASS_THRESHOLD, PASSED).otherwise(FAILED).alias("status"),
        F.max("exported_at").alias("exported_at"),
    )
    # A redelivered batch keeps its original validation result, so this returns only new batches.
    new_results = change.append_new(
        BATCH_VALIDATION_RESULTS, batch_scores, ["batch_id"], in_range
    ).read()
    passed, failed = (
        new_results.filter(F.col("status") == status) for status in (PASSED, FAILED)
    )
    quarantined = union_by_name(
        [
            _filter_by_batches(failed, updates),
            *_find_late_rows(change.base, updates, in_range),
        ]
    )
    writes = {
        PUBLISHED_UPDATES: partial(
            change.append, PUBLISHED_UPDATES, _filter_by_batches(passed, updates)
        ),
        QUARANTINED_UPDATES: partial(change.append, QUARANTINED_UPDATES, quarantined),
        ERROR_LOG: partial(
            append_failures, change, _to_failure_records(failed), are_new=True
        ),
    }
    run_concurrently(change.store.spark, writes)


def _read_affected_batches(arrivals: DataFrame) -> tuple[DataFrame, Column]:
    """Return all distinct rows of the export batches in a micro-batch, and a range predicate on their ids.

    Batch ids increase over time, so the predicate lets scans of stored tables skip files from other days.
    """
    min_batch_id, max_batch_id, source_dirs, min_mtime = arrivals.agg(
        F.min("batch_id"),
        F.max("batch_id"),
        F.collect_set("delivery"),
        F.coalesce(F.min("written"), F.lit(1)),
    ).first()
    # Files are processed oldest first, so batches in older files have already been validated.
    options = {
        "modifiedAfter": f"{datetime.fromtimestamp(min_mtime - 1, UTC):%Y-%m-%dT%H:%M:%S}",
        "timeZone": "UTC",
    }
    reader = arrivals.sparkSession.read.schema(ORDER_UPDATE_SCHEMA).options(
        **options, recursiveFileLookup=True
    )
    in_range = F.col("batch_id").between(min_batch_id, max_batch_id)
    updates = reader.parquet(*map(unquote, source_dirs)).filter(in_range)
    return (
        _filter_by_batches(arrivals.select("batch_id").distinct(), updates).distinct(),
        in_range,
    )


def _filter_by_batches(batches: DataFrame, df: DataFrame) -> DataFrame:
    return skew_join(df, batches.select("batch_id"), "batch_id", "semi")


def _find_late_rows(
    snapshot: Snapshot, updates: DataFrame, in_range: Column
) -> list[DataFrame]:
    """Return new rows of previously validated batches. Stored rows are scanned only if such a batch reappears."""
    if BATCH_VALIDATION_RESULTS not in snapshot:
        return []
    validated_batches = snapshot.read(BATCH_VALIDATION_RESULTS).filter(in_range)
    if _filter_by_batches(
        validated_batches, updates.select("batch_id").distinct()
    ).isEmpty():
        return []
    existing = union_by_name(
        snapshot.read(table).filter(in_range)
        for table in (PUBLISHED_UPDATES, QUARANTINED_UPDATES)
    )
    return [
        _filter_by_batches(validated_batches, updates).join(
            existing, "update_id", "anti"
        )
    ]


def _to_failure_records(failed_batches: DataFrame) -> DataFrame:
    message = F.format_string(
        "Batch %d of dataset orders has score %s.",
        "batch_id",
        format_score(F.col("score")),
    )
    return failed_batches.select(
        F.lit(None).cast("bigint").alias("attempt_id"),
        F.lit("order_exports").alias("dag_id"),
        F.lit("gate").alias("task_id"),
        F.col("exported_at").alias("execution_date"),
        message.alias("error_text"),
    )
