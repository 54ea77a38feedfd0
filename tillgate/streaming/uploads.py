"""Upload progress tracking, updated as files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillgate.datasets import SHOP_DATASETS
from tillgate.sources.store import Store, Transaction
from tillgate.streaming.runner import CATCH_UP, Pace, read_landing_stream, start

UPLOAD_PROGRESS = "upload_progress"

# Omit the file content column from the schema so it is never read.
_ARRIVAL_SCHEMA = "load_id bigint, dataset string, uploaded_at timestamp"


def upload_progress(files: DataFrame) -> DataFrame:
    """Return when each upload had all four datasets, or which are missing. Accepts a batch or streaming DataFrame."""
    arrival_times = {
        name: F.min(F.when(F.col("dataset") == name, F.col("uploaded_at")))
        for name in SHOP_DATASETS
    }
    missing_datasets = F.concat_ws(
        ",", *(F.when(ts.isNull(), name) for name, ts in arrival_times.items())
    )
    return (
        files.filter(F.col("dataset").isin(*SHOP_DATASETS))
        .groupBy("load_id")
        .agg(
            F.count("*").alias("files"),
            F.min("uploaded_at").alias("started_at"),
            F.when(missing_datasets == "", F.greatest(*arrival_times.values())).alias(
                "ready_at"
            ),
            missing_datasets.alias("missing_datasets"),
        )
    )


def stream_upload_progress(
    store: Store, folder: str, pace: Pace = CATCH_UP
) -> StreamingQuery:
    """Incrementally materialize :func:`upload_progress` as a table. Upload state never expires."""

    def upsert_batch(change: Transaction, batch_df: DataFrame) -> None:
        change.upsert(UPLOAD_PROGRESS, batch_df, ["load_id"])

    files = read_landing_stream(store.spark, folder, _ARRIVAL_SCHEMA, pace)
    return start(
        store, UPLOAD_PROGRESS, upload_progress(files), upsert_batch, pace, "update"
    )
