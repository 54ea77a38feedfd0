"""Backfill a stream from a table, so that historical and live data use the same code path."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillgate.functions.numbers import deterministic_uniform
from tillgate.functions.times import JSON_TIMESTAMP_OPTIONS
from tillgate.sources.files import FileSystemClient


def land_in_deliveries(
    df: DataFrame,
    folder: str,
    num_batches: int,
    key_columns: Sequence[str],
    file_format: str = "parquet",
) -> Iterator[int]:
    """Deliver all rows to a stream's landing folder in batches, yielding each batch's number after it lands.

    Rows with the same ``key_columns`` values arrive in the same batch. The table is written once to a
    sibling staging folder, and each batch is then moved into place with an atomic rename.
    """
    fs = FileSystemClient(df.sparkSession)
    backfill_id = uuid.uuid4().hex
    folder = str(folder).rstrip("/")
    staging_path = f"{folder}-waiting-{backfill_id}"
    batch_column = F.floor(deterministic_uniform(0, *key_columns) * num_batches)
    writer = (
        df.withColumn("delivery", batch_column)
        .write.partitionBy("delivery")
        .format(file_format)
    )
    writer.options(**(JSON_TIMESTAMP_OPTIONS if file_format == "json" else {})).save(
        staging_path
    )

    fs.make_folder(folder)
    for batch_no in range(num_batches):
        partition_path = f"{staging_path}/delivery={batch_no}"
        if not fs.exists(partition_path):
            # Write empty batches too, so that a stream creates its tables even if it receives no rows.
            df.limit(0).write.format(file_format).save(partition_path)
        fs.rename(partition_path, f"{folder}/{backfill_id}-{batch_no}")
        yield batch_no
