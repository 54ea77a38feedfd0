"""Deduplicate a stream, regardless of how late or how often duplicates arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Each key is partially deduplicated across this many salt buckets before the final pass in a single task.
_SALT_BUCKETS = 256


def deduplicate_stream(stream: DataFrame, key_column: str) -> DataFrame:
    """Emit one row per value of ``key_column``, in the micro-batch where that value first appears.

    Streaming ``dropDuplicates`` does no partial aggregation before its shuffle, so on its own it would send all
    duplicates of a key to one task. To avoid that skew it runs twice, first with a salted key.
    """
    salted_df = stream.withColumn("_salt", F.spark_partition_id() % _SALT_BUCKETS)
    return (
        salted_df.dropDuplicates([key_column, "_salt"])
        .drop("_salt")
        .dropDuplicates([key_column])
    )
