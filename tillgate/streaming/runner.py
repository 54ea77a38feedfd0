"""Helpers to stream from a landing folder and write each micro-batch to the store exactly once."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillgate.session import scoped_conf
from tillgate.sources.store import Store, Transaction

# Late data is always accepted, so state never expires and must be stored on disk rather than on the heap.
_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Pace:
    """Trigger, rate limit and state partitioning settings for a streaming query.

    Attributes:
        interval: Processing-time trigger interval, such as ``"1 minute"``. If unset, the query processes
            all available files and then stops.
        max_bytes: Maximum input size per micro-batch, which also bounds the work of any single task.
        state_partitions: Number of state store partitions. Defaults to the session's shuffle partitions.
            Spark fixes this number when the query first starts.
    """

    interval: str | None = None
    max_bytes: int | None = 16 * 2**30
    state_partitions: int | None = None


CATCH_UP = Pace()


def read_landing_stream(
    spark: SparkSession,
    folder: str,
    schema: str,
    pace: Pace,
    file_format: str = "parquet",
) -> DataFrame:
    """Read existing and new files under a landing folder as a streaming DataFrame."""
    reader = (
        spark.readStream.format(file_format)
        .schema(schema)
        .option("recursiveFileLookup", True)
    )
    # By default, Spark ignores files more than a week older than the newest file seen.
    reader = reader.option("maxFileAge", "36500d")
    return (
        reader.option("maxBytesPerTrigger", pace.max_bytes)
        if pace.max_bytes
        else reader
    ).load(str(folder))


def start(
    store: Store,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[Transaction, DataFrame], object],
    pace: Pace,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start or resume the streaming query ``name``, checkpointing under the store's root.

    Spark replays interrupted micro-batches. The batch id is committed in the same transaction as the batch's
    rows, so replaying a committed batch leaves the tables unchanged.
    """

    def write_batch_idempotently(batch_df: DataFrame, batch_id: int) -> None:
        query_id = store.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        # Stateful streams disable adaptive query execution (AQE), but the joins within a batch rely on it.
        with scoped_conf(
            batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        ), store.transaction() as change:
            last_commit = change.base.mark(name) or {"query": query_id, "batch": -1}
            if last_commit["query"] != query_id:
                raise RuntimeError(
                    f"Stream {name} has lost its checkpoint and would apply its input again."
                )
            if batch_id > last_commit["batch"]:
                process_batch(change, batch_df)
                change.mark(name, {"query": query_id, "batch": batch_id})
            else:
                # Spark only commits streaming state once the batch has been fully consumed.
                batch_df.write.format("noop").mode("append").save()

    writer = (
        stream_df.writeStream.foreachBatch(write_batch_idempotently)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint_path(store, name))
    )
    writer = (
        writer.trigger(processingTime=pace.interval)
        if pace.interval
        else writer.trigger(availableNow=True)
    )
    partition_conf = (
        {"spark.sql.shuffle.partitions": str(pace.state_partitions)}
        if pace.state_partitions
        else {}
    )
    with scoped_conf(store.spark, _STATE_CONF | partition_conf):
        return writer.start()


def checkpoint_path(store: Store, name: str) -> str:
    return f"{store.root}/streams/{store.full_name(name)}"
