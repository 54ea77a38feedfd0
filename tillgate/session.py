"""Session configuration, shared scratch storage and concurrent Spark actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

# Keep the last value of a duplicate key in a JSON object, as most parsers do.
ALLOW_DUPLICATE_KEYS_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}

DEFAULT_CONF = {
    **ALLOW_DUPLICATE_KEYS_CONF,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The default, INT96, has no statistics, which prevents data skipping on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Multi-table jobs generate more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing each column's call site costs several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # By default, partition discovery launches one task per directory.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

_PASS_CONF = {
    # Shuffle files are no longer needed once an intermediate table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Rows may hold entire documents, so a row count limit does not bound Python worker memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended config. The library also works with externally created sessions."""
    builder = SparkSession.builder.appName("tillgate").config(
        map={**DEFAULT_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same config but its own temporary views."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session


def build_count_pushdown_session(spark: SparkSession) -> SparkSession:
    """Like :func:`clone_session`, but with aggregate pushdown so full-table counts use Parquet footers."""
    session = clone_session(spark)
    # Aggregate pushdown requires DataSource V2, so remove Parquet from the V1 source list.
    v1_sources = spark.conf.get("spark.sql.sources.useV1SourceList").split(",")
    session.conf.set(
        "spark.sql.sources.useV1SourceList",
        ",".join(name for name in v1_sources if name.strip() != "parquet"),
    )
    session.conf.set("spark.sql.parquet.aggregatePushdown", "true")
    return session


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session without that setting falls back to a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="tillgate-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a reliable checkpoint that survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def write_intermediate_table(df: DataFrame) -> DataFrame:
    """Write an intermediate result to the shared directory and read it back.

    A checkpoint would keep the plan's size estimate. Every join multiplies estimates, so after a dozen iterations
    the estimate has millions of digits and planning stalls. A written table reports its actual size.
    """
    return _write_table(df, new_scratch_path(df.sparkSession, "pass"))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a writer like :func:`write_intermediate_table` that uses a new directory, deleted on exit."""
    scratch_dir = new_scratch_path(spark, "passes")
    try:
        yield lambda df: _write_table(df, f"{scratch_dir}/{uuid.uuid4().hex}")
    finally:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def _write_table(df: DataFrame, path: str) -> DataFrame:
    with scoped_conf(df.sparkSession, _PASS_CONF):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from Python rows as a local relation, so the optimizer knows its size."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


@contextmanager
def scoped_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply SQL settings within a ``with`` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession, actions: Mapping[str, Callable[[], T]]
) -> dict[str, T]:
    """Run independent actions concurrently so that straggler tasks do not leave the cluster idle.

    All actions finish before the first error, if any, is raised.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action))
            for name, action in actions.items()
        }
    return {name: future.result() for name, future in futures.items()}
