"""Read a folder of raw Parquet dumps, with one ``<table>.parquet`` file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillgate import datasets

DATASET_DUMPS = {
    "customers": "raw_customers",
    "orders": "raw_orders",
    "items": "raw_order_items",
    "payments": "raw_payments",
    "contacts": "customer_contacts",
}

DUMP_SCHEMAS = {
    **{dump: datasets.DATASETS[name].schema for name, dump in DATASET_DUMPS.items()},
    "order_updates": datasets.ORDER_UPDATE_SCHEMA,
    "weather_responses": datasets.RESPONSE_SCHEMA,
    "upload_files": datasets.UPLOAD_SCHEMA,
    "scorer_replies": datasets.SCORER_REPLY_SCHEMA,
    "task_runs": datasets.TASK_RUN_SCHEMA,
    "state_codes": datasets.STATE_SCHEMA,
}


class DumpReader:
    """Reads dumps with their declared schemas, by table name or by dataset name."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def raw(self, name: str) -> DataFrame:
        """Read the raw table, including duplicates."""
        dump = DATASET_DUMPS.get(name, name)
        return self.spark.read.schema(DUMP_SCHEMAS[dump]).parquet(
            f"{self.folder}/{dump}.parquet"
        )

    def distinct(self, name: str) -> DataFrame:
        """Read the table and drop exact duplicates, as a load would."""
        return self.raw(name).distinct()

    def spread(self, name: str) -> DataFrame:
        """Read the table for expensive per-row work, repartitioning only if it has fewer partitions than cores."""
        df = self.raw(name)
        parallelism = self.spark.sparkContext.defaultParallelism
        return (
            df.repartition(parallelism)
            if df.rdd.getNumPartitions() < parallelism
            else df
        )

    def shop(self) -> dict[str, DataFrame]:
        """Read the four raw shop datasets."""
        return {name: self.raw(name) for name in datasets.SHOP_DATASETS}
