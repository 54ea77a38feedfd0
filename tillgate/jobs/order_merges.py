"""Merge incremental order exports into the orders table, and preview the changes they would make.

An update is a full order row plus an ``update_id``, assigned on arrival, and the ``exported_at`` timestamp of
its export. Updates with a null order id are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillgate.datasets import ORDERS
from tillgate.functions.numbers import zero_if_null
from tillgate.operators.joins import skew_join
from tillgate.operators.ranking import latest_per_key, top_n_per_group
from tillgate.quality.cleaning import parse_timestamps
from tillgate.sources.store import Store

_MERGE_KEY = ["order_id"]
# Exports can arrive late, so versions are ordered by export time; arrival order only breaks ties.
VERSION_COLUMNS = ["exported_at", "update_id"]


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each order."""
    valid_updates = updates.dropna(subset=_MERGE_KEY).select(
        *ORDERS.columns, "update_id", "exported_at"
    )
    return latest_per_key(valid_updates, _MERGE_KEY, VERSION_COLUMNS)


def insert_new_orders(store: Store, updates: DataFrame) -> int:
    """Insert the first update received for each order not yet in the table, and return the number inserted."""
    first_updates = top_n_per_group(
        updates.dropna(subset=_MERGE_KEY), _MERGE_KEY, ["update_id"], 1
    ).select(*ORDERS.columns, "update_id")
    with store.transaction() as txn:
        if ORDERS.name in txn.base:
            first_updates = _align_timestamp_types(
                txn.base.read(ORDERS.name), first_updates
            )
        return txn.append_new(ORDERS.name, first_updates, _MERGE_KEY).count


def upsert_orders(store: Store, updates: DataFrame) -> int:
    """Upsert the latest update for each order and return the number of orders changed.

    Stored rows keep their version columns, so a late-arriving older update never overwrites them and run order
    does not matter. Rows loaded from a dump are treated as older than any update.
    """
    latest_updates = get_latest_updates(updates)
    with store.transaction() as txn:
        if ORDERS.name in txn.base:
            target_df = txn.base.read(ORDERS.name)
            latest_updates = _filter_newer_updates(
                target_df, _align_timestamp_types(target_df, latest_updates)
            )
        return txn.upsert(ORDERS.name, latest_updates, _MERGE_KEY).count


def preview_changes(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Classify each order's latest update as new, unchanged or changed, and list the changed columns."""
    compare_columns = [
        name
        for name in ORDERS.columns
        if name not in _MERGE_KEY and name in orders.columns
    ]
    incoming = _align_timestamp_types(orders, get_latest_updates(updates)).select(
        "order_id", "update_id", F.struct(*compare_columns).alias("incoming")
    )
    versions = skew_join(
        orders.select("order_id", *compare_columns).distinct(), incoming, _MERGE_KEY
    )
    differences = versions.groupBy("order_id").agg(
        F.count("*").alias("versions"),
        F.bool_or(F.struct(*compare_columns) == F.col("incoming")).alias("is_known"),
        *(
            F.bool_or(~F.col(name).eqNullSafe(F.col("incoming")[name])).alias(name)
            for name in compare_columns
        ),
    )
    is_unchanged = F.col("is_known")
    changed_columns = F.concat_ws(
        ",", *(F.when(F.col(name), name) for name in compare_columns)
    )
    return incoming.join(differences, "order_id", "left").select(
        "order_id",
        "update_id",
        F.when(is_unchanged, "unchanged")
        .when(~is_unchanged, "changed")
        .otherwise("new")
        .alias("change"),
        F.when(~is_unchanged, changed_columns).alias("changed_columns"),
        zero_if_null("versions").alias("stored_versions"),
    )


def _align_timestamp_types(target_df: DataFrame, updates: DataFrame) -> DataFrame:
    """Parse the columns that the target table stores as timestamps; leave those it stores as strings unchanged."""
    return parse_timestamps(
        updates, [name for name, dtype in target_df.dtypes if dtype == "timestamp_ntz"]
    )


def _filter_newer_updates(target_df: DataFrame, updates: DataFrame) -> DataFrame:
    if not set(VERSION_COLUMNS) <= set(target_df.columns):
        return updates
    applied_versions = target_df.dropna(subset=VERSION_COLUMNS).select(
        "order_id", F.struct(*VERSION_COLUMNS).alias("applied")
    )
    is_newer = F.col("applied").isNull() | (
        F.struct(*VERSION_COLUMNS) > F.col("applied")
    )
    return (
        updates.join(applied_versions, "order_id", "left")
        .filter(is_newer)
        .drop("applied")
    )
