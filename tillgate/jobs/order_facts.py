"""Build a fact table with one row per order from the four source dumps, so reports cannot double-count amounts.

The dumps contain conflicting rows for the same key, which fan out in a plain join. One row is kept per key, and
rejected rows are written out with a reason. Published and rejected amounts reconcile with the source totals.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillgate.datasets import DELIVERED_AT, ORDER_TIMESTAMP_COLUMNS, PURCHASED_AT
from tillgate.functions.numbers import zero_if_null
from tillgate.functions.text import named
from tillgate.functions.times import get_shop_timestamp
from tillgate.operators.frames import count_true
from tillgate.operators.joins import skew_join
from tillgate.operators.ranking import top_n_per_group
from tillgate.session import scoped_conf, scratch_tables
from tillgate.sources.store import Store

ORDER_FACTS = "order_facts"

# Without this, AQE leaves a skewed key in a single task whenever splitting it would add a downstream shuffle.
_SKEW_JOIN_CONF = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}


def publish_order_facts(
    store: Store,
    customers: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    payments: DataFrame,
) -> dict[str, int]:
    """Atomically overwrite ``order_facts`` and the four ``*_set_aside`` tables, and return their row counts.

    Exact duplicates count once. Key conflicts resolve to the order row with the most valid timestamps and the
    customer row with the fewest nulls. Ties are broken by sorting on all columns ascending, nulls last.
    """
    valid_timestamp_count = count_true(
        get_shop_timestamp(orders, name).isNotNull() for name in ORDER_TIMESTAMP_COLUMNS
    )
    non_null_count = count_true(named(name).isNotNull() for name in customers.columns)
    with scratch_tables(store.spark) as checkpoint:
        deduped_orders, rejected_orders = _resolve_key_conflicts(
            orders, "order_id", valid_timestamp_count, checkpoint
        )
        deduped_customers, rejected_customers = _resolve_key_conflicts(
            customers, "customer_id", non_null_count, checkpoint
        )
        with scoped_conf(items.sparkSession, _SKEW_JOIN_CONF):
            item_totals = checkpoint(
                _aggregate_by_order(
                    items,
                    deduped_orders,
                    "line_count",
                    goods="price",
                    freight="freight_value",
                )
            )
            payment_totals = checkpoint(
                _aggregate_by_order(
                    payments, deduped_orders, "payment_count", paid="payment_value"
                )
            )
        return store.replace(
            {
                ORDER_FACTS: _build_order_facts(
                    deduped_customers,
                    deduped_orders,
                    _get_matched_totals(item_totals),
                    _get_matched_totals(payment_totals),
                ),
                "customers_set_aside": rejected_customers,
                "orders_set_aside": rejected_orders,
                "items_set_aside": _get_orphan_rows(item_totals),
                "payments_set_aside": _get_orphan_rows(payment_totals),
            }
        )


def _resolve_key_conflicts(
    df: DataFrame,
    key: str,
    priority: Column,
    checkpoint: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, DataFrame]:
    """Return the highest-priority row per key, and the remaining distinct rows with a reject reason.

    Rows with a unique key pass through, so only duplicate or null keys need resolving. These are found by counting
    key hashes, which are much smaller than rows. A hash collision only adds candidates; each key is ranked separately.
    """
    hashed_df = df.withColumn("_id_hash", F.xxhash64(key))
    is_duplicate_or_null = (F.count("*") > 1) | (F.count(key) == 0)
    candidate_hashes = checkpoint(
        hashed_df.groupBy("_id_hash")
        .agg(is_duplicate_or_null.alias("in_doubt"))
        .filter("in_doubt")
        .select("_id_hash")
    )
    candidates_df = checkpoint(
        skew_join(hashed_df, candidate_hashes, "_id_hash", "semi")
        .drop("_id_hash")
        .distinct()
    )
    deduped_df = checkpoint(_deduplicate_by_key(candidates_df, key, priority))
    unique_df = skew_join(hashed_df, candidate_hashes, "_id_hash", "anti").drop(
        "_id_hash"
    )
    return unique_df.union(deduped_df), _get_rejected_rows(
        candidates_df, deduped_df, key
    )


def _deduplicate_by_key(df: DataFrame, key: str, priority: Column) -> DataFrame:
    sort_order = [
        priority.desc(),
        *(named(name).asc_nulls_last() for name in df.columns),
    ]
    return top_n_per_group(df.dropna(subset=key), [key], sort_order, 1).drop("position")


def _get_rejected_rows(df: DataFrame, deduped_df: DataFrame, key: str) -> DataFrame:
    return _with_reject_reason(df.subtract(deduped_df), key, "conflicting_row")


def _aggregate_by_order(
    df: DataFrame, orders: DataFrame, count_alias: str, **sum_columns: str
) -> DataFrame:
    """Count and sum the distinct rows per order. Each row with no matching order is preserved in ``_orphan``.

    Unlike a lookup, a plain join leaves the rows partitioned by order, so the join, deduplication and aggregation
    share one shuffle. A second shuffle is needed only if Spark has to split a skewed order.
    """
    order_keys = orders.select("order_id", F.lit(True).alias("_known"))
    joined_df = df.join(_disable_broadcast(order_keys), "order_id", "left").distinct()
    orphan = F.when(F.col("_known").isNull(), F.struct(*map(named, df.columns)))
    return joined_df.groupBy("order_id", orphan.alias("_orphan")).agg(
        F.count("*").alias(count_alias),
        *(F.sum(column).alias(alias) for alias, column in sum_columns.items()),
    )


def _get_matched_totals(totals: DataFrame) -> DataFrame:
    return totals.filter(F.col("_orphan").isNull()).drop("_orphan")


def _get_orphan_rows(totals: DataFrame) -> DataFrame:
    return _with_reject_reason(
        totals.filter(F.col("_orphan").isNotNull()).select("_orphan.*"),
        "order_id",
        "unknown_order",
    )


def _with_reject_reason(df: DataFrame, key: str, reason: str) -> DataFrame:
    return df.withColumn(
        "reason", F.when(F.col(key).isNull(), "null_id").otherwise(reason)
    )


def _disable_broadcast(df: DataFrame) -> DataFrame:
    """Force a sort-merge join. Spark estimates size from compressed files and may broadcast an orders-sized table."""
    return df.hint("merge")


def _build_order_facts(
    customers: DataFrame,
    orders: DataFrame,
    item_totals: DataFrame,
    payment_totals: DataFrame,
) -> DataFrame:
    customer_dim = customers.select(
        "customer_id", "customer_unique_id", "customer_state"
    )
    return (
        skew_join(orders, _disable_broadcast(customer_dim), "customer_id", "left")
        .join(_disable_broadcast(item_totals), "order_id", "left")
        .join(_disable_broadcast(payment_totals), "order_id", "left")
        .select(
            "order_id",
            *customer_dim.columns,
            "order_status",
            get_shop_timestamp(orders, PURCHASED_AT).alias("purchased_at"),
            get_shop_timestamp(orders, DELIVERED_AT).alias("delivered_at"),
            *(
                zero_if_null(name).alias(name)
                for name in ("line_count", "payment_count")
            ),
            "goods",
            "freight",
            "paid",
        )
    )
