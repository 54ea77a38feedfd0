"""Cross-column and cross-table integrity checks for defects that row sampling would miss."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillgate.datasets import (
    APPROVED_AT,
    DELIVERED_AT,
    ITEMS,
    PURCHASED_AT,
    SHIPPED_AT,
    SHIPPING_LIMIT,
)
from tillgate.functions.numbers import zero_if_null
from tillgate.functions.times import get_shop_timestamp
from tillgate.operators.frames import evaluate_once, union_by_name
from tillgate.operators.joins import skew_join
from tillgate.quality.rules import standard_rules

# Dataset pairs that reports join, grouped by join key.
FOREIGN_KEYS = {
    "customer_id": [("orders", "customers")],
    "order_id": [("items", "orders"), ("payments", "orders")],
}


def referential_integrity(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows an inner join would match or silently drop, for each relationship and direction."""
    return union_by_name(
        _check_foreign_keys(tables, join_key, pairs)
        for join_key, pairs in FOREIGN_KEYS.items()
    )


def find_timeline_anomalies(orders: DataFrame) -> DataFrame:
    """Find inconsistent timestamps and statuses, counting the distinct rows per order and anomaly."""
    timestamps = {
        f"_{name}": get_shop_timestamp(orders, name)
        for name in (PURCHASED_AT, APPROVED_AT, SHIPPED_AT, DELIVERED_AT)
    }
    purchased_at, approved_at, shipped_at, delivered_at = map(F.col, timestamps)
    is_delivered = F.col("order_status").eqNullSafe("delivered")
    anomalies = _matching_condition_names(
        {
            "approved_before_purchase": approved_at < purchased_at,
            "shipped_before_approval": shipped_at < approved_at,
            "delivered_before_shipping": delivered_at < shipped_at,
            "delivered_before_purchase": delivered_at < purchased_at,
            "delivered_without_time": is_delivered & delivered_at.isNull(),
            "time_without_delivered": ~is_delivered & delivered_at.isNotNull(),
        }
    )
    # The explode drops valid rows before deduplication, so only the few invalid rows are shuffled.
    invalid_orders = (
        orders.filter(F.col("order_id").isNotNull())
        .withColumns(timestamps)
        .withColumn("anomaly", F.explode(anomalies))
    )
    return (
        invalid_orders.drop(*timestamps)
        .distinct()
        .groupBy("order_id", "anomaly")
        .agg(F.count("*").alias("row_count"))
    )


def with_quarantine_reasons(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Add each order line's quarantine ``reasons`` as a sorted, comma-separated string (empty if none)."""
    known_orders = (
        orders.select("order_id").distinct().withColumn("_known", F.lit(True))
    )
    reasons = _matching_condition_names(
        {
            **standard_rules()(ITEMS, items),
            "bad_time": F.col(SHIPPING_LIMIT).isNotNull()
            & get_shop_timestamp(items, SHIPPING_LIMIT).isNull(),
            "missing_value": F.col("order_item_id").isNull(),
            "unknown_order": F.col("order_id").isNotNull() & F.col("_known").isNull(),
        }
    )
    return evaluate_once(
        skew_join(items, known_orders, "order_id", "left"),
        reasons=F.array_join(reasons, ","),
    ).drop("_known")


def _matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    return F.array_compact(
        F.array(*(F.when(conditions[name], name) for name in sorted(conditions)))
    )


def _check_foreign_keys(
    tables: Mapping[str, DataFrame], join_key: str, pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Check each dataset pair in both directions from one set of per-key row counts, without a join."""
    dataset_names = list(dict.fromkeys(name for pair in pairs for name in pair))
    key_occurrences = union_by_name(
        tables[name].select(join_key, F.lit(True).alias(name)) for name in dataset_names
    )
    key_counts = key_occurrences.groupBy(join_key).agg(
        *(F.count(name).alias(name) for name in dataset_names)
    )

    def build_join_metrics(source: str, target: str) -> Column:
        def count_rows_where(condition: Column) -> Column:
            return zero_if_null(F.sum(F.when(condition, F.col(source))))

        has_key = F.col(join_key).isNotNull()
        is_orphan = has_key & (F.col(source) > 0) & (F.col(target) == 0)
        return F.struct(
            F.lit(source).alias("from_dataset"),
            F.lit(target).alias("to_dataset"),
            zero_if_null(F.sum(source)).alias("total_rows"),
            count_rows_where(~has_key).alias("null_keys"),
            count_rows_where(is_orphan).alias("orphan_rows"),
            F.count_if(is_orphan).alias("orphan_keys"),
            count_rows_where(has_key & (F.col(target) > 0)).alias("matched_rows"),
        )

    join_metrics = [
        build_join_metrics(*direction)
        for pair in pairs
        for direction in (pair, pair[::-1])
    ]
    return key_counts.agg(F.array(*join_metrics).alias("directions")).select(
        F.inline("directions")
    )
