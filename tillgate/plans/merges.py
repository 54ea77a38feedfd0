"""Plans for merging incremental order exports into the orders table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillgate.datasets import ORDER_UPDATE_SCHEMA, ORDERS
from tillgate.jobs.order_merges import insert_new_orders, preview_changes, upsert_orders
from tillgate.plans.sql_parts import ORDER_COLUMNS, SHOP_CTES
from tillgate.session import new_scratch_path
from tillgate.sources.dumps import DumpReader
from tillgate.sources.store import Store
from tillgate.streaming.backfill import land_in_deliveries

LATEST_UPDATES_CTE = f"""
newest AS (
    SELECT {ORDER_COLUMNS}, update_id, exported_at FROM order_updates WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY exported_at DESC, update_id DESC) = 1
)"""

_CHANGE_PREDICATES = {
    name: f"n.{name} IS DISTINCT FROM s.{name}"
    for name in ORDERS.columns
    if name != "order_id"
}


def _create_store_with_orders(dumps: DumpReader) -> Store:
    store = Store.scratch(dumps.spark)
    store.replace({"orders": dumps.distinct("orders")})
    return store


def merge_orders_insert_ignore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the orders table, insert exported orders with new keys and return the table."""
    dumps = DumpReader(spark, data_dir)
    store = _create_store_with_orders(dumps)
    insert_new_orders(store, dumps.raw("order_updates"))
    return store.read("orders")


MERGE_ORDERS_INSERT_IGNORE_SQL = f"""
WITH {SHOP_CTES}
SELECT *, NULL::BIGINT AS update_id FROM shop_orders
UNION ALL
SELECT {ORDER_COLUMNS}, update_id FROM order_updates ANTI JOIN shop_orders USING (order_id)
WHERE order_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY update_id) = 1
"""


def merge_orders_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the orders table, upsert all landed updates after each of two batches and return the table."""
    dumps = DumpReader(spark, data_dir)
    landing_dir = new_scratch_path(spark, "updates")
    store = _create_store_with_orders(dumps)
    for _ in land_in_deliveries(
        dumps.raw("order_updates"), landing_dir, 2, ["batch_id"]
    ):
        upsert_orders(
            store,
            spark.read.schema(ORDER_UPDATE_SCHEMA).parquet(
                landing_dir, recursiveFileLookup=True
            ),
        )
    return store.read("orders")


MERGE_ORDERS_UPSERT_SQL = f"""
WITH {SHOP_CTES}, {LATEST_UPDATES_CTE}
SELECT * FROM newest UNION ALL SELECT *, NULL, NULL FROM shop_orders ANTI JOIN newest USING (order_id)
"""


def load_change_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview which orders the exports would insert or update, and which columns would change."""
    dumps = DumpReader(spark, data_dir)
    return preview_changes(dumps.raw("orders"), dumps.raw("order_updates"))


LOAD_CHANGE_PREVIEW_SQL = f"""
WITH {SHOP_CTES}, {LATEST_UPDATES_CTE}
SELECT n.order_id, update_id,
       CASE WHEN count(s.order_id) = 0 THEN 'new'
            WHEN bool_and({" OR ".join(_CHANGE_PREDICATES.values())}) THEN 'changed' ELSE 'unchanged' END AS change,
       CASE WHEN change = 'changed' THEN concat_ws(',',
           {", ".join(f"CASE WHEN bool_or({predicate}) THEN '{name}' END" for name, predicate in _CHANGE_PREDICATES.items())})
       END AS changed_columns,
       count(s.order_id) AS stored_versions
FROM newest n LEFT JOIN shop_orders s ON n.order_id = s.order_id GROUP BY 1, 2
"""
