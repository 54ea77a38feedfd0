"""DuckDB SQL fragments shared across query plans."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from tillgate.datasets import DATASETS, ORDERS, SHOP_DATASETS, TEXT
from tillgate.sources.dumps import DATASET_DUMPS


def time_of(text: str) -> str:
    pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
    matches_format = f"regexp_full_match({text}, '{pattern}') AND {text} >= '0001'"
    return f"(CASE WHEN {matches_format} THEN try_cast({text} AS TIMESTAMP) END)"


def as_double(decimal_expr: str) -> str:
    """Cast to DOUBLE via VARCHAR, which yields the nearest double for decimals of any precision."""
    return f"({decimal_expr})::VARCHAR::DOUBLE"


def valid_email(text: str) -> str:
    return rf"coalesce(regexp_matches({text}, '^[^@]+@[^@]+\.[^@]+'), false)"


def valid_ids(*id_exprs: str) -> str:
    return (
        "coalesce("
        + " AND ".join(
            f"regexp_full_match({expr}, '[0-9a-f]{{32}}')" for expr in id_exprs
        )
        + ", false)"
    )


def nullify_tokens(text: str) -> str:
    return f"(CASE WHEN {text} NOT IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'null') THEN {text} END)"


def json_number(value: str) -> str:
    return f"(CASE WHEN json_type({value}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN ({value})::DOUBLE END)"


def quality_score_sql(valid_count: str, total_count: str) -> str:
    return f"(CASE WHEN {total_count} > 0 THEN greatest(1, 10 * {valid_count} // {total_count}) END)::INT"


def union_over(names: Iterable[str], build_query: Callable[[str], str]) -> str:
    return "\nUNION ALL ".join(f"({build_query(name)})" for name in names)


def csv_round_trip_sql(dataset_name: str, table: str | None = None) -> str:
    """Build a subquery that simulates a CSV round trip by converting null tokens to nulls."""
    columns = DATASETS[dataset_name].columns.items()
    select_exprs = (
        f"{nullify_tokens(column)} AS {column}" if dtype == TEXT else column
        for column, dtype in columns
    )
    return f"(SELECT {', '.join(select_exprs)} FROM {table or DATASET_DUMPS[dataset_name]})"


ORDER_COLUMNS = ", ".join(ORDERS.columns)
PURCHASE_TIME = time_of("order_purchase_timestamp")
PURCHASE_MONTH = f"strftime({PURCHASE_TIME}, '%Y-%m')"

# CTEs for the deduplicated shop tables: shop_customers, shop_orders, shop_items and shop_payments.
SHOP_CTES = ", ".join(
    f"shop_{name} AS (SELECT DISTINCT * FROM {DATASET_DUMPS[name]})"
    for name in SHOP_DATASETS
)

# Predicates that a valid row must satisfy, keyed by dataset and standard rule.
VALIDITY_PREDICATES = {
    "customers": {
        "bad_id": valid_ids("customer_id", "customer_unique_id"),
        "bad_state": "coalesce(customer_state IN (SELECT state_code FROM state_codes), false)",
    },
    "orders": {
        "bad_id": valid_ids("order_id", "customer_id"),
        "missing_value": f"(order_status IS NOT NULL AND {PURCHASE_TIME} IS NOT NULL)",
    },
    "items": {
        "bad_amount": "coalesce(price BETWEEN 0 AND 10000 AND freight_value BETWEEN 0 AND 10000, false)",
        "bad_id": valid_ids("order_id", "product_id", "seller_id"),
    },
    "payments": {
        "bad_amount": "coalesce(payment_value BETWEEN 0 AND 10000, false)",
        "bad_id": valid_ids("order_id"),
    },
    "contacts": {"bad_email": valid_email("email")},
}

READINGS_CTE = f"""
readings AS MATERIALIZED (
    SELECT response_id,
           {json_number("doc->'$.latitude'")} AS latitude,
           {json_number("doc->'$.longitude'")} AS longitude,
           {json_number("doc->'$.current.temperature_2m'")} AS temperature_2m,
           {json_number("doc->'$.current.wind_speed_10m'")} AS wind_speed_10m,
           received_at AS ingested_at, body AS raw_json
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS doc FROM weather_responses WHERE status = 200)
    WHERE json_type(doc) = 'OBJECT'
)"""

CONTACT_REPORT_ROW = f"""
SELECT 'contacts' AS dataset, count(*) AS total_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customer_contacts)) AS duplicate_rows,
       count(*) FILTER (NOT {valid_email("email")}) AS invalid_emails, NULL::BIGINT AS null_states
FROM customer_contacts"""
