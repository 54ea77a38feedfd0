"""Plans for cleaning, profiling and validating the source dumps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillgate.datasets import (
    CONTACTS,
    CUSTOMERS,
    DATASETS,
    ORDER_TIMESTAMP_COLUMNS,
    ORDERS,
    SHOP_DATASETS,
    TEXT,
)
from tillgate.functions.text import is_valid_email
from tillgate.jobs.derived_tables import QUARANTINED_ITEMS, quarantine_items
from tillgate.operators.frames import union_by_name
from tillgate.plans import sql_parts
from tillgate.plans.sql_parts import (
    CONTACT_REPORT_ROW,
    SHOP_CTES,
    VALIDITY_PREDICATES,
    quality_score_sql,
    time_of,
    union_over,
)
from tillgate.quality import cleaning, integrity, matching, outliers, profile, rules
from tillgate.sources.dumps import DATASET_DUMPS, DumpReader
from tillgate.sources.store import Store


def dedup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order items with exact duplicates removed."""
    return DumpReader(spark, data_dir).distinct("items")


DEDUP_ROWS_SQL = "SELECT DISTINCT * FROM raw_order_items"


def coerce_timestamps_listed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean orders as the batch load does: deduplicate, then parse the five timestamp columns."""
    return cleaning.drop_copies_then_parse(
        ORDERS, DumpReader(spark, data_dir).raw("orders")
    ).drop(*cleaning.METADATA_COLUMNS)


COERCE_TIMESTAMPS_LISTED_SQL = f"""
WITH {SHOP_CTES} SELECT * REPLACE ({", ".join(f"{time_of(name)} AS {name}" for name in ORDER_TIMESTAMP_COLUMNS)}) FROM shop_orders
"""


def coerce_timestamps_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean orders as an upload does: parse timestamp columns detected by name, then deduplicate with counts."""
    cleaned_df = cleaning.parse_then_drop_copies(
        ORDERS, DumpReader(spark, data_dir).raw("orders")
    )
    return cleaned_df.withColumnRenamed(cleaning.OCCURRENCE_COUNT_COLUMN, "copies")


COERCE_TIMESTAMPS_BY_NAME_SQL = f"""
SELECT * REPLACE ({", ".join(f"{time_of(name)} AS {name}" for name in ORDER_TIMESTAMP_COLUMNS if "approved" not in name)}),
       count(*) AS copies
FROM raw_orders GROUP BY ALL
"""


def valid_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contact's email with a validity flag."""
    contacts = DumpReader(spark, data_dir).raw("contacts")
    return contacts.select(
        "customer_id", "email", is_valid_email(F.col("email")).alias("is_valid")
    )


VALID_EMAIL_SQL = f"SELECT customer_id, email, {sql_parts.valid_email('email')} AS is_valid FROM customer_contacts"


def count_invalid_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all contact rows and those with a missing or invalid email."""
    return valid_email(spark, data_dir).agg(
        F.count("*").alias("total_rows"),
        F.count_if(~F.col("is_valid")).alias("invalid_emails"),
    )


COUNT_INVALID_EMAILS_SQL = (
    f"SELECT total_rows, invalid_emails FROM ({CONTACT_REPORT_ROW})"
)


def count_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and duplicate rows in each dataset."""
    dumps = DumpReader(spark, data_dir)
    return profile.count_duplicates({name: dumps.raw(name) for name in DATASETS})


COUNT_DUPLICATE_ROWS_SQL = union_over(
    DATASETS,
    lambda name: f"""
    SELECT '{name}' AS dataset, count(*) AS total_rows,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {DATASET_DUMPS[name]})) AS duplicate_rows
    FROM {DATASET_DUMPS[name]}""",
)


def dedup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows kept and removed by deduplication in each shop dataset."""
    return profile.count_duplicates(DumpReader(spark, data_dir).shop()).select(
        "dataset",
        (F.col("total_rows") - F.col("duplicate_rows")).alias("rows_kept"),
        F.col("duplicate_rows").alias("dupes_removed"),
    )


DEDUP_AUDIT_SQL = f"""
SELECT dataset, total_rows - duplicate_rows AS rows_kept, duplicate_rows AS dupes_removed
FROM ({COUNT_DUPLICATE_ROWS_SQL}) WHERE dataset != 'contacts'
"""


def union_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the data quality summaries of the raw contacts and customers."""
    dumps = DumpReader(spark, data_dir)
    return union_by_name(
        profile.quality_summary(dataset, dumps.raw(dataset.name))
        for dataset in (CONTACTS, CUSTOMERS)
    )


UNION_REPORTS_SQL = f"""
WITH {SHOP_CTES} {CONTACT_REPORT_ROW}
UNION ALL
SELECT 'customers', count(*), count(*) - (SELECT count(*) FROM shop_customers), NULL,
       count(*) - count(customer_state)
FROM raw_customers
"""


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each shop column: null count, distinct count, top value frequency and string lengths."""
    return profile.column_profile(DumpReader(spark, data_dir).shop())


def _column_profile_sql(dataset_name: str, column: str) -> str:
    table = DATASET_DUMPS[dataset_name]
    length_expr = (
        f"length({column})"
        if DATASETS[dataset_name].columns[column] == TEXT
        else "NULL"
    )
    return f"""
    SELECT '{dataset_name}' AS dataset, '{column}' AS column_name, count(*) AS total_rows,
           count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
           (SELECT coalesce(max(n), 0) FROM (SELECT count({column}) AS n FROM {table} GROUP BY {column}))
               AS top_count,
           min({length_expr})::INT AS min_length, max({length_expr})::INT AS max_length
    FROM {table}"""


COLUMN_PROFILE_SQL = " UNION ALL ".join(
    _column_profile_sql(name, column)
    for name, dataset in SHOP_DATASETS.items()
    for column in dataset.columns
)


def count_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each shop column."""
    return profile.null_counts(DumpReader(spark, data_dir).shop())


COUNT_NULLS_SQL = f"SELECT dataset, column_name, null_count FROM ({COLUMN_PROFILE_SQL})"


def key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in each shop dataset, distinguishing exact duplicates from conflicting rows."""
    return profile.key_conflicts(DumpReader(spark, data_dir).shop())


KEY_CONFLICTS_SQL = union_over(
    SHOP_DATASETS,
    lambda name: f"""
    SELECT '{name}' AS dataset, {DATASETS[name].key[0]} AS key_id,
           {(*DATASETS[name].key, "NULL")[1]}::BIGINT AS key_no, sum(n)::BIGINT AS row_count,
           count(*) AS versions, row_count - versions AS surplus_copies, versions > 1 AS is_conflict
    FROM (SELECT *, count(*) AS n FROM {DATASET_DUMPS[name]} GROUP BY ALL)
    WHERE {" AND ".join(f"{column} IS NOT NULL" for column in DATASETS[name].key)}
    GROUP BY {", ".join(DATASETS[name].key)} HAVING row_count > 1""",
)


def referential_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that inner joins would drop, checking each foreign key relationship in both directions."""
    dumps = DumpReader(spark, data_dir)
    return integrity.referential_integrity(
        {name: dumps.distinct(name) for name in SHOP_DATASETS}
    )


REFERENTIAL_INTEGRITY_SQL = f"WITH {SHOP_CTES}" + " UNION ALL ".join(
    f"""
    SELECT '{source}' AS from_dataset, '{target}' AS to_dataset, count(*) AS total_rows,
           count(*) - count(s.{key}) AS null_keys, count(s.{key}) - count(t.{key}) AS orphan_rows,
           count(DISTINCT s.{key}) - count(DISTINCT t.{key}) AS orphan_keys, count(t.{key}) AS matched_rows
    FROM shop_{source} s LEFT JOIN (SELECT DISTINCT {key} FROM shop_{target}) t ON s.{key} = t.{key}"""
    for related_dataset, key in (
        ("customers", "customer_id"),
        ("items", "order_id"),
        ("payments", "order_id"),
    )
    for source, target in (("orders", related_dataset), (related_dataset, "orders"))
)


def score_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dataset's violation count per standard rule and its quality score."""
    dumps = DumpReader(spark, data_dir)
    standard_rules = rules.standard_rules(
        rules.list_state_codes(dumps.raw("state_codes"))
    )
    return rules.score_tables(
        {name: dumps.raw(name) for name in DATASETS}, standard_rules
    )


SCORE_RULES_SQL = union_over(
    DATASETS,
    lambda name: f"""
    SELECT '{name}' AS dataset, rule, broken_rows::BIGINT AS broken_rows, total_rows, clean_rows,
           {quality_score_sql("clean_rows", "total_rows")} AS score
    FROM (
        SELECT coalesce(sum(n), 0)::BIGINT AS total_rows, coalesce(sum(n - 1), 0) AS duplicate_row,
               {", ".join(f"coalesce(sum(n) FILTER (NOT {predicate}), 0) AS {rule}" for rule, predicate in VALIDITY_PREDICATES[name].items())},
               count(*) FILTER ({" AND ".join(VALIDITY_PREDICATES[name].values())}) AS clean_rows
        FROM (SELECT *, count(*) AS n FROM {DATASET_DUMPS[name]} GROUP BY ALL)
    ) UNPIVOT (broken_rows FOR rule IN (duplicate_row, {", ".join(VALIDITY_PREDICATES[name])}))""",
)


def quarantine_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the order items into clean and quarantine tables, and return the quarantined rows."""
    dumps = DumpReader(spark, data_dir)
    store = Store.scratch(spark)
    quarantine_items(store, dumps.distinct("items"), dumps.raw("orders"))
    return store.read(QUARANTINED_ITEMS)


QUARANTINE_BAD_ROWS_SQL = f"""
WITH {SHOP_CTES}
SELECT shop_items.*, concat_ws(',',
    CASE WHEN NOT {VALIDITY_PREDICATES["items"]["bad_amount"]} THEN 'bad_amount' END,
    CASE WHEN NOT {VALIDITY_PREDICATES["items"]["bad_id"]} THEN 'bad_id' END,
    CASE WHEN shipping_limit_date IS NOT NULL AND {time_of("shipping_limit_date")} IS NULL THEN 'bad_time' END,
    CASE WHEN order_item_id IS NULL THEN 'missing_value' END,
    CASE WHEN order_id IS NOT NULL AND known IS NULL THEN 'unknown_order' END) AS reasons
FROM shop_items LEFT JOIN (SELECT DISTINCT order_id AS known FROM raw_orders) ON order_id = known
WHERE reasons != ''
"""


def order_timeline_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose timestamps are out of sequence or inconsistent with their status."""
    return integrity.find_timeline_anomalies(DumpReader(spark, data_dir).raw("orders"))


ORDER_TIMELINE_ANOMALIES_SQL = f"""
SELECT order_id, anomaly, count(*) AS row_count
FROM (
    SELECT order_id, order_approved_at < order_purchase_timestamp AS approved_before_purchase,
           order_delivered_carrier_date < order_approved_at AS shipped_before_approval,
           order_delivered_customer_date < order_delivered_carrier_date AS delivered_before_shipping,
           order_delivered_customer_date < order_purchase_timestamp AS delivered_before_purchase,
           order_status = 'delivered' AND order_delivered_customer_date IS NULL AS delivered_without_time,
           order_status IS DISTINCT FROM 'delivered' AND order_delivered_customer_date IS NOT NULL
               AS time_without_delivered
    FROM ({COERCE_TIMESTAMPS_LISTED_SQL})
) UNPIVOT (holds FOR anomaly IN (COLUMNS(* EXCLUDE (order_id))))
WHERE holds AND order_id IS NOT NULL GROUP BY 1, 2
"""


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order items whose price is an outlier for their product, using median absolute deviation."""
    return outliers.find_price_outliers(DumpReader(spark, data_dir).raw("items"))


PRICE_OUTLIERS_SQL = f"""
WITH {SHOP_CTES},
lines AS (
    SELECT *, round(price::DOUBLE * 100) AS cents, median(cents) OVER (PARTITION BY product_id) AS middle
    FROM shop_items WHERE product_id IS NOT NULL AND price IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY product_id) >= 10
)
SELECT order_id, order_item_id, product_id, price, middle / 100 AS median_price, usual / 100 AS median_deviation
FROM (SELECT *, abs(cents - middle) AS gap, median(gap) OVER (PARTITION BY product_id) AS usual FROM lines)
WHERE gap > 5 * usual AND gap > 100
"""


def payment_bounds_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outlier bounds for payment values by payment type and installment count."""
    return outliers.payment_bounds(DumpReader(spark, data_dir).distinct("payments"))


def standardize_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each city spelling to its canonical name."""
    return matching.build_city_mapping(
        DumpReader(spark, data_dir).distinct("customers")
    )


STANDARDIZE_CITIES_SQL = rf"""
WITH {SHOP_CTES},
spellings AS (
    SELECT customer_state, customer_city, count(*) AS customers,
           trim(regexp_replace(lower(strip_accents(customer_city)), '[ \t\r\n]+', ' ', 'g'), ' ') AS city_key
    FROM shop_customers WHERE customer_city IS NOT NULL GROUP BY 1, 2
)
SELECT *, first(customer_city) OVER (PARTITION BY customer_state, city_key ORDER BY customers DESC, customer_city)
           AS standard_city
FROM spellings
"""


def near_duplicate_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of contact IDs in the same city whose names are within an edit distance of two."""
    return matching.find_near_duplicate_contacts(
        DumpReader(spark, data_dir).raw("contacts")
    )


def contact_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group contact IDs into identity clusters linked by shared email addresses."""
    return matching.resolve_identities(DumpReader(spark, data_dir).raw("contacts"))


CONTACT_IDENTITY_CLUSTERS_SQL = f"""
WITH RECURSIVE
holders AS (
    SELECT customer_id, trim(lower(email), ' ') AS address FROM customer_contacts
    WHERE customer_id IS NOT NULL AND {sql_parts.valid_email("address")}
    GROUP BY 1, 2 QUALIFY count(*) OVER (PARTITION BY address) <= 5
),
links AS (SELECT a.customer_id AS here, b.customer_id AS there FROM holders a JOIN holders b USING (address)),
reach(customer_id, other) AS (
    SELECT customer_id, customer_id FROM customer_contacts WHERE customer_id IS NOT NULL
    UNION
    SELECT customer_id, there FROM reach JOIN links ON other = here
)
SELECT customer_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY 1
"""
