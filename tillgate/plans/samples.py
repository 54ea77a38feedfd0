"""Plans for drawing validation samples and injecting defects to test validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillgate.jobs.generated_contacts import publish_generated_contacts
from tillgate.operators.frames import union_by_name
from tillgate.operators.sampling import head, stratified_sample, tail
from tillgate.quality import defects
from tillgate.sources.dumps import DumpReader
from tillgate.sources.store import Store

_NUMBERED_CONTACTS = """
SELECT *, count(*) OVER () AS n,
       row_number() OVER (ORDER BY customer_id NULLS FIRST, name NULLS FIRST, email NULLS FIRST, city NULLS FIRST)
           AS place
FROM customer_contacts
"""


def sample_head_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five and last twenty contacts, ordered by all columns."""
    contacts = DumpReader(spark, data_dir).raw("contacts")
    samples = {
        "head": head(contacts, contacts.columns, 5),
        "tail": tail(contacts, contacts.columns, 20),
    }
    return union_by_name(
        df.select(F.lit(side).alias("side"), "*") for side, df in samples.items()
    )


SAMPLE_HEAD_TAIL_SQL = f"""
WITH numbered AS ({_NUMBERED_CONTACTS})
SELECT 'head' AS side, place::INT AS position, * EXCLUDE (n, place) FROM numbered WHERE place <= 5
UNION ALL
SELECT 'tail', (place - greatest(n - 20, 0))::INT, * EXCLUDE (n, place) FROM numbered WHERE place > n - 20
"""


def stratified_validation_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample twenty random orders per status so that rare statuses are represented."""
    return stratified_sample(
        DumpReader(spark, data_dir).raw("orders"),
        "order_status",
        "order_id",
        size=20,
        seed=42,
    )


def inject_invalid_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contacts with the ``@`` removed from about 5% of emails."""
    return defects.corrupt_emails(DumpReader(spark, data_dir).raw("contacts"))


def inject_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contacts with the first ten rows duplicated."""
    contacts = DumpReader(spark, data_dir).raw("contacts")
    return defects.repeat_first_rows(contacts, contacts.columns)


INJECT_DUPLICATES_SQL = f"""
SELECT *, false AS is_copy FROM customer_contacts
UNION ALL
SELECT * EXCLUDE (n, place), true FROM ({_NUMBERED_CONTACTS}) WHERE n > 10 AND place <= 10
"""


def inject_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the contacts, then inject and flag invalid emails and duplicate rows."""
    key_columns = ["customer_id", "name", "original_email", "city"]
    corrupted_df = defects.corrupt_emails(
        DumpReader(spark, data_dir).distinct("contacts")
    )
    return defects.repeat_first_rows(corrupted_df, key_columns).select(
        *key_columns, "is_copy", "email", "corrupted"
    )


def job_dirty_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic contacts with defects and publish them if the tail sample passes the quality gate."""
    result = publish_generated_contacts(
        Store.scratch(spark), DumpReader(spark, data_dir).raw("contacts").count()
    )
    return result.rows.withColumn("published", F.lit(result.report.published))
