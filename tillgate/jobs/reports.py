"""Reports and data marts, each computed from a single snapshot of the store."""

from __future__ import annotations

import logging
import re
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillgate.analytics import sales
from tillgate.datasets import CONTACTS, CUSTOMERS, SHOP_DATASETS, Dataset
from tillgate.jobs.weather import WEATHER_MART, build_weather_mart
from tillgate.operators.frames import union_by_name
from tillgate.quality.profile import quality_summary
from tillgate.session import materialize, run_concurrently
from tillgate.sources.csv_files import export_report
from tillgate.sources.store import MissingTableError, Snapshot, Store

log = logging.getLogger(__name__)

QUALITY_REPORT = "quality_report"
MART_PREFIX = "mart_"

# Spark error conditions for missing or corrupt files. Other errors do not indicate an unreadable table.
_UNREADABLE = re.compile(r"\[(PATH_NOT_FOUND|FAILED_READ_FILE)\b")


def write_quality_report(
    store: Store, path: str | None = None, contacts: str = CONTACTS.name
) -> DataFrame | None:
    """Profile the ``contacts`` and customers tables, store the report and export it as a single CSV file.

    Unreadable tables are skipped with a warning. If both are unreadable, nothing is written and None is
    returned. The export goes to the store's ``reports`` folder unless ``path`` is given.
    """
    snapshot = store.snapshot()
    datasets = {contacts: CONTACTS, CUSTOMERS.name: CUSTOMERS}
    profile_tasks = {
        table: partial(_summary_if_readable, snapshot, table, dataset)
        for table, dataset in datasets.items()
    }
    summaries = [
        summary
        for summary in run_concurrently(store.spark, profile_tasks).values()
        if summary is not None
    ]
    if not summaries:
        return None
    report = union_by_name(summaries)
    store.replace({QUALITY_REPORT: report})
    export_report(
        report, path or f"{store.root}/reports/{store.full_name(QUALITY_REPORT)}.csv"
    )
    return store.read(QUALITY_REPORT)


def write_summary_report(
    store: Store, path: str, limit: int = sales.DEFAULT_TOP_N
) -> bool:
    """Export the top states by delivered revenue as a single CSV file. Return False if the store does not exist."""
    snapshot = store.snapshot()
    if snapshot.version == 0:
        log.warning("There is no store at %s, so no summary was exported.", store.root)
        return False
    states = sales.top_states(
        *map(snapshot.read, ("customers", "orders", "payments")), limit
    )
    # Cast to decimal because doubles of ten million or more are written in scientific notation.
    export_report(
        states.withColumn(
            "total_revenue", F.col("total_revenue").cast("decimal(38,2)")
        ),
        path,
    )
    return True


def refresh_marts(store: Store) -> dict[str, int]:
    """Atomically rebuild the dashboard marts and return their row counts."""
    with store.transaction() as txn:
        snapshot = txn.base
        snapshot.require(*SHOP_DATASETS)
        customers, orders, items, payments = map(snapshot.read, SHOP_DATASETS)
        marts = {
            "states": sales.revenue_by_state(customers, orders, payments),
            "statuses": sales.order_status_counts(orders),
            "payment_types": sales.payment_type_summary(payments),
            "months": sales.monthly_orders_revenue(orders, payments),
            "top_sellers": sales.top_sellers(items),
            "kpis": sales.overview_kpis(customers, orders, items, payments),
        }
        tables = {MART_PREFIX + name: mart for name, mart in marts.items()}
        return txn.replace_all(tables | {WEATHER_MART: build_weather_mart(snapshot)})


def _summary_if_readable(
    snapshot: Snapshot, table: str, dataset: Dataset
) -> DataFrame | None:
    try:
        return materialize(quality_summary(dataset, snapshot.read(table)))
    except (MissingTableError, PySparkException, Py4JJavaError) as error:
        if not isinstance(error, MissingTableError) and not _UNREADABLE.search(
            str(error)
        ):
            raise
        log.warning("The quality report leaves out %s: %s", table, error)
        return None
