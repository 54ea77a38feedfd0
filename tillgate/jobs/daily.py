"""Daily pipeline: three independent ingestion tasks, followed by the quality report."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from tillgate.analytics.operations import FAILED, SUCCESS, UPSTREAM_FAILED
from tillgate.datasets import CONTACTS, SHOP_DATASETS
from tillgate.jobs.error_log import log_errors
from tillgate.jobs.generated_contacts import (
    GENERATED_CONTACTS,
    publish_generated_contacts,
)
from tillgate.jobs.loading import load_tables
from tillgate.jobs.reports import QUALITY_REPORT, write_quality_report
from tillgate.jobs.weather import WEATHER_LOG, append_responses, ingest_landed_responses
from tillgate.quality.cleaning import drop_copies_then_parse, keep_all
from tillgate.quality.gates import Gate, RuleGate
from tillgate.quality.rules import basic_rules
from tillgate.session import run_concurrently
from tillgate.sources.store import Store

log = logging.getLogger(__name__)

SCHEDULE = "daily_run"
TASK_TABLES = {
    "shop": tuple(SHOP_DATASETS),
    "weather": (WEATHER_LOG,),
    "contacts": (CONTACTS.name,),
    "report": (QUALITY_REPORT,),
}


@dataclass(frozen=True)
class DailySources:
    """Readers for the daily inputs. Each is called inside its task, so a missing input fails only that task.

    ``weather`` may also be a landing folder, which is ingested incrementally. If ``contacts`` is omitted, the task
    populates the generated contacts table, and the report profiles that table instead.
    """

    shop: Callable[[], Mapping[str, DataFrame]]
    weather: Callable[[], DataFrame] | str
    contacts: Callable[[], DataFrame] | None = None


def run_daily_pipeline(
    store: Store,
    run_date: date,
    sources: DailySources,
    *,
    gate: Gate | None = None,
    time_formats: Sequence[str] = (),
    report_path: str | None = None,
    schedule: str = SCHEDULE,
) -> dict[str, str]:
    """Run all tasks, log any failures, and return the state of each task.

    The report runs only if all three ingestion tasks succeed. Rerunning a date does not duplicate rows.
    """
    gate = gate or RuleGate(basic_rules)

    def load_shop() -> None:
        clean = partial(drop_copies_then_parse, other_formats=time_formats)
        load_tables(store, sources.shop(), clean, gate).raise_if_refused()

    def load_weather() -> None:
        if callable(sources.weather):
            append_responses(store, sources.weather())
        else:
            ingest_landed_responses(store, sources.weather)

    def load_contacts() -> None:
        if sources.contacts:
            load_tables(
                store, {CONTACTS.name: sources.contacts()}, keep_all, gate
            ).raise_if_refused()
        else:
            publish_generated_contacts(store, gate=gate).report.raise_if_refused()

    def run_tasks(tasks: Mapping[str, Callable[[], object]]) -> dict[str, str]:
        results = run_concurrently(
            store.spark,
            {name: partial(_try_run_task, name, task) for name, task in tasks.items()},
        )
        errors = {name: error for name, error in results.items() if error is not None}
        if errors:
            log_errors(store, schedule, run_date, errors)
        return {name: FAILED if name in errors else SUCCESS for name in tasks}

    states = run_tasks(
        {"shop": load_shop, "weather": load_weather, "contacts": load_contacts}
    )
    if FAILED in states.values():
        return states | {"report": UPSTREAM_FAILED}
    contacts_table = CONTACTS.name if sources.contacts else GENERATED_CONTACTS
    return states | run_tasks(
        {"report": partial(write_quality_report, store, report_path, contacts_table)}
    )


def _try_run_task(name: str, task: Callable[[], object]) -> Exception | None:
    try:
        task()
    except Exception as error:
        log.exception("Task %s failed.", name)
        return error
    return None
