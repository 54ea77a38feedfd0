"""Append-only audit table of pipeline failures.

Each entry's ``id`` is a hash of its contents, so no sequence is needed and logging is idempotent.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillgate.analytics.operations import FAILED
from tillgate.functions.numbers import fingerprint
from tillgate.jobs.loading import LoadRefusedError
from tillgate.session import create_local_dataframe
from tillgate.sources.store import Store, Transaction

ERROR_LOG = "pipeline_errors"
# Placeholder for failures with a null error message.
NO_MESSAGE = "None"

_FAILURE_SCHEMA = "attempt_id bigint, dag_id string, task_id string, execution_date timestamp, error_text string"


def append_failures(
    change: Transaction, failures: DataFrame, *, are_new: bool = False
) -> int:
    """Log failures within an existing transaction and return the number of new entries.

    ``failures`` must have the columns ``attempt_id``, ``dag_id``, ``task_id``, ``execution_date`` and ``error_text``.
    Set ``are_new`` to skip scanning the log for duplicates when the failures are known to be new.
    """
    message = F.coalesce("error_text", F.lit(NO_MESSAGE)).alias("error_message")
    entries = failures.select(
        "attempt_id", "dag_id", "task_id", "execution_date", message
    ).distinct()
    entries_with_id = entries.select(
        F.hex(fingerprint(*entries.columns)).alias("id"), "*"
    )
    staged = (
        change.append(ERROR_LOG, entries_with_id)
        if are_new
        else change.append_new(ERROR_LOG, entries_with_id, ["id"])
    )
    return staged.count


def log_failed_attempts(store: Store, task_runs: DataFrame) -> int:
    """Log the failed attempts in the scheduler's task runs. Tasks that never ran do not count as failures."""
    with store.transaction() as txn:
        return append_failures(txn, task_runs.filter(F.col("task_state") == FAILED))


def log_errors(
    store: Store, schedule: str, run_date: date, errors: Mapping[str, Exception]
) -> int:
    """Log a run's task errors. A rejected load produces one entry per failed dataset."""
    execution_date = datetime.combine(run_date, time(), UTC)
    rows = [
        (None, schedule, task, execution_date, message)
        for task, error in errors.items()
        for message in _format_error_messages(error)
    ]
    with store.transaction() as txn:
        return append_failures(
            txn, create_local_dataframe(store.spark, rows, _FAILURE_SCHEMA)
        )


@contextmanager
def logging_failure(
    store: Store, schedule: str, run_date: date, task: str
) -> Iterator[None]:
    """Log any exception raised by the block, then re-raise it."""
    try:
        yield
    except Exception as error:
        log_errors(store, schedule, run_date, {task: error})
        raise


def _format_error_messages(error: Exception) -> list[str]:
    if isinstance(error, LoadRefusedError):
        return list(error.report.refusals.values())
    return [f"{type(error).__name__}: {error}"]
