"""Health metrics for scheduled tasks, derived from scheduler notifications."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillgate.functions.times import utc_date

SUCCESS = "success"
FAILED = "failed"
UPSTREAM_FAILED = "upstream_failed"

_TASK_KEY = ("dag_id", "task_id")


def failure_streaks(task_runs: DataFrame) -> DataFrame:
    """Find streaks of consecutive days on which a task's last attempt failed, with the next successful day."""
    day, state = F.col("day"), F.col("state")
    attempts = task_runs.select(
        *_TASK_KEY,
        utc_date(F.col("execution_date")).alias("day"),
        "ended_at",
        "attempt_id",
        "task_state",
    ).distinct()
    daily_states = attempts.groupBy(*_TASK_KEY, day).agg(
        F.max_by("task_state", F.struct("ended_at", "attempt_id")).alias("state"),
        F.count_if(F.col("task_state") == FAILED).alias("failures"),
    )

    # With one row per task and day, the window is bounded by the date range. Gaps and islands: in descending
    # date order, the date plus the running count of failed days is constant within a streak and unique to it.
    desc_window = (
        Window.partitionBy(*_TASK_KEY)
        .orderBy(day.desc())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_streak_ids = daily_states.withColumns(
        {
            "streak": F.unix_date(day) + F.count_if(state == FAILED).over(desc_window),
            "next_success": F.min(F.when(state == SUCCESS, day)).over(desc_window),
        }
    )
    return (
        with_streak_ids.filter(state == FAILED)
        .groupBy(*_TASK_KEY, "streak")
        .agg(
            F.min(day).alias("first_day"),
            F.max(day).alias("last_day"),
            F.count("*").cast("int").alias("days"),
            F.sum("failures").alias("failed_attempts"),
            F.min("next_success").alias("recovered_on"),
        )
        .drop("streak")
    )
