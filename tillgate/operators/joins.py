"""Joins that handle heavily skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillgate.operators.running import with_running_aggregates


def skew_join(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Equi-join ``facts_df``, which may have hot keys, to ``lookup_df``, which has few rows per key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from
    shuffles introduced for that join. A side just aggregated by the join key reuses its partitioning,
    which silently disables the optimization. Null-safe equality hashes on a derived key, forcing a
    shuffle on both sides so that hot keys are split regardless of the surrounding plan. Spark still
    broadcasts ``lookup_df`` if its runtime size is small.

    Null keys never match unless ``nulls_match`` is set. ``how`` must be inner, left, semi or anti.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(
            f"A lookup keeps the keys of its left side, so it cannot be {how!r}."
        )
    join_keys = [on] if isinstance(on, str) else list(on)
    key_aliases = {key: f"_lookup_{key}" for key in join_keys}
    if not nulls_match:
        for key in join_keys:
            lookup_df = lookup_df.filter(F.col(key).isNotNull())
    condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return facts_df.join(
        lookup_df.withColumnsRenamed(key_aliases), condition, how
    ).drop(*key_aliases.values())


def asof_join(
    events_df: DataFrame,
    history_df: DataFrame,
    by: Sequence[str],
    event_time_col: str,
    history_order: Sequence[str],
) -> DataFrame:
    """Join each event to the latest ``history_df`` row with the same key at or before the event time.

    ``history_order`` lists the history timestamp column followed by any tie-breakers. Events with no
    match, or with a null key or timestamp, get nulls. Both sides are unioned into one timeline and
    scanned once, so no event is ever paired with more than one row.
    """
    payload_cols = [
        *history_order,
        *(name for name in history_df.columns if name not in (*by, *history_order)),
    ]
    versions_df = history_df.dropna(subset=[*by, history_order[0]]).select(
        *by,
        F.col(history_order[0]).alias("_time"),
        F.lit(False).alias("_is_event"),
        F.struct(*payload_cols).alias("_known"),
    )
    timeline_df = events_df.withColumns(
        {"_time": F.col(event_time_col), "_is_event": F.lit(True)}
    ).unionByName(versions_df, allowMissingColumns=True)
    filled_df = with_running_aggregates(
        timeline_df,
        by,
        ["_time", "_is_event"],
        before={"_last": (F.max, F.col("_known"))},
    )
    return filled_df.filter("_is_event").select(*events_df.columns, "_last.*")
