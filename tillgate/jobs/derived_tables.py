"""Derived tables: quarantined items, status history, sketches and chunk validation results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillgate.analytics.logistics import status_history
from tillgate.analytics.sketches import monthly_sketches
from tillgate.datasets import ORDERS
from tillgate.quality.integrity import with_quarantine_reasons
from tillgate.quality.scoring import (
    CHUNK_SIZE,
    Scorer,
    call_scorer,
    chunks_as_json,
    with_prompt,
)
from tillgate.quality.verdicts import with_validation_result
from tillgate.session import materialize
from tillgate.sources.store import Store

CLEAN_ITEMS = "items_clean"
QUARANTINED_ITEMS = "items_quarantine"
STATUS_HISTORY = "order_status_history"
MONTHLY_SKETCHES = "monthly_sketches"
CHUNK_VERDICTS = "chunk_verdicts"


def quarantine_items(
    store: Store, items: DataFrame, orders: DataFrame
) -> dict[str, int]:
    """Split order items into a clean table and a quarantine table with reasons, and return both row counts."""
    validated_df = materialize(with_quarantine_reasons(items, orders))
    is_clean = F.col("reasons") == ""
    clean_df = validated_df.filter(is_clean).drop("reasons")
    quarantined_df = validated_df.filter(~is_clean)
    return store.replace({CLEAN_ITEMS: clean_df, QUARANTINED_ITEMS: quarantined_df})


def write_status_history(store: Store, updates: DataFrame) -> DataFrame:
    """Write the status intervals of all updated orders and return the stored table."""
    return _overwrite_table(store, STATUS_HISTORY, status_history(updates))


def write_monthly_sketches(
    store: Store, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Write one row of distinct-count sketches per month and return the stored table."""
    return _overwrite_table(store, MONTHLY_SKETCHES, monthly_sketches(orders, items))


def score_update_chunks(
    store: Store,
    updates: DataFrame,
    scorer: Scorer | None,
    *,
    chunk_size: int = CHUNK_SIZE,
    as_prompt: bool = False,
    calls_per_task: int = 1,
) -> DataFrame:
    """Score each export batch in chunks, write the validation results and return the stored table.

    The scorer receives each chunk as a JSON string, wrapped in an LLM prompt if ``as_prompt`` is set.
    Reading the result does not call the scorer again.
    """
    chunks = chunks_as_json(
        updates.distinct(),
        ["batch_id"],
        ["update_id"],
        list(ORDERS.columns),
        chunk_size,
    )
    request = F.col("prompt" if as_prompt else "sample_json").alias("request")
    requests = with_prompt(chunks, F.lit(ORDERS.name)).select(
        "batch_id", "chunk_no", "sample_size", request
    )
    return _overwrite_table(
        store,
        CHUNK_VERDICTS,
        with_validation_result(
            call_scorer(requests, "request", scorer, calls_per_task)
        ),
    )


def _overwrite_table(store: Store, table: str, df: DataFrame) -> DataFrame:
    with store.transaction() as txn:
        return txn.replace(table, df).read()
