"""Publish a table of synthetic contacts with known data quality defects."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillgate.datasets import CONTACTS
from tillgate.jobs.loading import FAILED, PASSED, LoadReport, DatasetLoadResult
from tillgate.operators.sampling import tail
from tillgate.quality.defects import SEED, generate_dirty_contacts
from tillgate.quality.gates import Gate, RuleGate
from tillgate.quality.rules import basic_rules
from tillgate.sources.store import Store

log = logging.getLogger(__name__)

GENERATED_CONTACTS = "generated_contacts"
DEFAULT_COUNT = 1_000
# Number of rows to validate, taken from the end of the table where the injected duplicates are.
VALIDATION_SAMPLE_SIZE = 20


@dataclass(frozen=True)
class GeneratedContacts:
    """The generated rows with their ``row_no``, whether or not they were published, and the load report."""

    rows: DataFrame
    report: LoadReport


def publish_generated_contacts(
    store: Store, count: int = DEFAULT_COUNT, seed: int = SEED, gate: Gate | None = None
) -> GeneratedContacts:
    """Generate dirty contacts and overwrite the generated contacts table if the last rows pass validation.

    The real contacts table is never modified. Row numbers are not stored, so injected duplicates match exactly.
    """
    gate = gate or RuleGate(basic_rules)
    contacts_df = generate_dirty_contacts(store.spark, count, seed)
    sample_df = tail(contacts_df, ["row_no"], VALIDATION_SAMPLE_SIZE).select(
        *CONTACTS.columns
    )
    with store.transaction() as txn:
        staged_sample = txn.stage(
            GENERATED_CONTACTS, sample_df, gate.measure(CONTACTS, sample_df)
        )
        validation = gate.judge({GENERATED_CONTACTS: staged_sample})[GENERATED_CONTACTS]
        if validation.passed:
            row_count = txn.replace(
                GENERATED_CONTACTS, contacts_df.select(*CONTACTS.columns)
            ).count
            load_result = DatasetLoadResult(
                PASSED, validation, rows_read=row_count, rows_kept=row_count
            )
        else:
            log.error("Nothing was loaded. %s", validation.describe(GENERATED_CONTACTS))
            load_result = DatasetLoadResult(FAILED, validation)
    return GeneratedContacts(contacts_df, LoadReport({GENERATED_CONTACTS: load_result}))
