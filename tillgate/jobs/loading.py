"""Write-audit-publish loading: check the schema, clean, stage and validate, then publish all tables atomically."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillgate.datasets import DATASETS, SHOP_DATASETS
from tillgate.functions.numbers import zero_if_null
from tillgate.quality.cleaning import (
    METADATA_COLUMNS,
    OCCURRENCE_COUNT_COLUMN,
    INVALID_TIMESTAMPS_COLUMN,
    Cleaner,
    drop_copies_then_parse,
    parse_then_drop_copies,
)
from tillgate.quality.gates import Gate, ValidationResult
from tillgate.quality.verdicts import format_issues, format_score
from tillgate.session import run_concurrently, create_local_dataframe
from tillgate.sources.csv_files import (
    ProvisionallyTypedTable,
    read_bundle,
    read_csv,
    read_folder,
)
from tillgate.sources.store import WriteMetricsSpec, Store, Transaction, StagedTable

log = logging.getLogger(__name__)

PASSED = "PASSED"
FAILED = "FAILED"
SCHEMA_ERROR = "SCHEMA ERROR"

_REPORT_SCHEMA = (
    "dataset string, status string, rows_read bigint, rows_kept bigint, clean_rows bigint, "
    "unreadable_times bigint, verdict string, score double, issues array<string>, published boolean"
)


@dataclass(frozen=True)
class DatasetLoadResult:
    """Load result for one dataset. A dataset with a schema error is not read, so it has no row counts."""

    status: str
    verdict: ValidationResult
    rows_read: int | None = None
    rows_kept: int | None = None
    unreadable_times: int | None = None


@dataclass(frozen=True)
class LoadReport:
    """The load result for each input dataset, and the names of datasets skipped for lack of input."""

    outcomes: Mapping[str, DatasetLoadResult]
    skipped: tuple[str, ...] = ()

    @property
    def refusals(self) -> dict[str, str]:
        """A message for each rejected dataset, giving its name, score and issues."""
        return {
            name: result.verdict.describe(name)
            for name, result in self.outcomes.items()
            if result.status != PASSED
        }

    @property
    def published(self) -> bool:
        return not self.refusals

    def raise_if_refused(self) -> LoadReport:
        if not self.published:
            raise LoadRefusedError(self)
        return self

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return all load metrics, one row per dataset."""
        rows = [
            (
                name,
                result.status,
                result.rows_read,
                result.rows_kept,
                result.verdict.clean_rows,
                result.unreadable_times,
            )
            + (
                result.verdict.status,
                result.verdict.score,
                list(result.verdict.issues),
                self.published,
            )
            for name, result in self.outcomes.items()
        ]
        return create_local_dataframe(spark, rows, _REPORT_SCHEMA)

    def summary(self, spark: SparkSession) -> DataFrame:
        """Return the validation report formatted for the uploader."""
        return self.to_frame(spark).select(
            "dataset",
            "rows_kept",
            (F.col("rows_read") - F.col("rows_kept")).alias("dupes_removed"),
            format_score(F.col("score")).alias("score"),
            "status",
            format_issues(F.col("issues")).alias("issues"),
            "published",
        )


class LoadRefusedError(ValueError):
    """At least one dataset failed validation, so no table was changed."""

    def __init__(self, report: LoadReport) -> None:
        super().__init__(" ".join(["Load refused.", *report.refusals.values()]))
        self.report = report


def load_tables(
    store: Store, tables: Mapping[str, DataFrame], clean: Cleaner, gate: Gate
) -> LoadReport:
    """Overwrite the tables of the given datasets if all pass validation; otherwise change nothing.

    Each input is read once: metrics are collected while its cleaned rows are staged, not yet visible to readers.
    """
    missing_columns = {
        name: DATASETS[name].missing_from(df.columns) for name, df in tables.items()
    }
    with store.transaction() as txn:
        write_tasks = {
            name: partial(_write_cleaned, txn, name, df, clean, gate)
            for name, df in tables.items()
            if not missing_columns[name]
        }
        staged = run_concurrently(store.spark, write_tasks)
        validations = gate.judge(staged)
        report = LoadReport(
            {
                name: (
                    _build_schema_error_result(missing_columns[name])
                    if missing_columns[name]
                    else _build_load_result(staged[name], validations[name])
                )
                for name in tables
            }
        )
        if not report.published:
            txn.abandon()
    for message in report.refusals.values():
        log.error("Nothing was loaded. %s", message)
    return report


def ingest_folder(
    store: Store,
    folder: str,
    gate: Gate,
    *,
    file_names: Mapping[str, str] | None = None,
    time_formats: Sequence[str] = (),
) -> LoadReport:
    """Run the scheduled load of the shop's CSV dumps. If a dataset's file is missing, its table is left unchanged.

    Raises :class:`LoadRefusedError` if validation fails, so that downstream tasks stop too.
    """
    tables = read_folder(store.spark, folder, file_names)
    report = load_tables(
        store, tables, partial(drop_copies_then_parse, other_formats=time_formats), gate
    )
    return replace(
        report, skipped=tuple(name for name in SHOP_DATASETS if name not in tables)
    ).raise_if_refused()


def ingest_upload(
    store: Store,
    paths: Mapping[str, str],
    gate: Gate,
    *,
    time_formats: Sequence[str] = (),
) -> LoadReport:
    """Load a user's upload of all four shop files. The report covers every file, even if one fails."""
    missing_datasets = [
        name
        for name in SHOP_DATASETS
        if name not in paths or not store.files.exists(paths[name])
    ]
    if missing_datasets:
        raise FileNotFoundError(
            f"An upload needs all four files, but lacks: {', '.join(missing_datasets)}"
        )
    tables = read_bundle(store.spark, paths)
    return load_tables(
        store, tables, partial(parse_then_drop_copies, other_formats=time_formats), gate
    )


def load_undeclared(store: Store, paths: Mapping[str, str]) -> dict[str, int]:
    """Atomically overwrite arbitrary tables from CSV files and return their row counts.

    Each column is cast to the narrowest type that fits all its values, then rows are deduplicated. These tables
    have no declared rules, so no quality gate is applied.

    The schema is inferred during the write. A table is reread and rewritten only if a later value changes a type.
    """

    def read_table(path: str) -> ProvisionallyTypedTable:
        raw_df = read_csv(store.spark, path)
        if not raw_df.columns:
            raise ValueError(f"{path} has no header.")
        return ProvisionallyTypedTable(raw_df)

    provisional_tables = run_concurrently(
        store.spark, {name: partial(read_table, path) for name, path in paths.items()}
    )

    def correct_types(row_counts: Mapping[str, int]) -> dict[str, DataFrame]:
        # Skip empty tables: Spark reports no observed metrics for them, and their types cannot be wrong.
        corrections = {
            name: table.correction()
            for name, table in provisional_tables.items()
            if row_counts[name]
        }
        return {
            name: df.distinct() for name, df in corrections.items() if df is not None
        }

    return store.replace(
        {name: table.rows.distinct() for name, table in provisional_tables.items()},
        correct_types,
    )


def _write_cleaned(
    change: Transaction, name: str, rows: DataFrame, clean: Cleaner, gate: Gate
) -> StagedTable:
    cleaned_df = clean(DATASETS[name], rows)
    metadata_columns = [
        column for column in METADATA_COLUMNS if column in cleaned_df.columns
    ]
    gate_metrics = gate.measure(DATASETS[name], cleaned_df)
    metrics_spec = WriteMetricsSpec(
        figures=gate_metrics.figures
        | {column: zero_if_null(F.sum(column)) for column in metadata_columns},
        helpers=gate_metrics.helpers
        | {column: F.col(column) for column in metadata_columns},
    )
    return change.replace(name, cleaned_df, metrics_spec)


def _build_load_result(
    staged: StagedTable, validation: ValidationResult
) -> DatasetLoadResult:
    return DatasetLoadResult(
        status=PASSED if validation.passed else FAILED,
        verdict=validation,
        rows_read=staged.figures.get(OCCURRENCE_COUNT_COLUMN, staged.count),
        rows_kept=staged.count,
        unreadable_times=staged.figures.get(INVALID_TIMESTAMPS_COLUMN),
    )


def _build_schema_error_result(missing_columns: Sequence[str]) -> DatasetLoadResult:
    return DatasetLoadResult(
        SCHEMA_ERROR,
        ValidationResult(
            False,
            None,
            tuple(f"missing column {name}" for name in missing_columns),
            "skipped",
        ),
    )
