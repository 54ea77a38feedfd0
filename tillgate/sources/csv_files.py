"""Read datasets from CSV files with headers, and write tables and reports as CSV."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillgate.datasets import INTEGER, SHOP_DATASETS, TEXT, Dataset
from tillgate.functions.text import TYPE_PATTERNS, is_full_match, named, null_if_token
from tillgate.session import run_concurrently, new_scratch_path
from tillgate.sources.files import FileSystemClient

log = logging.getLogger(__name__)

# Escape quotes by doubling and preserve whitespace. By default Spark escapes with a backslash and trims on write.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_INFERRED_TO_SPARK_TYPE = {"integer": INTEGER, "float": "double", "boolean": "boolean"}
# Sample size for type inference. It affects how often a table is rewritten, never the stored result.
_INFERENCE_SAMPLE_ROWS = 10_000
# Matches a line in which every quote belongs to a quoted field that closes on the same line.
_COMPLETE_FIELD_PATTERN = '(?:"(?:[^"]++|"")*+"|[^",]*+)'
_COMPLETE_LINE_PATTERN = (
    rf"\uFEFF?+{_COMPLETE_FIELD_PATTERN}(?:,{_COMPLETE_FIELD_PATTERN})*+"
)


def read_csv(
    spark: SparkSession, path: str, dataset: Dataset | None = None
) -> DataFrame:
    """Read a CSV file, or a folder of part files with the same header.

    Columns are named by :func:`resolve_header_columns`, and null tokens become null. Columns declared by
    ``dataset`` are cast to their types, with null for invalid values; all others stay strings to keep leading zeros.

    A large file is split across tasks unless a parallel scan finds a multiline quoted field. Such a file is not
    splittable, so it is parsed sequentially and then repartitioned.
    """
    lines = spark.read.text(str(path))
    num_splits = lines.rdd.getNumPartitions()
    is_large = (
        num_splits > spark.read.text(str(path), wholetext=True).rdd.getNumPartitions()
    )
    partial_lines = lines.filter(
        F.col("value").contains('"')
        & ~is_full_match(F.col("value"), _COMPLETE_LINE_PATTERN)
    )
    should_split = is_large and partial_lines.isEmpty()

    def read(**options: bool) -> DataFrame:
        return spark.read.options(
            **{**_CSV_OPTIONS, "multiLine": not should_split, **options}
        ).csv(str(path))

    raw_df = read(enforceSchema=False)
    aliases = dict(enumerate(raw_df.columns))
    # Spark appends the column index to empty or duplicate names, which then fail its header validation.
    if any(alias.endswith(str(index)) for index, alias in aliases.items()):
        header = [name or "" for name in read(header=False).first()]
        if header != raw_df.columns:
            raw_df, aliases = read(enforceSchema=True), resolve_header_columns(
                header, dataset
            )
    if is_large and not should_split:
        raw_df = raw_df.repartition(num_splits)
    rows = raw_df.select(
        *(
            null_if_token(named(raw_df.columns[i])).alias(alias)
            for i, alias in aliases.items()
        )
    )
    return with_declared_types(rows, dataset) if dataset else rows


def resolve_header_columns(
    header: Sequence[str], dataset: Dataset | None
) -> dict[int, str]:
    """Map header positions to column names, keeping only the first occurrence of a duplicate name.

    An undeclared column that is unnamed, or differs from another only in case, is suffixed with its 1-based position.
    """
    declared = dataset.columns if dataset else {}
    used_names = {name.lower() for name in declared}
    aliases = {}
    for name in dict.fromkeys(header):
        index, alias = header.index(name), name
        while name not in declared and (not alias or alias.lower() in used_names):
            alias = f"{alias or 'column'}_{index + 1}"
        used_names.add(alias.lower())
        aliases[index] = alias
    return aliases


def with_declared_types(rows: DataFrame, dataset: Dataset) -> DataFrame:
    """Cast the string columns that ``dataset`` declares as numeric. Invalid values become null."""
    dtypes = {
        name: dtype
        for name, dtype in dataset.columns.items()
        if dtype != TEXT and name in rows.columns
    }
    return rows.withColumns(
        {name: _to_number(F.col(name), dtype) for name, dtype in dtypes.items()}
    )


def infer_types(rows: DataFrame) -> dict[str, str | None]:
    """Infer the narrowest type that fits all values of each string column, or None if it has no non-null values."""
    string_columns = [name for name, dtype in rows.dtypes if dtype == TEXT]
    (dtypes,) = rows.agg(F.array(*map(_narrowest_type, string_columns))).first()
    return dict(zip(string_columns, dtypes, strict=True))


def with_inferred_types(
    rows: DataFrame, dtypes: Mapping[str, str | None] | None = None
) -> DataFrame:
    """Cast each string column of a table with no declared schema to the narrowest type that fits all its values.

    This scans the table once, unless ``dtypes`` supplies the result of :func:`infer_types`. Digit strings are cast
    to numbers, so leading zeros are lost.
    """
    dtypes = infer_types(rows) if dtypes is None else dtypes
    return rows.withColumns(
        {name: named(name).try_cast(dtype) for name, dtype in dtypes.items() if dtype}
    )


class ProvisionallyTypedTable:
    """A table with no declared schema whose types are inferred during the write, avoiding a separate full scan.

    ``rows`` uses types inferred from a sample of the first rows. Writing it observes the types that fit all values.
    Call :meth:`correction` after the write and before committing.
    """

    def __init__(self, raw_df: DataFrame) -> None:
        self._texts = raw_df
        # Coalesce so that a single task reads the sample. A plain limit would read that many rows from every split.
        self._kinds = infer_types(raw_df.coalesce(1).limit(_INFERENCE_SAMPLE_ROWS))
        # Columns inferred as strings are final: later values cannot narrow the type.
        self._unsettled = [name for name, dtype in self._kinds.items() if dtype != TEXT]
        self._observation = Observation()
        observed_df = raw_df.observe(
            self._observation,
            F.array(*map(_narrowest_type, self._unsettled)).alias("kinds"),
        )
        self.rows = with_inferred_types(observed_df, self._kinds)

    def correction(self) -> DataFrame | None:
        """Return the table cast to the types inferred from all values, or None if ``rows`` already had those types."""
        observed_types = dict(
            zip(self._unsettled, self._observation.get["kinds"], strict=True)
        )
        rows = with_inferred_types(self._texts, self._kinds | observed_types)
        return None if rows.dtypes == self.rows.dtypes else rows


def bundle_paths(
    folder: str, file_names: Mapping[str, str] | None = None
) -> dict[str, str]:
    """Return each shop dataset's path in a folder: ``<dataset>.csv`` unless overridden by ``file_names``."""
    names = {name: f"{name}.csv" for name in SHOP_DATASETS} | dict(file_names or {})
    return {
        name: f"{str(folder).rstrip('/')}/{file_name}"
        for name, file_name in names.items()
    }


def read_bundle(spark: SparkSession, paths: Mapping[str, str]) -> dict[str, DataFrame]:
    """Read the shop datasets, skipping missing files with a warning."""
    fs = FileSystemClient(spark)
    readers = {}
    for name, path in paths.items():
        if fs.exists(path):
            readers[name] = partial(read_csv, spark, path, SHOP_DATASETS[name])
        else:
            log.warning("Skipping dataset %s: there is no file at %s.", name, path)
    return run_concurrently(spark, readers)


def read_folder(
    spark: SparkSession, folder: str, file_names: Mapping[str, str] | None = None
) -> dict[str, DataFrame]:
    """Read a folder with :func:`read_bundle`. Missing files are skipped, but a missing folder raises an error."""
    if not FileSystemClient(spark).exists(folder):
        raise FileNotFoundError(f"There is no folder at {folder}.")
    return read_bundle(spark, bundle_paths(folder, file_names))


def write_csv(rows: DataFrame, folder: str) -> None:
    """Write a table of any size to a new folder of CSV part files with headers, readable by :func:`read_csv`."""
    rows.write.options(**_CSV_OPTIONS, timestampNTZFormat="yyyy-MM-dd HH:mm:ss").csv(
        str(folder)
    )


def write_bundle(
    spark: SparkSession, tables: Mapping[str, DataFrame], folder: str
) -> None:
    """Write shop datasets as CSV in the folder layout that a load expects."""
    paths = bundle_paths(folder)
    run_concurrently(
        spark,
        {name: partial(write_csv, rows, paths[name]) for name, rows in tables.items()},
    )


def export_report(report: DataFrame, path: str) -> None:
    """Write a small report to a single CSV file, preserving row order and overwriting any previous export.

    The report is staged in scratch space first, so a failing query leaves the previous export intact.
    """
    spark = report.sparkSession
    fs = FileSystemClient(spark)
    staging_path = new_scratch_path(spark, "export")
    write_csv(report.coalesce(1), staging_path)
    (part_file,) = fs.names(staging_path)
    fs.copy_file(f"{staging_path}/{part_file}", path)
    log.info("Exported %s.", path)


def read_report(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read an exported report losslessly: only unquoted empty fields become null."""
    # Use a null marker that never occurs so that quoted empty fields stay empty strings.
    options = {
        **_CSV_OPTIONS,
        "multiLine": True,
        "enforceSchema": False,
        "nullValue": "\uffff",
    }
    return spark.read.options(**options).schema(schema).csv(str(path))


def _narrowest_type(name: str) -> Column:
    column = named(name)

    def all_match(pattern: str, dtype: str) -> Column:
        return F.bool_and(
            F.when(
                column.isNotNull(),
                is_full_match(column, pattern) & column.try_cast(dtype).isNotNull(),
            )
        )

    matches = (
        F.when(all_match(TYPE_PATTERNS[key], dtype), dtype)
        for key, dtype in _INFERRED_TO_SPARK_TYPE.items()
    )
    return F.coalesce(*matches, F.when(F.count(column) > 0, TEXT))


def _to_number(column: Column, dtype: str) -> Column:
    # Tools that store nullable integer columns as floats export integers as "3.0".
    return (
        F.regexp_replace(column, r"\.0*\z", "") if dtype == INTEGER else column
    ).try_cast(dtype)
