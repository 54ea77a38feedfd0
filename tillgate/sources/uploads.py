"""Parse a table of uploaded files, where each row holds a complete CSV file with its own header.

Rows have at least ``file_id``, ``dataset`` and ``csv_text``. Files are split into records within their input
partition, so their text is never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillgate.datasets import INTEGER, MONEY, SHOP_DATASETS, Dataset
from tillgate.functions.csv_text import header_of, split_fields, split_records
from tillgate.functions.numbers import parse_integer, parse_money
from tillgate.functions.text import TYPE_PATTERNS, is_full_match, null_if_token
from tillgate.functions.times import parse_shop_time
from tillgate.operators.frames import count_true, evaluate_once
from tillgate.sources.csv_files import resolve_header_columns


def with_header(files: DataFrame) -> DataFrame:
    """Add each file's ``header``, its dataset's ``required`` columns and the ones ``missing`` from the header."""
    required = F.coalesce(
        *(
            F.when(F.col("dataset") == name, F.lit(list(dataset.required)))
            for name, dataset in SHOP_DATASETS.items()
        ),
        F.array(),
    )
    files_with_header = evaluate_once(
        files, header=header_of(F.col("csv_text")), required=required
    )
    return files_with_header.withColumn("missing", F.array_except("required", "header"))


def parse_records(files: DataFrame, *, keep_header: bool = False) -> DataFrame:
    """Explode :func:`with_header` output to one row per record, with ``fields`` and ``record_no`` (header is 0)."""
    columns = [name for name in files.columns if name != "csv_text"]
    records = files.select(
        *columns,
        F.posexplode_outer(split_records(F.col("csv_text"))).alias("record_no", "text"),
    )
    if not keep_header:
        records = records.filter(F.col("record_no") > 0)
    parsed_df = evaluate_once(records, fields=split_fields(F.col("text")))
    return parsed_df.select(*columns, F.col("record_no").cast("bigint"), "fields")


def field_at(index: Column | int) -> Column:
    """Return the field at a zero-based index, or null if it is a null token or the record is too short."""
    return null_if_token(F.get("fields", index))


def field_named(name: Column | str) -> Column:
    """Return the field for the first header column with this name, or null if there is no such column."""
    return field_at(F.array_position("header", name).cast("int") - 1)


def check_headers(files: DataFrame) -> DataFrame:
    """Return each file's missing required columns and a status of ``OK`` or ``SCHEMA ERROR``."""
    return with_header(files).select(
        "file_id",
        "dataset",
        F.array_join("missing", ",").alias("missing_columns"),
        F.when(F.size("missing") > 0, "SCHEMA ERROR").otherwise("OK").alias("status"),
    )


def parse_cells(files: DataFrame) -> DataFrame:
    """Return one row per record and header column. ``ragged`` flags records with too few or too many fields."""
    return _explode_fields(parse_records(with_header(files))).select(
        "file_id",
        "record_no",
        "column_no",
        "column_name",
        "value",
        (F.size("fields") != F.size("header")).alias("ragged"),
    )


def parse_typed_records(files: DataFrame, dataset: Dataset) -> DataFrame:
    """Parse one dataset's files into records with its declared types. ``bad_fields`` counts unparseable values."""
    parsers_by_type = {INTEGER: parse_integer, MONEY: parse_money}
    parsers = {
        name: parsers_by_type[dtype]
        for name, dtype in dataset.columns.items()
        if dtype in parsers_by_type
    }
    parsers |= dict.fromkeys(dataset.times, parse_shop_time)

    records = parse_records(with_header(files.filter(F.col("dataset") == dataset.name)))
    raw_df = records.select(
        "file_id",
        "record_no",
        *(field_named(name).alias(name) for name in dataset.columns),
    )
    non_null_count = count_true(F.col(name).isNotNull() for name in parsers)
    typed_df = raw_df.withColumns(
        {"bad_fields": non_null_count}
        | {name: parse(F.col(name)) for name, parse in parsers.items()}
    )
    return typed_df.withColumn("bad_fields", F.col("bad_fields") - non_null_count)


def infer_types(files: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values for each file and header column."""
    # The header record is not counted, but keeps the columns of header-only files in the result.
    cells = _explode_fields(parse_records(with_header(files), keep_header=True))
    is_data = F.col("record_no") > 0
    value = F.col("value")
    counts = cells.groupBy("file_id", "column_no", "column_name").agg(
        F.count_if(is_data & value.isNotNull()).alias("value_count"),
        F.count_if(is_data & value.isNull()).alias("null_count"),
        *(
            F.count_if(is_data & is_full_match(value, pattern)).alias(dtype)
            for dtype, pattern in TYPE_PATTERNS.items()
        ),
    )
    inferred_type = F.when(F.col("value_count") == 0, "empty")
    for dtype in TYPE_PATTERNS:
        inferred_type = inferred_type.when(F.col(dtype) == F.col("value_count"), dtype)
    inferred_type = inferred_type.otherwise("text").alias("inferred_type")
    return counts.select(
        "file_id",
        "column_no",
        "column_name",
        inferred_type,
        "value_count",
        "null_count",
    )


def parse_table(files: DataFrame, dataset: Dataset, header: Sequence[str]) -> DataFrame:
    """Parse files with the given header into a table of string columns, including undeclared ones."""
    columns = (
        field_at(index).alias(alias)
        for index, alias in resolve_header_columns(header, dataset).items()
    )
    return parse_records(with_header(files)).select(*columns)


def _explode_fields(records: DataFrame) -> DataFrame:
    cells = records.select("*", F.posexplode("header").alias("index", "column_name"))
    return cells.withColumns(
        {"column_no": F.col("index") + 1, "value": field_at(F.col("index"))}
    )
