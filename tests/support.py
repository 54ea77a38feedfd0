"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillgate.sources.dumps import DUMP_SCHEMAS


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def money(text: str | int | None) -> Decimal | None:
    return None if text is None else Decimal(text).quantize(Decimal("0.01"))


def parse_utc_datetime(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def hex_id(number: int) -> str:
    return f"{number:032x}"


def collect_rows(frame: DataFrame) -> list[tuple]:
    """Collect rows as tuples, preserving order. Timestamps are in UTC regardless of the system time zone."""
    return _to_tuples(frame.toArrow())


def assert_rows(actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows match, ignoring order and comparing floats with a small tolerance."""
    actual_rows = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected_rows = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} is not {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(frame: DataFrame, query: str, folder: str) -> None:
    """Assert that column names, types and rows match DuckDB's result for ``query`` on the dumps in ``folder``."""
    actual = frame.toArrow()
    expected = run_duckdb_sql(query, folder)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_rows(_to_tuples(actual), _to_tuples(expected))


def run_duckdb_sql(query: str, folder: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in DUMP_SCHEMAS:
            path = Path(folder, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return pa.table(connection.sql(query))


def fetch_sql_rows(query: str, folder: str) -> list[tuple]:
    return _to_tuples(run_duckdb_sql(query, folder))


def executed_plan(frame: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    frame.collect()
    return (
        frame._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_join_row_counts(frame: DataFrame) -> list[int]:
    """Execute the DataFrame and return the output row count of each join."""
    return _get_metric_values(frame, ".*Join.*", "numOutputRows")


def shuffled_rows(frame: DataFrame) -> list[int]:
    """Execute the DataFrame and return the number of rows written by each shuffle."""
    return _get_metric_values(frame, "Exchange", "shuffleRecordsWritten")


def get_local_bytes_read(spark: SparkSession) -> int:
    """Return the cumulative number of bytes a local session has read from files."""
    statistics = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
    return sum(
        entry.getBytesRead() for entry in statistics if entry.getScheme() == "file"
    )


def _get_metric_values(frame: DataFrame, node_pattern: str, metric: str) -> list[int]:
    def iter_metric_values(node) -> Iterator[int]:
        name = node.nodeName()
        if re.fullmatch(node_pattern, name):
            yield node.metrics().apply(metric).value()
        children = [
            node.children().apply(index) for index in range(node.children().size())
        ]
        subplans = (
            [node.executedPlan()]
            if name == "AdaptiveSparkPlan"
            else [node.plan()] if "QueryStage" in name else []
        )
        for child in (*children, *subplans):
            yield from iter_metric_values(child)

    frame.collect()
    return list(iter_metric_values(frame._jdf.queryExecution().executedPlan()))


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def _values_match(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-11, abs_tol=1e-11)
    return ours == theirs


def _sort_key(row: tuple) -> tuple:
    non_float_key = [
        str(value) + "?" * (value is None)
        for value in row
        if not isinstance(value, float)
    ]
    return non_float_key, [round(value, 8) for value in row if isinstance(value, float)]
