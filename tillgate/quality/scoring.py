"""Build JSON samples and prompts, and call a scorer in parallel with per-request error handling."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillgate.functions.numbers import deterministic_uniform
from tillgate.functions.text import named
from tillgate.operators.frames import union_by_name
from tillgate.operators.ranking import top_n_per_group
from tillgate.operators.running import with_row_number
from tillgate.quality.verdicts import ISSUES_KEY, SCORE_KEY

# Maps a request string to a response string. It runs on executors, so it must be picklable.
Scorer = Callable[[str], str]

# Rows per scorer request when sampling a table and when scoring all rows in chunks, respectively.
SAMPLE_SIZE = 5
CHUNK_SIZE = 20
REPLY_COLUMNS = ("outcome", "reply_text", "error_text")

# The sample is on the last line so that rule-based scorers can extract it without parsing the instructions.
_PROMPT = (
    "Below are %s rows of the dataset '%s', as a JSON array.\n"
    "Look for obvious quality issues, such as broken identifiers, implausible amounts or absent values.\n"
    f'Answer with one JSON object and nothing else. Its key "{SCORE_KEY}" is a number from 1 (unusable) '
    f'to 10 (flawless), and its key "{ISSUES_KEY}" is an array of short texts, empty if you find none.\n'
    "%s"
)


def first_rows_as_json(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: str,
    columns: Sequence[str],
    size: int = SAMPLE_SIZE,
) -> DataFrame:
    """Serialize the first rows of each group as ``sample_json``, with ``sample_size`` and ``last_<order_by>``."""
    return (
        top_n_per_group(df, group_by, [order_by], size)
        .groupBy(*group_by)
        .agg(
            *_sample_aggregates(F.col("position"), columns),
            F.max(order_by).alias(f"last_{order_by}"),
        )
    )


def chunks_as_json(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    size: int = CHUNK_SIZE,
) -> DataFrame:
    """Split each group into chunks with a zero-based ``chunk_no`` and serialize each as ``sample_json``."""
    row_number = F.col("_place")
    return (
        with_row_number(df, group_by, order_by, "_place")
        .groupBy(*group_by, F.floor((row_number - 1) / size).alias("chunk_no"))
        .agg(*_sample_aggregates(row_number, columns))
    )


def with_prompt(samples: DataFrame, dataset_name: Column) -> DataFrame:
    """Add the ``prompt`` that asks a language model to score each sample."""
    return samples.withColumn(
        "prompt", F.format_string(_PROMPT, "sample_size", dataset_name, "sample_json")
    )


def build_dataset_prompts(
    tables: Mapping[str, DataFrame], size: int = SAMPLE_SIZE, seed: int = 42
) -> DataFrame:
    """Build one sample and prompt per ``dataset``.

    Distributed tables have no row order, so sampling is seeded: the same data produces the same prompt.
    """

    def sample_table(name: str, df: DataFrame) -> DataFrame:
        sort_key = deterministic_uniform(seed, *map(named, df.columns))
        return (
            df.orderBy(sort_key)
            .limit(size)
            .agg(
                F.lit(name).alias("dataset"), *_sample_aggregates(sort_key, df.columns)
            )
        )

    return with_prompt(
        union_by_name(sample_table(name, df) for name, df in tables.items()),
        F.col("dataset"),
    )


def call_scorer(
    requests: DataFrame,
    request_column: str,
    scorer: Scorer | None,
    calls_per_task: int = 1,
) -> DataFrame:
    """Replace ``request_column`` with the scorer's ``outcome``, ``reply_text`` and ``error_text``.

    A call that raises is recorded as failed with its error and does not affect other calls. If ``scorer`` is
    None, all requests are skipped. Each action on the result calls the scorer again, so write it out once.
    """
    if scorer is None:
        skipped_values = (
            F.lit(value).cast("string") for value in ("skipped", None, None)
        )
        return requests.drop(request_column).withColumns(
            dict(zip(REPLY_COLUMNS, skipped_values, strict=True))
        )

    def score_request(request: str) -> tuple[str, str | None, str | None]:
        try:
            response = scorer(request)
            if not isinstance(response, str):
                raise TypeError(
                    f"The scorer answered with {type(response).__name__}, not text."
                )
            return "answered", _sanitize_utf8(response), None
        except Exception as error:
            return "failed", None, _sanitize_utf8(f"{type(error).__name__}: {error}")

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(calls_per_task) as pool:
            for batch in batches:
                responses = list(
                    pool.map(score_request, batch.column(request_column).to_pylist())
                )
                output_batch = batch.drop_columns([request_column])
                for index, name in enumerate(REPLY_COLUMNS):
                    output_batch = output_batch.append_column(
                        name, pa.array([r[index] for r in responses], pa.string())
                    )
                yield output_batch

    response_fields = [StructField(name, StringType()) for name in REPLY_COLUMNS]
    return requests.mapInArrow(
        score_batches,
        StructType(
            [*requests.drop(request_column).schema.toNullable(), *response_fields]
        ),
    )


def _sample_aggregates(sort_key: Column, columns: Sequence[str]) -> list[Column]:
    """Build the ``sample_size`` and ``sample_json`` aggregates. The caller must limit each group's size first."""
    entries = F.collect_list(
        F.struct(sort_key.alias("place"), F.struct(*map(named, columns)).alias("row"))
    )
    sample_json = F.to_json(F.sort_array(entries)["row"], {"ignoreNullFields": "false"})
    return [
        F.count("*").cast("int").alias("sample_size"),
        sample_json.alias("sample_json"),
    ]


def _sanitize_utf8(text: str) -> str:
    return text.encode(errors="replace").decode()
