"""Query plans for requesting quality scores and evaluating quality gates from scorer responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillgate.datasets import DATASETS, ORDERS
from tillgate.jobs.derived_tables import score_update_chunks
from tillgate.plans.sql_parts import (
    ORDER_COLUMNS,
    PURCHASE_TIME,
    json_number,
    quality_score_sql,
)
from tillgate.quality import scoring, verdicts
from tillgate.quality.cleaning import METADATA_COLUMNS, drop_copies_then_parse
from tillgate.quality.scorers import purchase_time_scorer
from tillgate.sources.dumps import DumpReader
from tillgate.sources.store import Store

_VERDICTS_CTE = rf"""
texts AS (
    SELECT *, CASE WHEN contains(reply_text, '```json') THEN regexp_extract(reply_text, '(?s)```json(.*?)(```|\z)', 1)
                   ELSE reply_text END AS body
    FROM scorer_replies
),
answers AS (SELECT *, CASE WHEN outcome = 'answered' AND json_valid(body) THEN body END AS doc FROM texts),
verdicts AS (
    SELECT reply_id, load_id, dataset, {json_number("doc->'$.quality_score_1_to_10'")} AS score,
           CASE WHEN outcome = 'skipped' THEN 'skipped' WHEN score IS NOT NULL THEN 'scored'
                WHEN json_type(doc) = 'OBJECT' AND NOT json_exists(doc, '$.quality_score_1_to_10')
                THEN 'unscored' ELSE 'error' END AS status,
           [issue->>'$' FOR issue IN json_extract(doc, '$.issues_found[*]') IF json_type(issue) = 'VARCHAR']
               AS found,
           CASE WHEN status IN ('scored', 'unscored')
                THEN if(len(found) > 0, array_to_string(found, ', '), 'None') END AS issues,
           coalesce(score >= 7, false) AS passes_strict,
           passes_strict OR status IN ('skipped', 'unscored') AS passes_batch
    FROM answers
)"""

_NUMBERED_UPDATES = """
SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY update_id) AS place
FROM (SELECT DISTINCT * FROM order_updates)
"""


def _read_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return verdicts.with_validation_result(
        DumpReader(spark, data_dir).spread("scorer_replies")
    )


def _compute_chunk_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    updates = DumpReader(spark, data_dir).raw("order_updates")
    return score_update_chunks(Store.scratch(spark), updates, purchase_time_scorer)


def rows_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize the first five rows of each export batch as a JSON array."""
    updates = DumpReader(spark, data_dir).distinct("order_updates")
    samples = scoring.first_rows_as_json(
        updates, ["batch_id"], "update_id", list(ORDERS.columns)
    )
    return samples.select("batch_id", "sample_size", "last_update_id", "sample_json")


ROWS_TO_JSON_SQL = f"""
SELECT batch_id, count(*)::INT AS sample_size, max(update_id) AS last_update_id,
       to_json(list(struct_pack({ORDER_COLUMNS}) ORDER BY place))::VARCHAR AS sample_json
FROM ({_NUMBERED_UPDATES}) WHERE place <= 5 GROUP BY 1
"""


def build_validation_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a sample of the first rows and a scoring prompt for each export batch."""
    return scoring.with_prompt(rows_to_json(spark, data_dir), F.lit(ORDERS.name))


def dataset_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the prompt a model-gated load would send for each shop dataset, with five cleaned sample rows."""
    tables = DumpReader(spark, data_dir).shop()
    return scoring.build_dataset_prompts(
        {
            name: drop_copies_then_parse(DATASETS[name], df).drop(*METADATA_COLUMNS)
            for name, df in tables.items()
        }
    )


def score_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score purchase timestamp validity in 20-row chunks and return the minimum score per export batch."""
    return verdicts.combine_chunks(
        _compute_chunk_verdicts(spark, data_dir), ["batch_id"]
    )


def score_fallbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored verdict for each chunk, including the scorer's error message for failed calls."""
    return _compute_chunk_verdicts(spark, data_dir).select(
        "batch_id", "chunk_no", "status", "score", "error_text"
    )


SCORE_FALLBACKS_SQL = f"""
SELECT batch_id, (place - 1) // 20 AS chunk_no, if(count(order_id) = count(*), 'scored', 'error') AS status,
       CASE WHEN status = 'scored' THEN {quality_score_sql(f"count({PURCHASE_TIME})", "count(*)")}::DOUBLE END AS score,
       CASE WHEN status = 'error' THEN 'ValueError: A row has no order_id.' END AS error_text
FROM ({_NUMBERED_UPDATES}) GROUP BY 1, 2
"""

SCORE_SAMPLES_SQL = f"""
SELECT batch_id, count(*) AS chunks, count(error_text) AS failed_chunks, min(score) AS score,
       min(status) AS status, count(error_text) = 0 AND min(score) >= 7 AS passed
FROM ({SCORE_FALLBACKS_SQL}) GROUP BY 1
"""


def parse_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw scorer response into a typed verdict with strict and lenient gate results."""
    return _read_verdicts(spark, data_dir).select(
        "reply_id",
        "status",
        "score",
        verdicts.format_issues(F.col("issues")).alias("issues"),
        verdicts.passes(verdicts.STRICT_DEFAULT_SCORE).alias("passes_strict"),
        verdicts.passes(verdicts.LENIENT_DEFAULT_SCORE).alias("passes_batch"),
    )


PARSE_VERDICT_SQL = f"""
WITH {_VERDICTS_CTE} SELECT reply_id, status, score, issues, passes_strict, passes_batch FROM verdicts
"""


def format_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each response's score and issues for display in a report."""
    return _read_verdicts(spark, data_dir).select(
        "reply_id",
        "dataset",
        verdicts.format_score(F.col("score")).alias("score"),
        verdicts.format_issues(F.col("issues")).alias("issues"),
    )


FORMAT_VERDICT_SQL = f"""
WITH {_VERDICTS_CTE} SELECT reply_id, dataset, printf('%g/10', score) AS score, issues FROM verdicts
"""


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate whether each load can be published under the lenient and strict quality gates."""
    return verdicts.evaluate_load_gates(_read_verdicts(spark, data_dir))


QUALITY_GATE_SQL = f"""
WITH {_VERDICTS_CTE}
SELECT load_id, count(*) AS replies, count(*) FILTER (status = 'error') AS errors, min(score) AS lowest_score,
       bool_and(passes_batch) AS batch_passed, bool_and(passes_strict) AS strict_passed,
       coalesce(string_agg(DISTINCT dataset, ', ' ORDER BY dataset) FILTER (NOT passes_strict), '')
           AS failed_datasets
FROM verdicts GROUP BY 1
"""


def gate_issue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the scorer-reported issues for each dataset by the number of affected loads."""
    return verdicts.rank_issues(_read_verdicts(spark, data_dir))


GATE_ISSUE_RANKING_SQL = f"""
WITH {_VERDICTS_CTE}
SELECT dataset, issue, count(*) AS replies, count(DISTINCT load_id) AS loads,
       count(*) FILTER (score < 7) AS blocking_replies, avg(score) AS mean_score,
       rank() OVER (PARTITION BY dataset ORDER BY loads DESC) AS issue_rank
FROM (SELECT *, unnest(list_distinct(found)) AS issue FROM verdicts WHERE status = 'scored')
WHERE issue != 'None' GROUP BY 1, 2
"""
