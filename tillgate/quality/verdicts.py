"""Parse free-text scorer responses into validation results and derive pass/fail decisions.

A response has an ``outcome`` (answered, failed or skipped) and a ``reply_text``. Its validation result has a
``score``, a list of ``issues`` and a ``status``:

=========  ==========================================================
scored     the response is a single JSON object with a numeric score
unscored   the response is a single JSON object without the score key
skipped    no scorer was configured
error      the call failed, or the response is anything else
=========  ==========================================================
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillgate.functions.documents import as_array, as_number, as_text, parse_object
from tillgate.operators.frames import evaluate_once
from tillgate.operators.ranking import with_count_rank
from tillgate.quality.rules import PASS_THRESHOLD, MAX_SCORE

# JSON keys in a scorer response, and the placeholder for an empty list of issues.
SCORE_KEY = "quality_score_1_to_10"
ISSUES_KEY = "issues_found"
NO_ISSUES = "None"

# Defaults for results without a score: scheduled loads pass (lenient) and uploads fail (strict).
LENIENT_DEFAULT_SCORE = MAX_SCORE
STRICT_DEFAULT_SCORE = 0

_FENCE = "```"
_JSON_FENCE = "```json"
_WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x10000))))


def strip_json_fence(response: Column) -> Column:
    """Extract the first Markdown ``json`` code block, even if unclosed, falling back to the whole text."""
    fence_start = F.instr(response, _JSON_FENCE)
    fenced_text = F.substring_index(
        F.substr(response, fence_start + len(_JSON_FENCE)), _FENCE, 1
    )
    return F.btrim(
        F.when(fence_start > 0, fenced_text).otherwise(response), F.lit(_WHITE_SPACE)
    )


def with_validation_result(responses: DataFrame) -> DataFrame:
    """Add ``status``, ``score`` and the ``issues`` array, which is null unless there is a valid response."""
    stripped = responses.withColumn(
        "_text",
        F.when(F.col("outcome") == "answered", strip_json_fence(F.col("reply_text"))),
    )
    parsed = evaluate_once(
        stripped, _answer=parse_object(F.col("_text"), [SCORE_KEY, ISSUES_KEY])
    )

    payload = F.col("_answer")
    score = as_number(payload[SCORE_KEY])
    status = (
        F.when(F.col("outcome") == "skipped", "skipped")
        .when(score.isNotNull(), "scored")
        .when(payload.isNotNull() & payload[SCORE_KEY].isNull(), "unscored")
        .otherwise("error")
    )
    issues = F.coalesce(
        F.array_compact(F.transform(as_array(payload[ISSUES_KEY]), as_text)), F.array()
    )
    return (
        parsed.withColumns({"status": status, "score": score})
        .withColumn(
            "issues", F.when(F.col("status").isin("scored", "unscored"), issues)
        )
        .drop("_text", "_answer")
    )


def passes(missing_score: int, pass_mark: int = PASS_THRESHOLD) -> Column:
    """Return whether a validation result passes. Errors always fail, and the condition is never null."""
    return (F.col("status") != "error") & (
        F.coalesce("score", F.lit(missing_score)) >= pass_mark
    )


def format_issues(issues: Column) -> Column:
    """Format issues as a comma-separated string for reports, or ``"None"`` if the list is empty."""
    return F.when(F.array_size(issues) == 0, NO_ISSUES).otherwise(
        F.array_join(issues, ", ")
    )


def format_score(score: Column) -> Column:
    """Format a score as a string such as ``9/10`` or ``7.5/10``."""
    return F.concat(
        F.regexp_replace(score.cast("string"), r"\.0\z", ""), F.lit(f"/{MAX_SCORE}")
    )


def combine_chunks(
    results: DataFrame,
    group_by: Sequence[str],
    missing_score: int = STRICT_DEFAULT_SCORE,
) -> DataFrame:
    """Aggregate chunk results per group, taking the minimum score and an error status if any chunk had one."""
    combined = results.groupBy(*group_by).agg(
        F.count("*").alias("chunks"),
        F.count_if(F.col("status") == "error").alias("failed_chunks"),
        F.min("score").alias("score"),
        F.max("status").alias("status"),
        F.bool_and(passes(missing_score)).alias("passed"),
    )
    return combined.withColumn(
        "status", F.when(F.col("failed_chunks") > 0, "error").otherwise(F.col("status"))
    )


def evaluate_load_gates(results: DataFrame) -> DataFrame:
    """Report whether all validation results for each ``load_id`` pass the lenient and strict gates."""
    # The set holds only dataset names, so it stays small regardless of the number of responses per load.
    failed_datasets = F.collect_set(
        F.when(~passes(STRICT_DEFAULT_SCORE), F.col("dataset"))
    )
    return results.groupBy("load_id").agg(
        F.count("*").alias("replies"),
        F.count_if(F.col("status") == "error").alias("errors"),
        F.min("score").alias("lowest_score"),
        F.bool_and(passes(LENIENT_DEFAULT_SCORE)).alias("batch_passed"),
        F.bool_and(passes(STRICT_DEFAULT_SCORE)).alias("strict_passed"),
        F.array_join(F.sort_array(failed_datasets), ", ").alias("failed_datasets"),
    )


def rank_issues(results: DataFrame) -> DataFrame:
    """Rank the issues from scored results within each dataset by the number of affected loads."""
    issue = F.explode(F.array_remove(F.array_distinct("issues"), NO_ISSUES))
    exploded_issues = results.filter(F.col("score").isNotNull()).select(
        "dataset", "load_id", "score", issue.alias("issue")
    )
    issue_stats = exploded_issues.groupBy("dataset", "issue").agg(
        F.count("*").alias("replies"),
        F.count_distinct("load_id").alias("loads"),
        F.count_if(F.col("score") < PASS_THRESHOLD).alias("blocking_replies"),
        F.avg("score").alias("mean_score"),
    )
    return with_count_rank(issue_stats, ["dataset"], "loads", "issue_rank")
