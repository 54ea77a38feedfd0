"""Quality gates that decide whether staged tables can be published."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillgate.datasets import Dataset
from tillgate.operators.frames import any_of
from tillgate.quality.rules import PASS_THRESHOLD, MAX_SCORE, Rules, quality_score
from tillgate.quality.scoring import (
    SAMPLE_SIZE,
    Scorer,
    call_scorer,
    build_dataset_prompts,
)
from tillgate.quality.verdicts import (
    LENIENT_DEFAULT_SCORE,
    NO_ISSUES,
    passes,
    with_validation_result,
)
from tillgate.sources.store import WriteMetricsSpec, StagedTable

_VIOLATION_PREFIX = "_broke_"


@dataclass(frozen=True)
class ValidationResult:
    """The result of validating one dataset. ``score`` is None if the scorer returned no score."""

    passed: bool
    score: float | None
    issues: tuple[str, ...] = ()
    status: str = "scored"
    clean_rows: int | None = None

    def describe(self, dataset_name: str) -> str:
        score_text = (
            f"no score ({self.status})"
            if self.score is None
            else f"score {self.score:g}/{MAX_SCORE}"
        )
        return f"Dataset {dataset_name} has {score_text}. Issues: {', '.join(self.issues) or NO_ISSUES}."


class Gate(Protocol):
    def measure(self, dataset: Dataset, df: DataFrame) -> WriteMetricsSpec:
        """Return the metrics to collect while the cleaned rows are written."""

    def judge(self, tables: Mapping[str, StagedTable]) -> dict[str, ValidationResult]:
        """Return a validation result for each staged table."""


@dataclass(frozen=True)
class RuleGate:
    """Validates every row against rules during the write, avoiding a second scan."""

    rules: Rules
    empty_score: int = LENIENT_DEFAULT_SCORE
    pass_mark: int = PASS_THRESHOLD

    def measure(self, dataset: Dataset, df: DataFrame) -> WriteMetricsSpec:
        flags = {
            _VIOLATION_PREFIX + rule: condition
            for rule, condition in self.rules(dataset, df).items()
        }
        clean_count = F.count_if(~any_of(map(F.col, flags)))
        # A dataset with no applicable rules always passes, even if it is empty.
        score = F.coalesce(
            quality_score(clean_count, F.count("*")),
            F.lit(self.empty_score if flags else MAX_SCORE),
        )
        metrics = {flag: F.count_if(flag) for flag in flags} | {
            "clean_rows": clean_count,
            "score": score,
        }
        return WriteMetricsSpec(metrics, helpers=flags)

    def judge(self, tables: Mapping[str, StagedTable]) -> dict[str, ValidationResult]:
        return {name: self._verdict(table.figures) for name, table in tables.items()}

    def _verdict(self, metrics: Mapping[str, int]) -> ValidationResult:
        violations = (
            name
            for name, count in metrics.items()
            if name.startswith(_VIOLATION_PREFIX) and count
        )
        issues = tuple(
            sorted(name.removeprefix(_VIOLATION_PREFIX) for name in violations)
        )
        score = metrics["score"]
        return ValidationResult(
            score >= self.pass_mark, score, issues, clean_rows=metrics["clean_rows"]
        )


@dataclass(frozen=True)
class ModelGate:
    """Sends a sample of each dataset to a scorer, with one call per dataset.

    A failed call or an invalid response blocks the load and is reported with its underlying cause.
    """

    scorer: Scorer | None
    missing_score: int = LENIENT_DEFAULT_SCORE
    sample_size: int = SAMPLE_SIZE
    pass_mark: int = PASS_THRESHOLD

    def measure(self, dataset: Dataset, df: DataFrame) -> WriteMetricsSpec:
        return WriteMetricsSpec()

    def judge(self, tables: Mapping[str, StagedTable]) -> dict[str, ValidationResult]:
        if not tables:
            return {}
        prompts = build_dataset_prompts(
            {name: table.read() for name, table in tables.items()}, self.sample_size
        )
        requests = prompts.select("dataset", "prompt")
        results = with_validation_result(
            call_scorer(requests, "prompt", self.scorer, calls_per_task=len(tables))
        )
        error_message = F.coalesce(
            "error_text", F.concat(F.lit("Unusable answer: "), "reply_text")
        )
        decisions = results.select(
            "dataset",
            "status",
            "score",
            passes(self.missing_score, self.pass_mark).alias("passed"),
            F.coalesce("issues", F.array_compact(F.array(error_message))).alias(
                "issues"
            ),
        )
        return {
            row.dataset: ValidationResult(
                row.passed, row.score, tuple(row.issues), row.status
            )
            for row in decisions.collect()
        }
