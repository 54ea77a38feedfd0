"""Row-level validation rules and the quality score (1 to 10) derived from them.

A rule set maps a dataset and its rows to named conditions. Each condition is true for rows that violate the
rule and is never null.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillgate.datasets import DATASETS, Dataset
from tillgate.functions.numbers import zero_if_null
from tillgate.functions.text import is_valid_email, is_valid_id, is_full_match
from tillgate.functions.times import get_shop_timestamp
from tillgate.operators.frames import any_of, union_by_name
from tillgate.quality.cleaning import OCCURRENCE_COUNT_COLUMN, deduplicate_with_counts

# Maximum score, and the minimum score required to publish data.
MAX_SCORE = 10
PASS_THRESHOLD = 7
# Maximum plausible price, freight or payment amount.
MAX_AMOUNT = 10_000
# Maximum number of state codes to hold in driver memory.
MAX_STATE_CODES = 10_000

Rules = Callable[[Dataset, DataFrame], Mapping[str, Column]]


def quality_score(clean_count: Column, total_count: Column) -> Column:
    """Scale the fraction of clean rows to 10, rounded down with a minimum of 1. Null if there are no rows."""
    raw_score = F.call_function("div", clean_count * MAX_SCORE, total_count)
    return F.when(total_count > 0, F.greatest(raw_score, F.lit(1))).cast("int")


def list_state_codes(states: DataFrame) -> list[str]:
    """Collect the valid state codes so that validation needs no join. Raise if the table is too large."""
    codes = [
        row.state_code for row in states.select("state_code").take(MAX_STATE_CODES + 1)
    ]
    if len(codes) > MAX_STATE_CODES:
        raise ValueError(
            f"A table of more than {MAX_STATE_CODES} rows cannot be the list of states."
        )
    return [code for code in codes if code is not None]


def standard_rules(state_codes: Sequence[str] | None = None) -> Rules:
    """Build rules for the amount, email, ID, state and required columns present in a dataset.

    Without ``state_codes``, any two uppercase letters are accepted as a state.
    """

    def is_valid_state(state: Column) -> Column:
        if state_codes is None:
            return is_full_match(state, "[A-Z]{2}")
        return state.isNotNull() & state.isin(list(state_codes))

    def build_conditions(dataset: Dataset, rows: DataFrame) -> dict[str, Column]:
        def get_column(name: str) -> Column:
            return (
                get_shop_timestamp(rows, name) if name in dataset.times else F.col(name)
            )

        checks = {
            "bad_amount": (
                dataset.amounts,
                lambda amount: amount.isNotNull() & amount.between(0, MAX_AMOUNT),
            ),
            "bad_email": ([dataset.email], is_valid_email),
            "bad_id": (dataset.ids, is_valid_id),
            "bad_state": ([dataset.state], is_valid_state),
            "missing_value": (dataset.essential, F.isnotnull),
        }
        violations = {
            rule: [
                ~is_valid(get_column(name)) for name in columns if name in rows.columns
            ]
            for rule, (columns, is_valid) in checks.items()
        }
        return {
            rule: any_of(conditions)
            for rule, conditions in violations.items()
            if conditions
        }

    return build_conditions


def basic_rules(dataset: Dataset, rows: DataFrame) -> dict[str, Column]:
    """Check only for signs of a wrong or corrupt file: a malformed key or, for contacts, an email without ``@``."""
    if dataset.email:
        return {
            "bad_email": F.col(dataset.email).isNull()
            | ~F.col(dataset.email).contains("@")
        }
    return {"bad_id": ~is_valid_id(F.col(dataset.key[0]))}


def not_null_rules(*columns: str) -> Rules:
    """Build a not-null rule for each of the given columns present in a dataset."""
    return lambda dataset, rows: {
        f"missing_{name}": F.isnull(name) for name in columns if name in rows.columns
    }


def score_tables(tables: Mapping[str, DataFrame], rules: Rules) -> DataFrame:
    """Return one row per dataset and rule, with its ``broken_rows`` count and the dataset's totals and score.

    Every occurrence of a row after the first violates an additional ``duplicate_row`` rule.
    """
    return union_by_name(
        _score_table(DATASETS[name], df, rules) for name, df in tables.items()
    )


def _score_table(dataset: Dataset, rows: DataFrame, rules: Rules) -> DataFrame:
    violations = rules(dataset, rows)
    flagged = deduplicate_with_counts(rows).select(
        OCCURRENCE_COUNT_COLUMN,
        *(condition.alias(rule) for rule, condition in violations.items()),
    )
    count_exprs = {
        rule: F.when(F.col(rule), F.col(OCCURRENCE_COUNT_COLUMN)) for rule in violations
    } | {"duplicate_row": F.col(OCCURRENCE_COUNT_COLUMN) - 1}
    totals = flagged.agg(
        *(zero_if_null(F.sum(expr)).alias(rule) for rule, expr in count_exprs.items()),
        zero_if_null(F.sum(OCCURRENCE_COUNT_COLUMN)).alias("total_rows"),
        F.count_if(~any_of(map(F.col, violations))).alias("clean_rows"),
    )
    return totals.unpivot(
        ["total_rows", "clean_rows"], list(count_exprs), "rule", "broken_rows"
    ).select(
        F.lit(dataset.name).alias("dataset"),
        "rule",
        "broken_rows",
        "total_rows",
        "clean_rows",
        quality_score(F.col("clean_rows"), F.col("total_rows")).alias("score"),
    )
