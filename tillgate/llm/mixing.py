"""Sample a corpus to match target shares of sources, languages and topics at once, using only built-in functions.

Iterative proportional fitting (Deming and Stephan, 1940) operates on *cells*, the observed combinations of dimension
values. It rescales their sampling rates to match each dimension's token shares in turn until convergence. Each document
is then sampled with its cell's probability. The corpus is aggregated once, and the loop processes only the cells.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillgate.functions.numbers import deterministic_uniform
from tillgate.llm.texts import text_or_empty
from tillgate.operators.frames import count_true, union_by_name
from tillgate.operators.joins import skew_join
from tillgate.session import scratch_tables, write_intermediate_table

log = logging.getLogger(__name__)

_CELLS_PER_TASK = 1_000_000
# Without a cap, the rate of a cell that cannot meet its target grows every iteration. Rates >= 1 sample the whole cell.
_MAX_RATE = 1e9


def sample_mixture(
    docs: DataFrame,
    targets: Mapping[str, DataFrame],
    *,
    token_share: float = 0.5,
    key: Sequence[str] = ("doc_id",),
    seed: int = 0,
) -> DataFrame:
    """Return every row of ``docs`` with its calibrated ``probability`` and a ``sampled`` flag.

    See :func:`fit_sampling_probabilities` for the other arguments. Sampling hashes ``seed`` and the ``key`` columns,
    so it is deterministic and rows with equal keys, including nulls, get the same random value. Existing
    ``probability`` and ``sampled`` columns are replaced, other columns pass through, and empty input returns no rows.
    """
    cells = fit_sampling_probabilities(docs, targets, token_share=token_share).select(
        *targets, "probability"
    )
    joined = skew_join(docs.drop("probability"), cells, list(targets), nulls_match=True)
    return joined.withColumn(
        "sampled", deterministic_uniform(seed, *key) < F.col("probability")
    )


def fit_sampling_probabilities(
    docs: DataFrame,
    targets: Mapping[str, DataFrame],
    *,
    token_share: float = 0.5,
    tolerance: float = 1e-4,
    max_iterations: int = 100,
) -> DataFrame:
    """Return one row per cell with its dimension values, ``n_tokens`` and sampling ``probability``.

    ``docs`` has ``n_tokens`` and a column for every key of ``targets``. Each target has that column and a ``weight``.
    The expected sample contains ``token_share`` of all tokens, split in each dimension in proportion to the weights of
    the values that have tokens. Values without a positive weight are never sampled, and weights for the same value are
    summed. Null is treated as a regular value, and null or negative token counts are treated as 0.

    Sampling is without replacement. If a target exceeds the available tokens, all of them are sampled, the last
    dimension gets the closest fit, and a warning reports the deviation from the target shares.
    """
    if not targets or not 0 < token_share <= 1:
        raise ValueError(
            "Mixing needs a target, and a token share above 0 and at most 1."
        )
    # Alias the dimensions by position so their names cannot collide with the loop's working columns.
    aliases = {name: f"value_{index}" for index, name in enumerate(targets)}
    token_sum = F.sum(F.greatest(F.col("n_tokens").cast("long"), F.lit(0))).alias(
        "n_tokens"
    )

    with scratch_tables(docs.sparkSession) as save:
        cells = save(
            docs.groupBy(
                *(F.col(name).alias(alias) for name, alias in aliases.items())
            ).agg(token_sum)
        )
        n_cells, token_budget = cells.agg(
            F.count("*"), F.coalesce(F.sum("n_tokens") * token_share, F.lit(0.0))
        ).first()
        n_partitions = max(math.ceil(n_cells / _CELLS_PER_TASK), 1)
        cells = cells.coalesce(n_partitions)
        for name, alias in aliases.items():
            token_targets = _compute_token_targets(
                cells, alias, targets[name].select(name, "weight"), token_budget
            )
            cells = save(
                skew_join(cells, token_targets, alias, nulls_match=True)
            ).coalesce(n_partitions)

        cells = cells.withColumn("rate", F.lit(float(token_share)))
        for _ in range(max_iterations):
            cells = save(
                reduce(
                    _rescale_rates,
                    aliases.values(),
                    cells.withColumn("before", _sampling_probability()),
                )
            ).coalesce(n_partitions)
            if cells.filter(
                F.abs(_sampling_probability() - F.col("before"))
                > tolerance * F.col("before")
            ).isEmpty():
                break

        marginals = union_by_name(
            _compute_marginals(cells, alias).select("goal", "drawn")
            for alias in aliases.values()
        )
        max_error = marginals.agg(F.max(F.expr("abs(goal - drawn)"))).first()[0] or 0
        if max_error > 10 * tolerance * token_budget:
            log.warning(
                "A target share is missed by %.2f%% of the sample.",
                100 * max_error / token_budget,
            )
        dimension_cols = (F.col(alias).alias(name) for name, alias in aliases.items())
        return write_intermediate_table(
            cells.select(
                *dimension_cols,
                "n_tokens",
                _sampling_probability().alias("probability"),
            )
        )


def build_explicit_target(
    spark: SparkSession, dimension: str, weights: Mapping[str | None, float]
) -> DataFrame:
    """Build a target from an explicit mapping of dimension values to weights."""
    rows = (
        F.struct(
            F.lit(value).cast("string").alias(dimension),
            F.lit(float(weight)).alias("weight"),
        )
        for value, weight in weights.items()
    )
    return spark.range(1).select(F.inline(F.array(*rows)))


def build_temperature_target(
    docs: DataFrame, dimension: str, exponent: float
) -> DataFrame:
    """Weight each value by its token count raised to ``exponent``: 1 preserves the shares, 0 makes them uniform."""
    return docs.groupBy(dimension).agg(
        F.pow(F.sum(F.greatest("n_tokens", F.lit(0))), exponent).alias("weight")
    )


def word_count(text: Column) -> Column:
    """Count whitespace-separated words to estimate tokens without a tokenizer. Null text counts as 0."""
    return F.regexp_count(text_or_empty(text), F.lit(r"\S+")).cast("long")


def classify_topic_by_keywords(
    text: Column, topics: Mapping[str, Sequence[str]], default: str = "general"
) -> Column:
    """Return the topic with the most lowercase keyword matches (the first on ties), or ``default`` if none match."""
    lowered = F.lower(text_or_empty(text))
    candidates = (
        F.struct(
            count_true(lowered.contains(keyword) for keyword in keywords).alias(
                "found"
            ),
            F.lit(-index).alias("precedence"),
            F.lit(topic).alias("topic"),
        )
        for index, (topic, keywords) in enumerate({default: (), **topics}.items())
    )
    return F.array_max(F.array(*candidates))["topic"]


def _sampling_probability() -> Column:
    return F.least("rate", F.lit(1.0))


def _compute_marginals(cells: DataFrame, value: str) -> DataFrame:
    """Return the target token count and the expected count at the current rates for each value of one dimension."""
    expected_tokens = F.sum(F.col("n_tokens") * _sampling_probability())
    return cells.groupBy(value).agg(
        F.max(f"{value}_goal").alias("goal"), expected_tokens.alias("drawn")
    )


def _rescale_rates(cells: DataFrame, value: str) -> DataFrame:
    """Rescale the sampling rates to match one dimension's token targets."""
    factor = F.coalesce(F.try_divide("goal", "drawn"), F.lit(0.0)).alias("factor")
    # With this hint, cells that fit in one partition need neither a shuffle nor a broadcast job.
    factors = (
        _compute_marginals(cells, value).select(value, factor).hint("shuffle_hash")
    )
    joined = skew_join(cells, factors, value, nulls_match=True)
    return joined.withColumn(
        "rate", F.least(F.expr("rate * factor"), F.lit(_MAX_RATE))
    ).drop("factor")


def _compute_token_targets(
    cells: DataFrame, value: str, target: DataFrame, token_budget: float
) -> DataFrame:
    """Return the target token count for each observed value of one dimension."""
    weights = target.toDF(value, "weight").filter(
        (F.col("weight") > 0) & (F.col("weight") < math.inf)
    )
    token_counts = cells.groupBy(value).agg(F.sum("n_tokens").alias("n_tokens"))
    weight = F.sum(F.when(F.col("n_tokens") > 0, F.col("weight").cast("double"))).alias(
        "weight"
    )
    weighted = (
        skew_join(token_counts, weights, value, "left", nulls_match=True)
        .groupBy(value)
        .agg(weight)
    )
    share = F.try_divide("weight", weighted.agg(F.sum("weight")).scalar())
    return weighted.select(
        value, F.coalesce(share * token_budget, F.lit(0.0)).alias(f"{value}_goal")
    )
