"""An exact edit-distance self-join that uses blocking to avoid all-pairs comparison.

If a string is split into k + 1 segments, any string within k edits contains one of them unchanged, near its
original position (Li et al., "Pass-Join", VLDB 2011). Strings are therefore compared only within blocks that
share a segment. An oversized block, such as everyone with a common first name, is split recursively by
removing the shared segment and blocking on the remainder. This produces no false negatives.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillgate.operators.frames import union_by_name
from tillgate.operators.joins import skew_join
from tillgate.session import write_intermediate_table


def find_similar_texts(
    df: DataFrame,
    by: Sequence[str],
    text_col: str,
    max_distance: int,
    split_threshold: int = 32,
) -> DataFrame:
    """Find all pairs of distinct strings in each group that are at most ``max_distance`` edits apart.

    Returns the group columns, ``text_a`` < ``text_b`` and their Levenshtein ``distance`` in code points.
    ``split_threshold`` only affects performance: a block is split while its probe and target counts both exceed it.
    """
    texts_df = df.select(*by, F.col(text_col).alias("text")).dropna().distinct()
    # Emit each string once as a target, and once as a probe for each candidate target length up to its own.
    role = F.explode(
        F.sequence(F.lit(-1), F.least(F.lit(max_distance), F.length("text")))
    )
    pending_df = texts_df.select("*", role.alias("role")).select(
        *by,
        "text",
        (F.col("role") >= 0).alias("is_probe"),
        F.greatest("role", F.lit(0)).alias("surplus"),
        F.col("text").alias("rest"),
        F.xxhash64(F.lit(0), *by).alias("block"),
    )

    candidate_dfs = []
    while True:
        blocked_df = write_intermediate_table(
            _flag_oversized_blocks(
                _split_blocks(pending_df, max_distance), max_distance, split_threshold
            )
        )
        candidate_dfs.append(blocked_df.filter(~F.col("crowded")))
        pending_df = blocked_df.filter("crowded").drop("crowded")
        if pending_df.isEmpty():
            return _compare_candidates(union_by_name(candidate_dfs), by, max_distance)
        pending_df = pending_df.distinct()


def _split_blocks(entries_df: DataFrame, max_distance: int) -> DataFrame:
    """Assign each entry to one block per candidate segment, and remove that segment from ``rest``."""
    num_segments = max_distance + 1
    segment = F.col("segment")
    length_diff = F.col("surplus")
    remainder = F.col("rest")
    target_length = F.length(remainder) - length_diff
    start = F.floor(segment * target_length / num_segments).cast("int")
    width = F.floor((segment + 1) * target_length / num_segments).cast("int") - start

    # At least one shared segment i has at most i edits before it and k - i after it, which bounds its shift.
    edits_after = max_distance - segment
    shifts = F.sequence(
        F.greatest(-segment, length_diff - edits_after),
        F.least(segment, length_diff + edits_after),
    )
    offset = start + F.col("shift")
    return (
        entries_df.withColumn(
            "segment", F.explode(F.sequence(F.lit(0), F.lit(max_distance)))
        )
        .withColumn(
            "shift",
            F.explode(F.when(F.col("is_probe"), shifts).otherwise(F.array(F.lit(0)))),
        )
        .filter((offset >= 0) & (offset + width <= F.length(remainder)))
        .withColumns(
            {
                "block": F.xxhash64(
                    "block",
                    target_length,
                    segment,
                    F.substr(remainder, offset + 1, width),
                ),
                "rest": F.concat(
                    F.substr(remainder, F.lit(1), offset),
                    F.substr(remainder, offset + width + 1),
                ),
            }
        )
        .drop("segment", "shift")
    )


def _flag_oversized_blocks(
    entries_df: DataFrame, max_distance: int, split_threshold: int
) -> DataFrame:
    """Flag blocks to split again, except those with so little text left that all targets match anyway."""
    oversized_df = (
        entries_df.filter(F.length("rest") - F.col("surplus") > max_distance)
        .groupBy("block")
        .agg(
            (
                F.least(F.count_if("is_probe"), F.count_if(~F.col("is_probe")))
                > split_threshold
            ).alias("crowded")
        )
        .filter("crowded")
    )
    return skew_join(entries_df, oversized_df, "block", "left").fillna(
        {"crowded": False}
    )


def _compare_candidates(
    entries_df: DataFrame, by: Sequence[str], max_distance: int
) -> DataFrame:
    probes_df = entries_df.filter("is_probe").select(
        *by, "block", F.col("text").alias("probe")
    )
    targets_df = entries_df.filter(~F.col("is_probe")).select(
        *by, "block", F.col("text").alias("target")
    )
    is_ordered_pair = (F.length("target") < F.length("probe")) | (
        F.col("target") < F.col("probe")
    )
    return (
        skew_join(probes_df, targets_df, [*by, "block"])
        .filter(is_ordered_pair)
        .select(
            *by,
            F.least("target", "probe").alias("text_a"),
            F.greatest("target", "probe").alias("text_b"),
            F.levenshtein("target", "probe", max_distance).alias("distance"),
        )
        .filter(F.col("distance") >= 0)
        .distinct()
    )
