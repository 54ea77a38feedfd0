"""Test generic operators against brute-force results, with input spread across many partitions."""

from __future__ import annotations

import itertools
import statistics
from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.brute_force import levenshtein_distance
from tests.support import assert_rows, executed_plan, collect_rows
from tillgate.operators.cooccurrence import find_frequent_pairs
from tillgate.operators.graph import connected_components
from tillgate.operators.joins import asof_join, skew_join
from tillgate.operators.ranking import top_n_per_group, with_count_rank, with_share
from tillgate.operators.running import (
    exact_median,
    exact_percentile,
    with_row_number,
    with_value_ranks,
    with_running_aggregates,
)
from tillgate.operators.sampling import bounded_sample, head, stratified_sample, tail
from tillgate.operators.similarity import find_similar_texts
from tillgate.session import scoped_conf, create_local_dataframe

pytestmark = pytest.mark.usefixtures("many_tasks")


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_skew_join_matches_regular_join(spark, how):
    facts_df = create_local_dataframe(
        spark,
        [("a", 1), ("a", 2), ("", 3), (None, 4), ("c", 5)],
        "key string, fact int",
    )
    lookup_df = create_local_dataframe(
        spark, [("a", 10), ("a", 11), (None, 12), ("d", 13)], "key string, detail int"
    )
    assert_rows(
        skew_join(facts_df, lookup_df, "key", how),
        collect_rows(facts_df.join(lookup_df, "key", how)),
    )


def test_null_safe_skew_join_distinguishes_null_from_empty_string(spark):
    facts_df = create_local_dataframe(spark, [("",), (None,)], "key string")
    lookup_df = create_local_dataframe(spark, [(None, 1)], "key string, detail int")
    assert_rows(skew_join(facts_df, lookup_df, "key", nulls_match=True), [(None, 1)])


def test_skew_join_splits_hot_key_when_regular_join_does_not(spark):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key")
    facts_df = spark.range(0, 60_000, numPartitions=8).select(
        key, F.md5(F.col("id").cast("string")).alias("fact")
    )
    lookup_df = facts_df.groupBy("key").count()
    low_skew_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with scoped_conf(spark, low_skew_thresholds):
        assert "skew=true" in executed_plan(
            skew_join(facts_df, lookup_df, "key").agg(F.max("fact"), F.sum("count"))
        )
        assert "skew=true" not in executed_plan(
            facts_df.join(lookup_df, "key").agg(F.max("fact"), F.sum("count"))
        )


@pytest.mark.parametrize("by", [["group"], []])
def test_running_aggregates_span_partitions(spark, by):
    rng = Random(2)
    rows = [
        (rng.choice(["hot"] * 8 + ["a", "z", None]), n, rng.choice([None, 1, 5, -2]))
        for n in range(400)
    ]
    result_df = with_running_aggregates(
        create_local_dataframe(spark, rows, "group string, place int, value int"),
        by,
        ["place"],
        before={"sum_before": (F.sum, F.col("value"))},
        after={"next_place": (F.min, F.col("place"))},
    )

    def build_expected_row(group, position, value):
        group_rows = [row for row in rows if not by or row[0] == group]
        preceding_values = [
            v for _, p, v in group_rows if p < position and v is not None
        ]
        following_positions = [p for _, p, _ in group_rows if p > position]
        return (
            group,
            position,
            value,
            sum(preceding_values) if preceding_values else None,
            min(following_positions, default=None),
        )

    assert_rows(result_df, itertools.starmap(build_expected_row, rows))


def test_with_row_number_distributes_single_group_across_partitions(spark):
    numbered_df = with_row_number(
        spark.range(5_000).withColumn("group", F.lit("only")),
        ["group"],
        ["id"],
        "place",
    )
    rows = collect_rows(numbered_df.select("id", "place", F.spark_partition_id()))
    assert sorted(row[:2] for row in rows) == [(n, n + 1) for n in range(5_000)]
    assert max(Counter(row[2] for row in rows).values()) < 2_500


def test_quantiles_are_exact_with_duplicate_values(spark):
    rng = Random(3)
    rows = [
        (rng.choice([0] * 20 + list(range(40))), rng.randrange(12), rng.randint(1, 3))
        for _ in range(300)
    ]
    ranked_df = with_value_ranks(
        create_local_dataframe(spark, rows, "group int, value int, count int"),
        ["group"],
        "value",
    )
    result_df = ranked_df.groupBy("group").agg(
        exact_median("value").cast("double"), exact_percentile("value", 90)
    )

    values_by_group = defaultdict(list)
    for group, value, count in rows:
        values_by_group[group] += [value] * count
    assert_rows(
        result_df,
        [
            (g, float(statistics.median(v)), sorted(v)[-(-9 * len(v) // 10) - 1])
            for g, v in values_by_group.items()
        ],
    )


def test_asof_join_matches_latest_row_at_or_before_each_event(spark):
    rng = Random(4)
    keys = ["hot"] * 5 + ["a", None]
    timestamps = [None, *range(40)]
    events = [
        (n, rng.choice([*keys, "unknown"]), rng.choice(timestamps)) for n in range(300)
    ]
    history = [
        (rng.choice(keys), rng.choice(timestamps), n, rng.choice([None, n]))
        for n in range(40)
    ]
    joined_df = asof_join(
        create_local_dataframe(spark, events, "event int, key string, at int"),
        create_local_dataframe(
            spark, history, "key string, since int, number int, value int"
        ),
        ["key"],
        "at",
        ["since", "number"],
    )

    def find_latest_match(key, event_time):
        candidates = [
            row[1:]
            for row in history
            if None not in (key, event_time, row[1])
            and row[0] == key
            and row[1] <= event_time
        ]
        return max(candidates, default=(None, None, None))

    assert_rows(
        joined_df,
        [
            (n, key, event_time, *find_latest_match(key, event_time))
            for n, key, event_time in events
        ],
    )


def test_top_n_per_group_applies_limit_before_shuffle(spark):
    top_df = top_n_per_group(
        spark.range(1_000).withColumn("group", F.col("id") % 2),
        ["group"],
        [F.desc("id")],
        2,
    )
    assert_rows(top_df, [(999, 1, 1), (997, 1, 2), (998, 0, 1), (996, 0, 2)])
    assert "row_number(), 2, Partial" in executed_plan(top_df)


def test_ties_get_same_rank_and_zero_total_gives_null_share(spark):
    df = create_local_dataframe(
        spark,
        [("a", 5), ("a", 5), ("a", 10), ("a", 0), (None, 0)],
        "group string, n int",
    )
    ranked_df = with_share(
        with_count_rank(df, ["group"], "n", "rank"), "n", by=["group"]
    )
    assert_rows(
        ranked_df,
        [
            ("a", 10, 1, 0.5),
            *[("a", 5, 2, 0.25)] * 2,
            ("a", 0, 4, 0.0),
            (None, 0, 1, None),
        ],
    )


def test_head_and_tail_return_at_most_available_rows(spark):
    df = create_local_dataframe(spark, [("b",), (None,), ("b",), ("B",)], "name string")
    assert_rows(head(df, ["name"], 2), [(1, None), (2, "B")])
    assert_rows(tail(df, ["name"], 9), [(1, None), (2, "B"), (3, "b"), (4, "b")])


def test_stratified_sample_is_exact_size_uniform_and_deterministic(spark):
    pairs = (
        [("large", f"{n:04}") for n in range(2_000)]
        + [("large", "0000")] * 500
        + [(None, "x"), ("void", None)]
    )
    df = create_local_dataframe(spark, pairs, "stratum string, unit string")
    sample = collect_rows(stratified_sample(df, "stratum", "unit", 200, seed=42))

    assert Counter((row[0], *row[2:]) for row in set(sample)) == {
        ("large", 2_000, 10.0): 200,
        (None, 1, 1.0): 1,
    }
    assert 850 < statistics.mean(int(row[1]) for row in sample if row[0]) < 1_150
    assert_rows(
        stratified_sample(df.repartition(5), "stratum", "unit", 200, seed=42), sample
    )
    assert (
        len(
            set(sample)
            & set(collect_rows(stratified_sample(df, "stratum", "unit", 200, seed=43)))
        )
        < 50
    )


def test_connected_components_handles_long_chains_hubs_and_cycles(spark):
    rng = Random(5)
    chain = rng.sample(range(200), 200)
    edges = [
        *itertools.pairwise(chain),
        *((999, leaf) for leaf in range(800, 950)),
        (700, 700),
    ]
    edges += [(rng.randrange(300, 500), rng.randrange(300, 500)) for _ in range(140)]

    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert_rows(
        connected_components(
            create_local_dataframe(spark, edges, "one int, other int")
        ),
        expected,
    )


def test_connected_components_planning_does_not_stall_over_many_iterations(spark):
    roots_df = connected_components(
        spark.range(20_000).select("id", (F.col("id") + 1).alias("next"))
    )
    assert_rows(roots_df.groupBy("root").count(), [(0, 20_000)])


@pytest.mark.parametrize(
    ("max_distance", "crowd"), [(2, 1_000), (2, 2), (1, 2), (3, 8)]
)
def test_find_similar_texts_is_independent_of_block_size(spark, max_distance, crowd):
    rng = Random(6)

    def make_word(length_bound):
        return "".join(
            rng.choices("abé\N{GRINNING FACE}", k=rng.randrange(length_bound))
        )

    texts = [make_word(7) for _ in range(150)] + [
        f"{make_word(3)}maria da {make_word(5)}" for _ in range(150)
    ]
    rows = {(rng.choice(["here", "here", "there"]), text) for text in texts}
    expected = [
        (group, a, b, distance)
        for (group, a), (other_group, b) in itertools.combinations(sorted(rows), 2)
        if group == other_group
        and (distance := levenshtein_distance(a, b)) <= max_distance
    ]
    df = create_local_dataframe(
        spark, [*rows, ("here", None), (None, "ab")], "group string, name string"
    )
    assert_rows(
        find_similar_texts(df, ["group"], "name", max_distance, crowd), expected
    )


@pytest.mark.parametrize(
    ("min_baskets", "tile_size"), [(3, 64), (3, 4), (2, 2), (1, 4)]
)
def test_find_frequent_pairs_is_independent_of_tile_size(spark, min_baskets, tile_size):
    rng = Random(7)
    baskets = [
        rng.sample(range(40), size)
        for size in [40, 30, 30, 12] + rng.choices(range(1, 7), k=50)
    ]
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in itertools.combinations(sorted(basket), 2)
    )

    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    result_df = find_frequent_pairs(
        create_local_dataframe(spark, rows, "basket int, item int"),
        min_baskets,
        tile_size,
    )
    assert_rows(
        result_df,
        [
            (a, b, n, item_counts[a], item_counts[b])
            for (a, b), n in pair_counts.items()
            if n >= min_baskets
        ],
    )


def test_find_frequent_pairs_avoids_pair_explosion_on_large_baskets(spark):
    """Enumerating all pairs in the two large baskets would produce ten billion rows."""
    item = F.col("id")
    basket_items_df = spark.range(100_000).select(
        F.explode(F.array(F.lit(-1), F.lit(-2), F.floor(item / 2))), item
    )
    result_df = find_frequent_pairs(basket_items_df.toDF("basket", "item"), 3)
    assert sorted(collect_rows(result_df)) == [
        (n, n + 1, 3, 3, 3) for n in range(0, 100_000, 2)
    ]


def test_bounded_sample_has_requested_size_and_is_independent_of_partitioning(spark):
    sample = bounded_sample(spark.range(5000, numPartitions=1), 40).collect()
    assert len(sample) == 40
    assert_rows(
        bounded_sample(spark.range(5000, numPartitions=7), 40), map(tuple, sample)
    )
