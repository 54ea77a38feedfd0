"""Exact co-occurrence counts for frequent item pairs, without enumerating all pairs in very large baskets.

Two items that share s baskets still share one after each defers s - 1 of its baskets, provided all items
use the same basket ordering (the prefix filter of Chaudhuri et al., ICDE 2006). Each item defers its largest
baskets. Candidate pairs are generated from the rest, and deferred baskets are only probed for each candidate,
so a basket that holds a third of all rows costs a lookup instead of a quadratic self-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillgate.operators.joins import skew_join
from tillgate.operators.ranking import top_n_per_group
from tillgate.session import materialize

_PAIR_COLUMNS = ("item_a", "item_b")


def find_frequent_pairs(
    memberships: DataFrame, min_baskets: int, tile_size: int = 64
) -> DataFrame:
    """Return the pairs ``item_a`` < ``item_b`` that co-occur in at least ``min_baskets`` baskets.

    ``memberships`` must contain distinct, non-null ``(basket, item)`` rows. The result has basket counts for the
    pair, ``baskets_both``, and for each item, ``baskets_a`` and ``baskets_b``. ``tile_size`` only affects
    performance: larger baskets are deferred where possible, and otherwise split into tiles of that size.
    """
    frequent_items = memberships.groupBy("item").agg(F.count("*").alias("baskets"))
    frequent_items = frequent_items.filter(F.col("baskets") >= min_baskets)
    eligible = skew_join(memberships, frequent_items, "item", "semi")
    basket_sizes = (
        eligible.groupBy("basket")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )
    basket_items = materialize(skew_join(eligible, basket_sizes, "basket"))

    large_baskets = basket_items.filter(F.col("size") > tile_size)
    if large_baskets.isEmpty():
        pairs = _count_pairs(basket_items, tile_size)
    else:
        deferred = top_n_per_group(
            large_baskets, ["item"], [F.desc("size"), "basket"], min_baskets - 1
        )
        deferred = materialize(deferred.select("item", "basket"))
        non_deferred = basket_items.filter(F.col("size") <= tile_size).unionByName(
            large_baskets.join(deferred, ["item", "basket"], "anti")
        )
        candidates = materialize(_count_pairs(non_deferred, tile_size))
        pairs = (
            candidates.unionByName(
                _match_deferred_baskets(candidates, deferred, large_baskets)
            )
            .groupBy(*_PAIR_COLUMNS)
            .agg(F.sum("baskets_both").alias("baskets_both"))
        )

    pairs = pairs.filter(F.col("baskets_both") >= min_baskets)
    pairs = skew_join(pairs, frequent_items.toDF("item_a", "baskets_a"), "item_a")
    return skew_join(pairs, frequent_items.toDF("item_b", "baskets_b"), "item_b")


def _count_pairs(basket_items: DataFrame, tile_size: int) -> DataFrame:
    """Count pairs with a tiled self-join, which distributes a large basket across many tasks."""
    num_tiles = F.ceil(F.col("size") / tile_size)
    tiled = basket_items.select(
        "basket",
        "item",
        F.pmod(F.xxhash64("item"), num_tiles),
        F.explode(F.sequence(F.lit(0), num_tiles - 1)),
    )
    left = tiled.toDF("basket", "item_a", "tile_a", "tile_b")
    right = tiled.toDF("basket", "item_b", "tile_b", "tile_a")
    return (
        left.join(right.hint("merge"), ["basket", "tile_a", "tile_b"])
        .filter(F.col("item_a") < F.col("item_b"))
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.count("*").alias("baskets_both"))
    )


def _match_deferred_baskets(
    candidates: DataFrame, deferred: DataFrame, large_baskets: DataFrame
) -> DataFrame:
    """Return one row per candidate pair for each basket that contains both items and was deferred by either."""
    pair_items = candidates.select(
        *_PAIR_COLUMNS, F.explode(F.array(*_PAIR_COLUMNS)).alias("item")
    )
    other_item = F.when(F.col("item") == F.col("item_a"), F.col("item_b")).otherwise(
        F.col("item_a")
    )
    probes = skew_join(pair_items, deferred, "item").withColumn("item", other_item)
    matches = (
        skew_join(probes, large_baskets, ["item", "basket"], "semi")
        .select(*_PAIR_COLUMNS, "basket")
        .distinct()
    )
    return matches.select(*_PAIR_COLUMNS, F.lit(1).alias("baskets_both"))
