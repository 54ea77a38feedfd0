"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of iterations
is logarithmic in the length of a chain, and the edge count never increases. Each step is a min aggregation
and a join, so no task has to hold a node's full adjacency list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillgate.operators.joins import skew_join
from tillgate.session import scratch_tables, write_intermediate_table


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the smallest node in its component.

    Root nodes do not get a row of their own.
    """
    endpoint_cols = edges_df.columns
    with scratch_tables(edges_df.sparkSession) as save:
        current_edges_df = save(
            edges_df.filter(F.col(endpoint_cols[0]) != F.col(endpoint_cols[1]))
            .select(
                F.greatest(*endpoint_cols).alias("node"),
                F.least(*endpoint_cols).alias("root"),
            )
            .distinct()
        )
        while not _has_converged(current_edges_df):
            current_edges_df = save(_small_star(_large_star(current_edges_df)))
        return write_intermediate_table(current_edges_df)


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace the smaller endpoint of each edge with its smallest lower neighbour, if it has one."""
    min_neighbours_df = _min_neighbours(edges_df).withColumnRenamed("node", "root")
    joined_df = skew_join(edges_df, min_neighbours_df, "root", "left")
    return joined_df.select(
        "node", F.coalesce("least", "root").alias("root")
    ).distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the smallest of those neighbours."""
    larger_endpoint = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    joined_df = skew_join(edges_df, _min_neighbours(edges_df), "node")
    return joined_df.select(
        larger_endpoint.alias("node"), F.col("least").alias("root")
    ).distinct()


def _has_converged(edges_df: DataFrame) -> bool:
    """Return whether every component is a star: a node that points to a root appears in no other edge."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("root", "node")).alias("points", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.max("points").alias("points"), F.count("*").alias("links")
    )
    return degrees_df.filter((F.col("points") == 1) & (F.col("links") > 1)).isEmpty()
