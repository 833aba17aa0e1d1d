"""Connected components and shortest paths on an edge DataFrame `(src, dst)`.

Both algorithms run to convergence with no iteration limit. Each step is materialized to shared scratch
storage, which truncates lineage and limits recomputation after an executor failure to part of one step.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from cofferlake.operators.frames import union_all
from cofferlake.operators.joins import join_skewed, prefilter_by_batch_keys
from cofferlake.operators.skew import sampling_once
from cofferlake.storage import IterativeMaterializer, materialize

# Breadth-first search compacts its visited levels into one table once this many have accumulated.
MAX_LEVELS = 16


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `(node, component)` for each node connected to another. A component's id is its minimum node.

    Implements the alternating star contraction of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014). The edge count never grows, and a chain of n nodes takes about log n iterations.
    """
    materializer = IterativeMaterializer()
    edges_df = materializer.materialize(
        edges.where("src <> dst").selectExpr(
            "greatest(src, dst) AS high", "least(src, dst) AS low"
        )
    )
    while True:
        edges_df = materializer.materialize(
            _small_star(materializer.materialize(_large_star(edges_df)))
        )
        if edges_df.where("moved").isEmpty():
            roots_df = edges_df.selectExpr("low AS node", "low AS component").distinct()
            return edges_df.selectExpr("high AS node", "low AS component").unionByName(
                roots_df
            )


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours_df = _min_neighbours(edges_df).withColumnRenamed("high", "low")
    return join_skewed(edges_df, min_neighbours_df, ["low"], "left").selectExpr(
        "high", "coalesce(least, low) AS low", "least IS NOT NULL AS moved"
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum neighbour, and reconnect its other smaller neighbours to that minimum."""
    rewired_df = join_skewed(edges_df, _min_neighbours(edges_df), ["high"]).selectExpr(
        "IF(low = least, high, low) AS high",
        "least AS low",
        "moved OR low <> least AS moved",
    )
    return rewired_df.groupBy("high", "low").agg(F.max("moved").alias("moved"))


@sampling_once()
def nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return `(node, hops, source)` for each node reachable by directed edges from the distinct `sources(node)`.

    `hops` is the shortest path length from any source, and `source` is the minimum source at that
    distance. This is a multi-source breadth-first search, so each node is expanded once.
    The edges are sampled once, and each hop shuffles only the frontier's outgoing edges.
    """
    edges_df = materialize(edges.selectExpr("src AS node", "dst").distinct())
    frontier_df = materialize(sources.selectExpr("node", "0 AS hops", "node AS source"))
    levels = [frontier_df]
    hop_materializer = IterativeMaterializer()
    level_materializer = IterativeMaterializer()
    while not frontier_df.isEmpty():
        neighbours_df = hop_materializer.materialize(
            join_skewed(
                prefilter_by_batch_keys(edges_df, frontier_df, "node"),
                frontier_df,
                ["node"],
                sample_from=edges_df,
            )
            .groupBy(expr("dst AS node"))
            .agg(expr("min(hops) + 1 AS hops"), F.min("source").alias("source"))
        )
        frontier_df = materialize(
            neighbours_df.join(
                prefilter_by_batch_keys(union_all(levels), neighbours_df, "node"),
                "node",
                "left_anti",
            )
        )
        levels.append(frontier_df)
        if len(levels) == MAX_LEVELS:
            levels = [level_materializer.materialize(union_all(levels))]
    return union_all(levels)
