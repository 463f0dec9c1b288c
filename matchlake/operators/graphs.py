"""Graph algorithms built on iterative joins. Each materialises every iteration and runs until convergence."""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.operators.skew import skew_join
from matchlake.sources.workspace import IterationState, checkpoint, stage_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (`node`, `root`) for undirected edges (`a`, `b`), where the root is the component's smallest node.

    Roots have no row of their own. Uses the large-star / small-star algorithm of Kiveris et al. (2014): the
    edge count never grows, long chains are halved in each iteration, and neighbours are only aggregated to their
    minimum.
    """
    state = IterationState("links")
    links = edges.filter(F.col("a") != F.col("b"))
    links = links.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    )
    links, metrics = state.save_measuring(links.distinct(), moved=F.count("*"))
    while metrics["moved"]:
        parents = (
            links.groupBy("node")
            .agg(F.min("root").alias("parent"))
            .toDF("root", "parent")
        )
        large_star = skew_join(links, parents, "root", "left").select(
            "node",
            F.coalesce("parent", "root").alias("root"),
            F.col("parent").isNotNull().alias("moved"),
        )
        min_roots = large_star.groupBy("node").agg(F.min("root").alias("smallest"))
        is_min_root = F.col("root") == F.col("smallest")
        small_star = skew_join(large_star, min_roots, "node").select(
            F.when(is_min_root, F.col("node")).otherwise(F.col("root")).alias("node"),
            F.col("smallest").alias("root"),
            (F.col("moved") | ~is_min_root).alias("moved"),
        )
        deduplicated = small_star.groupBy("node", "root").agg(
            F.bool_or("moved").alias("moved")
        )
        links, metrics = state.save_measuring(deduplicated, moved=F.count_if("moved"))
        links = links.drop("moved")
    return links


def nearest_sources(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Run a breadth-first search from `sources` (`node`), treating nodes that share a `group` as adjacent.

    Returns `node`, `hops` and the smallest `source` at that distance for every reachable node.
    Traversing the bipartite node-group graph avoids a self-join on group members. Visited groups are
    dropped, so each iteration reads less data than the previous one.
    """
    frontier = sources.select("node", F.col("node").alias("source")).distinct()
    layers = []
    for hops in count():
        frontier, metrics = stage_with_metrics(frontier, "frontier", nodes=F.count("*"))
        layers.append(frontier.withColumn("hops", F.lit(hops)))
        if not metrics["nodes"]:
            return reduce(DataFrame.unionByName, layers)
        reached_groups = (
            memberships.join(frontier, "node")
            .groupBy("group")
            .agg(F.min("source").alias("source"))
        )
        unvisited = checkpoint(
            skew_join(
                memberships.join(frontier, "node", "anti"),
                reached_groups,
                "group",
                "left",
            )
        )
        neighbours = unvisited.filter(F.col("source").isNotNull())
        frontier = neighbours.groupBy("node").agg(F.min("source").alias("source"))
        memberships = unvisited.filter(F.col("source").isNull()).drop("source")
