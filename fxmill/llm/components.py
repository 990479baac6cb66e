"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxmill.llm.frames import join_aggregate, store, stores_result


@stores_result
def connected_components(links: DataFrame) -> DataFrame:
    """Return ``node, root`` for every non-root node, where ``root`` is the smallest node in its component.

    ``links`` is a two-column edge list. The number of iterations grows logarithmically with component size.
    """
    src, dst = links.columns
    edges = links.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    edges = store(edges.filter(F.col("node") != F.col("root")).distinct())
    while not _is_star_forest(edges):
        edges = store(_small_star(store(_large_star(edges))))
    return edges


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the smaller endpoint of each edge with that endpoint's minimum neighbour, if it has a smaller one."""
    joined = join_aggregate(
        edges,
        _find_min_neighbours(edges).withColumnRenamed("node", "root"),
        ["root"],
        "left",
    )
    return joined.select("node", F.coalesce("lowest", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    child = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        join_aggregate(edges, _find_min_neighbours(edges), ["node"])
        .select(child.alias("node"), F.col("lowest").alias("root"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child has exactly one root and no root is itself a child."""
    endpoints = edges.select("node", F.lit(True).alias("is_child")).union(
        edges.select("root", F.lit(False))
    )
    degrees = endpoints.groupBy("node").agg(
        F.count_if("is_child").alias("roots"), F.count("*").alias("edges")
    )
    return degrees.filter((F.col("roots") > 0) & (F.col("edges") > 1)).count() == 0
