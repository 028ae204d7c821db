"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges never
grows, and a chain of length n converges in about log n iterations.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assayline.operators.skew import get_salt_count
from assayline.session import Scratch


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Label each connected ``node`` with its ``component``, the smallest reachable node.

    ``raw_edges`` has two columns of the same orderable type. Edge direction, duplicate edges and
    self-loops are ignored.
    """
    src, dst = raw_edges.columns
    edges = (
        raw_edges.filter(F.col(src) != F.col(dst))
        .select(
            F.greatest(src, dst).alias("node"), F.least(src, dst).alias("neighbour")
        )
        .distinct()
    )
    scratch = Scratch(raw_edges.sparkSession, "links")
    edges = scratch.store(edges)
    while not _is_star_forest(edges):
        previous_scratch = scratch
        scratch = Scratch(raw_edges.sparkSession, "links")
        edges = scratch.store(_small_star(_large_star(edges)))
        previous_scratch.release()
    roots = edges.select("neighbour", "neighbour").distinct()
    return edges.union(roots).withColumnRenamed("neighbour", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_edges = edges.union(edges.select("neighbour", "node"))
    return (
        _with_min_neighbour(symmetric_edges)
        .filter(F.col("neighbour") > F.col("node"))
        .select(
            F.col("neighbour").alias("node"),
            F.least("lowest", "node").alias("neighbour"),
        )
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    return (
        _with_min_neighbour(edges.distinct())
        .select(F.explode(F.array("node", "neighbour")), "lowest")
        .toDF("node", "neighbour")
        .filter(F.col("node") != F.col("neighbour"))
        .distinct()
    )


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add each node's minimum neighbour as ``lowest``, salting to avoid skew from hub nodes."""
    salted = edges.withColumn(
        "salt", F.pmod(F.xxhash64("neighbour"), get_salt_count(edges))
    )
    min_neighbours = (
        salted.groupBy("node", "salt")
        .agg(F.min("neighbour").alias("lowest"))
        .withColumn("lowest", F.min("lowest").over(Window.partitionBy("node")))
    )
    return salted.join(min_neighbours, ["node", "salt"])


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has either only incoming edges or just one outgoing edge."""
    nodes = edges.select("node", F.lit(True).alias("sends")).union(
        edges.select("neighbour", F.lit(False))
    )
    degrees = nodes.groupBy("node").agg(
        F.max("sends").alias("sends"), F.count("*").alias("degree")
    )
    return degrees.filter(F.col("sends") & (F.col("degree") > 1)).isEmpty()
