"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.frames import store
from quayside.operators.keyed import join_lookup


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` has two node columns. The number of iterations is polylogarithmic in component size,
    and the edge count never grows. Adjacency lists are never collected: each step is a min with
    map-side partial aggregation, followed by a join whose skewed partitions Spark splits.
    """
    node_columns = edges.columns
    links = edges.select(
        F.greatest(*node_columns).alias("node"), F.least(*node_columns).alias("root")
    )
    links = store(links.filter("node > root").distinct())
    while not _is_star_forest(links):
        links = store(_small_star(store(_large_star(links))))
    return links


def _min_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(links: DataFrame) -> DataFrame:
    """Replace each link's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = _min_neighbours(links).withColumnRenamed("node", "root")
    joined = join_lookup(links, min_neighbours, ["root"])
    return joined.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to its minimum neighbour."""
    new_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = join_lookup(links, _min_neighbours(links), ["node"])
    return joined.select(
        new_node.alias("node"), F.col("lowest").alias("root")
    ).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node linked to a smaller node has degree 1."""
    endpoints = links.select(
        F.posexplode(F.array("root", "node")).alias("is_upper", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_upper").alias("is_upper"), F.count("*").alias("links")
    )
    return degrees.filter("is_upper = 1 AND links > 1").isEmpty()
