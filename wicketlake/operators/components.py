"""Connected components by alternating large-star and small-star steps.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). A path of n edges
takes about log n iterations. Adjacency lists are never collected: each step is a per-node minimum
and a join, so high-degree nodes do not become bottlenecks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
)

from wicketlake.operators.lookup import left_join_lookup
from wicketlake.storage.scratch import MaterializedRows


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in the two-column ``edge_list`` to the smallest node in its component.

    The smallest node is returned as ``root``. Root nodes have no row of their own.
    """
    src, dst = edge_list.columns
    edges = edge_list.select(greatest(src, dst), least(src, dst)).toDF("node", "root")
    current = MaterializedRows(_deduplicate_edges(edges), "components")
    while not _is_star_forest(current.rows):
        previous = current
        current = MaterializedRows(_small_star(_large_star(current.rows)), "components")
        previous.free()
    return current.rows


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has degree 1."""
    endpoints = edges.unpivot([], ["node", "root"], "end", "id")
    degrees = endpoints.groupBy("id").agg(
        count("*").alias("edges"), bool_or(col("end") == "node").alias("points")
    )
    return degrees.filter(col("points") & (col("edges") > 1)).isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``root`` with that node's minimum neighbour, if it is smaller."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined = left_join_lookup(edges, min_neighbours, ["root"])
    return joined.select("node", coalesce("smallest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    return _deduplicate_edges(
        left_join_lookup(edges, _min_neighbours(edges), ["node"]).select(
            explode(array("node", "root")).alias("node"), col("smallest").alias("root")
        )
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return edges.filter(col("node") != col("root")).distinct()
