"""Connected components by alternating large-star and small-star (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    inline,
    least,
    posexplode,
    struct,
)

from lendlens.llm.groups import with_group_min
from lendlens.sources.scratch import checkpoint


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for a two-column edge list. The root is the smallest reachable id.

    Roots themselves have no row. Edges are undirected and may include duplicates and self-loops.
    Each iteration is checkpointed to shared storage and never increases the edge count.
    """
    pairs = input_edges.toDF("a", "b").filter("a != b")
    edges = pairs.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("other")
    )
    edges = checkpoint(edges.distinct())
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(_large_star(edges)).distinct())
    return edges.withColumnRenamed("other", "root")


def _explode_edges(*pairs: tuple[str, str]) -> Column:
    structs = (struct(col(a).alias("node"), col(b).alias("other")) for a, b in pairs)
    return inline(array(*structs))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    bidirectional_edges = edges.select(
        _explode_edges(("node", "other"), ("other", "node"))
    )
    return (
        with_group_min(bidirectional_edges, "node", "other")
        .filter("other > node")
        .select(col("other").alias("node"), least("least", "node").alias("other"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    with_min = with_group_min(edges, "node", "other")
    return with_min.select(
        _explode_edges(("node", "least"), ("other", "least"))
    ).filter("node != other")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has degree 1."""
    return (
        edges.select(posexplode(array("other", "node")).alias("points", "id"))
        .groupBy("id")
        .agg(F.max("points").alias("points"), count("*").alias("degree"))
        .filter("points = 1 AND degree > 1")
        .isEmpty()
    )
