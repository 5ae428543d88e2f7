"""Connected components: in-memory union-find for small graphs and a distributed algorithm for graphs of any size."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from tradeloom.llm.tasks import stage
from tradeloom.operators.joins import lookup_join


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the updated ``roots`` (the smallest node in each node's component) after adding the given edges."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def connected_components(edges: DataFrame) -> DataFrame:
    """Given (``node``, ``other``) edges, return each non-root ``node`` with its component's minimum as ``other``.

    Alternates large-star and small-star steps until the graph is a star forest: each node reconnects first its larger
    neighbours, then its smaller ones, to its minimum neighbour. The edge count never grows, few iterations are needed,
    and no single task processes all the edges of a high-degree node.
    See Kiveris et al., "Connected components in MapReduce and beyond" (2014).
    """
    oriented = edges.select(
        greatest("node", "other").alias("node"), least("node", "other").alias("other")
    )
    edges = stage(oriented.filter(col("node") != col("other")).distinct())
    while not _is_star_forest(edges):
        with_other_min = lookup_join(
            edges, _min_neighbours(edges).withColumnRenamed("node", "other"), "other"
        )
        edges = stage(
            with_other_min.select(
                "node", coalesce("smallest", "other").alias("other")
            ).distinct()
        )
        new_node = when(col("other") == col("smallest"), col("node")).otherwise(
            col("other")
        )
        with_node_min = lookup_join(edges, _min_neighbours(edges), "node", "inner")
        edges = stage(
            with_node_min.select(
                new_node.alias("node"), col("smallest").alias("other")
            ).distinct()
        )
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("other").alias("smallest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(
        posexplode(array("other", "node")).alias("downward", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("downward").alias("downward"), count("*").alias("links")
    )
    return degrees.filter((col("downward") == 1) & (col("links") > 1)).isEmpty()
