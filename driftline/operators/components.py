"""Connected components of a graph of any size and diameter."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.operators.salting import join_salted, salt_column, collect_salts
from driftline.storage.scratch import IterationMaterializer


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each ``node`` in a two-column undirected edge list with the minimum node of its ``component``.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond"
    (2014). The iteration count grows logarithmically with graph size, and the edge count never increases. Between
    iterations each Arrow batch is contracted locally, so small graphs converge immediately.
    """
    src, dst = (F.col(name) for name in edge_list.columns)
    edges = edge_list.where(src != dst).select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("parent")
    )
    materializer = IterationMaterializer(edge_list.sparkSession)
    while True:
        edges = materializer.store(edges.mapInPandas(_contract_batches, edges.schema))
        if _is_star_forest(edges):
            break
        edges = _small_star(_large_star(edges))
    members = F.explode(F.array("node", "parent")).alias("node")
    return edges.select(members, F.col("parent").alias("component")).distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("parent", "node"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has no other neighbour."""
    neighbours = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("parent").alias("least"), F.max("parent").alias("most"))
    )
    return neighbours.where(
        (F.col("least") < F.col("node")) & (F.col("least") != F.col("most"))
    ).isEmpty()


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    # Use an aggregate and a salted join instead of a window function to spread a high-degree node's edges over tasks.
    salt = salt_column("parent")
    min_neighbours = edges.groupBy("node").agg(
        F.min("parent").alias("least"), collect_salts(salt)
    )
    return join_salted(edges, min_neighbours, "node", salt)


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    larger_neighbours = _with_min_neighbour(_symmetrize_edges(edges)).where(
        F.col("parent") > F.col("node")
    )
    return larger_neighbours.select(
        F.col("parent").alias("node"), F.least("node", "least").alias("parent")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    child = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    return (
        _with_min_neighbour(edges)
        .select(child.alias("node"), F.col("least").alias("parent"))
        .distinct()
    )


def _contract_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Replace the edges of each batch with star graphs that preserve connectivity."""
    for batch in batches:
        codes, nodes = pd.factorize(
            pd.concat([batch["node"], batch["parent"]]), sort=True
        )
        roots = np.arange(len(nodes))
        union_components(roots, codes.reshape(2, -1))
        is_leaf = roots != np.arange(len(nodes))
        yield pd.DataFrame({"node": nodes[is_leaf], "parent": nodes[roots[is_leaf]]})


def union_components(roots: np.ndarray, edges: np.ndarray) -> None:
    """Run union-find over ``edges``, updating ``roots`` in place to point at each component's minimum node."""
    while (edges := edges[:, roots[edges[0]] != roots[edges[1]]]).size:
        np.minimum.at(roots, roots[edges].max(axis=0), roots[edges].min(axis=0))
        while (roots != roots[roots]).any():
            roots[:] = roots[roots]
