"""Distributed connected components, computed without collecting edges to the driver."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from termtide.llm.tasks import Columns, map_arrow_partitions
from termtide.scaling.scratch import materialize

EDGES_PER_TASK = 500_000


def find_local_roots(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of an edge list and the smallest node in each one's component."""
    nodes, edges = np.unique(np.stack([src, dst]), return_inverse=True)
    roots = np.arange(len(nodes))
    edges = edges.reshape(2, -1)
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        edges = roots[edges]
    return nodes, nodes[roots]


def _contract_to_stars(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[Columns]:
    """Contract edges into star graphs, about ``chunk_size`` at a time, preserving connectivity."""
    while True:
        buffered, n_edges = [], 0
        while n_edges < chunk_size and (batch := next(batches, None)) is not None:
            buffered.append(batch)
            n_edges += len(batch)
        if not buffered:
            return
        nodes, roots = find_local_roots(
            *(col.to_numpy() for col in pa.concat_batches(buffered).columns)
        )
        yield nodes[nodes != roots], roots[nodes != roots]


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``(node, root)`` for each non-root node; a component's root is its smallest node.

    ``edges`` must have two non-null bigint columns. In each pass, tasks of about ``edges_per_task``
    edges contract their partition locally. Each node then keeps only its smallest parent, links its
    other parents to that one, and jumps to its grandparent. Rows are never grouped by component, so
    adaptive query execution can split the join and rebalance partitions skewed by a hot root.
    """

    def contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return _contract_to_stars(batches, 2 * edges_per_task)

    edges = materialize(edges.toDF("node", "root"))
    while True:
        coalesced = edges.coalesce(1 + edges.count() // edges_per_task)
        stars = materialize(
            map_arrow_partitions(
                coalesced, contract_partition, "node bigint, root bigint"
            )
        )
        parents = materialize(stars.groupBy("node").agg(F.min("root").alias("parent")))
        parent_links = (
            stars.join(parents, "node")
            .filter("root != parent")
            .select("root", "parent")
        )
        shortcuts = parents.join(
            parents.toDF("parent", "above"), "parent", "left"
        ).select("node", coalesce("above", "parent"), F.col("above").isNotNull())
        edges = shortcuts.union(parent_links.withColumn("changed", lit(True)))
        edges = materialize(
            edges.toDF("node", "root", "changed").hint("rebalance", "root")
        )
        converged = edges.filter("changed").isEmpty()
        edges = edges.drop("changed")
        if converged:
            return edges
