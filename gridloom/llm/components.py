"""Connected components of a graph with 64-bit integer node IDs, computed by repeated per-partition contraction."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridloom.kernels.graphs import find_component_roots
from gridloom.operators.joins import join_salted
from gridloom.sources.scratch import materialize

EDGE_SCHEMA = "node long, root long"
EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``(node, root)`` for each node connected to another node. The root is the smallest ID in its component.

    Edges are range-partitioned by node, and each task computes its local components. Local roots that share a node
    are then connected, and the resulting smaller graph is solved recursively. Partitioning on both endpoints avoids
    skew by spreading the edges of a high-degree node across as many tasks as needed.
    """
    edges = materialize(
        edges.toDF("node", "root").filter("node != root").distinct(), "links"
    )
    n_edges = edges.count()
    if n_edges <= links_per_task:
        return materialize(
            edges.coalesce(1).mapInArrow(contract, EDGE_SCHEMA), "components"
        )

    symmetric_edges = edges.union(edges.select("root", "node"))
    local_roots = symmetric_edges.repartitionByRange(
        2 * n_edges // links_per_task + 1, "node", "root"
    ).mapInArrow(contract, EDGE_SCHEMA)
    local_roots = materialize(
        local_roots.withColumn(
            "lowest", F.min("root").over(Window.partitionBy("node"))
        ),
        "local-roots",
    )
    global_roots = connected_components(
        local_roots.select("root", "lowest"), links_per_task
    ).toDF("lowest", "root")
    nodes = join_salted(
        local_roots.select("node", "lowest").distinct(),
        global_roots,
        ["lowest"],
        ["node"],
        "left",
    )
    return materialize(
        nodes.select("node", F.coalesce("root", "lowest").alias("root")), "components"
    )


def build_spanning_forest(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Reduce the ``(src, dst)`` edges to one edge per node, pointing to the smallest node in its component."""
    nodes, node_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    roots = find_component_roots(
        len(nodes), node_indices[: len(src)], node_indices[len(src) :]
    )
    return pa.record_batch({"node": nodes, "root": nodes[roots]})


def contract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply :func:`build_spanning_forest` to all batches combined. Yield nothing if there are no batches."""
    if batches := list(batches):
        yield build_spanning_forest(
            *(column.to_numpy() for column in pa.Table.from_batches(batches).columns)
        )
