"""Connected components of graphs given as edge tables.

Each pass partitions the edges into chunks and contracts each chunk with union-find. A node that appears
in several chunks links the roots assigned to it, and those links form the smaller graph for the next pass.
The result is correct for any partitioning, so adaptive query execution (AQE) can split a hot node's edges.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scenelake.cluster import materialize
from scenelake.limits import EDGES_PER_TASK


def connected_components(edges: DataFrame, graph_keys: Sequence[str] = ()) -> DataFrame:
    """Label each `node` in the (`node`, `other`) edges with `component`, the smallest node connected to it.

    Each distinct value of the `graph_keys` columns is treated as a separate graph.
    """
    return _compute_components(
        edges.select(*graph_keys, "node", "other"), list(graph_keys), depth=0
    )


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest reachable node for nodes 0 to `num_nodes` - 1, given edges between `src` and `dst`.

    Uses vectorized union-find: each iteration applies all unions at once, then compresses all paths.
    """
    root = np.arange(num_nodes)
    while src.size:
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        src, dst = root[src], root[dst]
        unmerged = src != dst
        src, dst = src[unmerged], dst[unmerged]
    return root


def _compute_components(
    edges: DataFrame, graph_keys: list[str], depth: int
) -> DataFrame:
    nodes = (
        _contract_edge_chunks(edges, graph_keys, depth)
        .groupBy(*graph_keys, "node")
        .agg(F.collect_set("root").alias("roots"))
    )
    nodes = materialize(nodes).withColumn("leader", F.array_min("roots"))
    contracted_edges = nodes.selectExpr(
        *graph_keys, "leader AS node", "explode(array_remove(roots, leader)) AS other"
    )
    if contracted_edges.isEmpty():
        return nodes.selectExpr(*graph_keys, "node", "leader AS component")
    labels = _compute_components(
        contracted_edges, graph_keys, depth + 1
    ).withColumnRenamed("node", "leader")
    # A `leader` is the root of only a few chunks unless it is a hot node, in which case AQE splits the skewed join.
    labelled = nodes.join(labels.hint("merge"), [*graph_keys, "leader"], "left")
    return labelled.selectExpr(
        *graph_keys, "node", "coalesce(component, leader) AS component"
    )


def _contract_edge_chunks(
    edges: DataFrame, graph_keys: list[str], depth: int
) -> DataFrame:
    """Return the local `root` of each `node` in every edge chunk that contains it."""
    # Anchor each edge to the endpoint with the lower hash, reseeded every pass. This co-locates adjacent
    # edges often enough that even a path graph shrinks by a constant fraction per pass.
    node_is_anchor = F.xxhash64("node", F.lit(depth)) < F.xxhash64(
        "other", F.lit(depth)
    )
    edges = edges.withColumn(
        "anchor", F.when(node_is_anchor, F.col("node")).otherwise(F.col("other"))
    )
    # Partitioning the first pass by graph alone resolves all but the largest graphs in one pass.
    keys = graph_keys if graph_keys and depth == 0 else [*graph_keys, "anchor"]
    # Sort so that chunk boundaries are deterministic across task retries.
    partitioned = (
        edges.hint("rebalance", *keys)
        .sortWithinPartitions(*graph_keys, "anchor", "node", "other")
        .drop("anchor")
    )
    chunk_size = EDGES_PER_TASK.of(edges)

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(_find_batch_roots, _chunk_batches(batches, chunk_size))

    return partitioned.mapInArrow(
        contract_partition,
        partitioned.withColumnRenamed("other", "root").schema.toNullable(),
    )


def _chunk_batches(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.RecordBatch]:
    pending, remaining = [], chunk_size
    for batch in batches:
        while batch.num_rows >= remaining:
            yield pa.concat_batches([*pending, batch[:remaining]])
            pending = []
            batch = batch[remaining:]
            remaining = chunk_size
        pending.append(batch)
        remaining -= batch.num_rows
    if remaining < chunk_size:
        yield pa.concat_batches(pending)


def _find_batch_roots(edges: pa.RecordBatch) -> pa.RecordBatch:
    key_columns = {
        name: pa.concat_arrays([edges[name]] * 2) for name in edges.schema.names[:-2]
    }
    nodes = pa.concat_arrays([edges["node"], edges["other"]])
    dense_ids = np.zeros(len(nodes), np.int64)
    for column in (*key_columns.values(), nodes):
        ranks = pc.rank(column, tiebreaker="dense").to_numpy().astype(np.int64)
        _, first_idx, dense_ids = np.unique(
            dense_ids * len(nodes) + ranks, return_index=True, return_inverse=True
        )
    roots = find_component_roots(first_idx.size, *dense_ids.reshape(2, -1))
    return (
        pa.record_batch(key_columns | {"node": nodes})
        .take(first_idx)
        .append_column("root", nodes.take(first_idx[roots]))
    )
