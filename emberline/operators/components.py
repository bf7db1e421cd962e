"""Connected components of a graph given as an edge list of integer nodes."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, xxhash64

from emberline.operators.joins import lookup_join
from emberline.tuning import LINKS_PER_CHUNK
from emberline.workspace import materialize

Batches = Iterator[pa.RecordBatch]


def connected_components(edges: DataFrame, locality: str = "a") -> DataFrame:
    """Label each ``node`` of the edges (``a``, ``b``) with a ``component``, one of its member nodes.

    Each task contracts its edges into local components. Components that share a node across tasks
    are then linked, and this much smaller graph is solved recursively. The better the ``locality``
    column co-locates connected edges, the less work remains after the first pass. If it is not
    ``a`` or ``b``, a task buffers the edges of roughly one ``locality`` value at a time.
    """
    # A total ordering ensures that a retried task produces the same chunks.
    sorted_edges = edges.repartition(locality).sortWithinPartitions(locality, "a", "b")
    area_columns = [] if locality in ("a", "b") else [xxhash64(locality).alias("area")]
    return _compute_components(sorted_edges.select("a", "b", *area_columns), depth=0)


def make_root_finder() -> Callable[[int, np.ndarray, np.ndarray], np.ndarray]:
    """Build a worker-side function that maps each node to the smallest node in its component."""

    def find_roots(num_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        root = np.arange(num_nodes, dtype=a.dtype)
        while len(a):
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(root, grandparent := root[root]):
                root = grandparent
            roots_differ = root[a] != root[b]
            a = root[a[roots_differ]]
            b = root[b[roots_differ]]
        return root

    return find_roots


def _compute_components(edges: DataFrame, depth: int) -> DataFrame:
    contract_edges = _make_edge_contractor(
        LINKS_PER_CHUNK.value(edges.sparkSession), seed=depth
    )
    local_roots = edges.mapInArrow(contract_edges, "node bigint, root bigint")
    # A node has one root for every chunk it appears in.
    nodes = materialize(
        local_roots.groupBy("node").agg(collect_set("root").alias("roots"))
    )
    labels = nodes.selectExpr("node", "roots[0] AS component")
    shared_nodes = nodes.filter("size(roots) > 1")
    if shared_nodes.isEmpty():
        return labels

    # Emit edges in both directions and sort them so a node's neighbours land in the same chunk.
    root_edges = (
        shared_nodes.selectExpr(
            "roots[0] AS one", "explode(slice(roots, 2, size(roots))) AS other"
        )
        .selectExpr("stack(2, one, other, other, one) AS (a, b)")
        .distinct()
        .orderBy("a", "b")
    )
    merged_labels = _compute_components(root_edges, depth + 1).toDF(
        "component", "merged"
    )
    return lookup_join(labels, merged_labels, ["component"]).selectExpr(
        "node", "coalesce(merged, component) AS component"
    )


def _make_edge_contractor(
    edges_per_chunk: int, seed: int
) -> Callable[[Batches], Batches]:
    """Build the ``mapInArrow`` function as a closure, so workers don't need this package."""
    find_roots = make_root_finder()

    def sorted_unique(arrays: list[np.ndarray]) -> np.ndarray:
        values = np.concatenate(arrays)
        values.sort()
        return values[np.append(True, values[1:] != values[:-1])]

    def contract_chunk(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = [batch[column].to_numpy() for column in "ab" for batch in chunk]
        nodes = sorted_unique(endpoints)
        # Choose roots by smallest hash, which is consistent across tasks. In natural order, a
        # chain of ascending node ids would shrink by only one edge per pass.
        hashes = (nodes.view(np.uint64) + np.uint64(seed)) * np.uint64(
            0x9E3779B97F4A7C15
        )
        hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
        order = np.argsort(hashes)
        ranks = np.argsort(order).astype(np.int32)
        edges = np.concatenate(
            [ranks[np.searchsorted(nodes, node_ids)] for node_ids in endpoints]
        )
        nodes, root = nodes[order], find_roots(len(nodes), *edges.reshape(2, -1))
        return pa.record_batch({"node": nodes, "root": nodes[root]})

    def find_last_area_start(batch: pa.RecordBatch) -> int:
        if "area" not in batch.schema.names:
            return 0
        area = batch["area"].to_numpy()
        return np.flatnonzero(area[1:] != area[:-1]).max(initial=-1) + 1

    def contract_edges(batches: Batches) -> Batches:
        chunk, size = [], 0
        for batch in batches:
            # Flush completed areas: they share few nodes, so buffering costs memory for little gain.
            if split_index := find_last_area_start(batch):
                yield contract_chunk([*chunk, batch.slice(0, split_index)])
                chunk, size = [], 0
            chunk.append(batch.slice(split_index))
            size += batch.num_rows - split_index
            if size >= edges_per_chunk:
                yield contract_chunk(chunk)
                chunk, size = [], 0
        if size:
            yield contract_chunk(chunk)

    return contract_edges
