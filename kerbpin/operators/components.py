"""Connected components of a graph represented as an edge list."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbpin.lineage import checkpoint_frame, checkpoint_with_count
from kerbpin.operators.joins import Lookup
from kerbpin.operators.shuffles import HotKeys


def connected_components(edges: DataFrame, links_at_once: int = 500_000) -> DataFrame:
    """Return one (``node``, ``component``) row for each node in ``edges``.

    ``edges`` has non-null ``node`` and ``other`` columns of the same type; an isolated node has a
    self-loop. ``component`` is an arbitrary node of the component.

    Each iteration finds local components within blocks of about ``links_at_once`` edges, which bounds
    a task's memory use, and contracts them into a smaller graph. A local component is labelled with
    its node of lowest random rank, so the graph shrinks by a constant factor regardless of its
    topology, and even a long path converges in a logarithmic number of iterations.
    """
    parent_mappings = []
    remaining_edges = True
    while remaining_edges:
        local_components = checkpoint_frame(
            _merge_within_blocks(edges, len(parent_mappings), links_at_once)
        )
        parents = local_components.groupBy("node").agg(
            F.min("piece").alias("component")
        )
        parent_mappings.append(parents)
        overlaps = local_components.join(parents, "node").filter(
            F.col("piece") != F.col("component")
        )
        edges, remaining_edges = checkpoint_with_count(
            overlaps.select("piece", "component").distinct().toDF("node", "other")
        )

    components = parent_mappings.pop()
    for parents in reversed(parent_mappings):
        merged = Lookup(components.toDF("component", "merged"), ["component"]).left(
            parents
        )
        components = merged.select(
            "node", F.coalesce("merged", "component").alias("component")
        )
    return components


def partition_edges_by_node(edges: DataFrame) -> DataFrame:
    """Emit each edge in both directions and partition by node, splitting skewed nodes across partitions."""
    forward = F.struct("node", "other")
    backward = F.struct(F.col("other").alias("node"), F.col("node").alias("other"))
    bidirectional = edges.select(F.inline(F.array(forward, backward)))
    if edges.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "true":
        partitioned = bidirectional.hint("rebalance", "node")
    else:
        salted = HotKeys(bidirectional, ["node"]).scatter(bidirectional, "salt")
        partitioned = salted.repartition("node", "salt").drop("salt")
    return partitioned.sortWithinPartitions("node")


def _merge_within_blocks(edges: DataFrame, seed: int, links_at_once: int) -> DataFrame:
    """Return each ``node`` with its local component (``piece``), once per block containing one of its edges."""

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, edge_count = [], 0
        for batch in batches:
            block.append(batch)
            edge_count += batch.num_rows
            if edge_count >= links_at_once:
                yield _find_local_components(pa.Table.from_batches(block))
                block, edge_count = [], 0
        if edge_count:
            yield _find_local_components(pa.Table.from_batches(block))

    ranks = (
        F.xxhash64(endpoint, F.lit(seed)).alias(f"{endpoint}_rank")
        for endpoint in ("node", "other")
    )
    node_type = edges.schema["node"].dataType.simpleString()
    return (
        partition_edges_by_node(edges)
        .select("*", *ranks)
        .mapInArrow(merge_partition, f"node {node_type}, piece {node_type}")
    )


def _find_local_components(edges: pa.Table) -> pa.RecordBatch:
    endpoints = pa.concat_arrays(
        edges["node"].chunks + edges["other"].chunks
    ).dictionary_encode()
    nodes = endpoints.dictionary
    codes = endpoints.indices.to_numpy()
    rank = np.empty(len(nodes), dtype=np.int64)
    rank[codes] = np.concatenate(
        [edges["node_rank"].to_numpy(), edges["other_rank"].to_numpy()]
    )

    rank_order = np.argsort(rank)
    position = np.argsort(rank_order)
    roots = find_component_roots(*np.split(position[codes], 2), len(nodes))
    nodes = nodes.take(rank_order)
    return pa.RecordBatch.from_arrays([nodes, nodes.take(roots)], ["node", "piece"])


def find_component_roots(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the smallest node index in each node's component, given edges between ``src`` and ``dst``."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, compressed := roots[roots]):
            roots = compressed
        src, dst = roots[src], roots[dst]
        is_unmerged = src != dst
        src, dst = src[is_unmerged], dst[is_unmerged]
    return roots
