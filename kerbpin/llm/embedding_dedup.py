"""Near-duplicate embedding detection using an inverted multi-index, verified by cosine similarity.

Identical vectors are first deduplicated and counted. Each distinct vector is assigned to its nearest
(primary) cell in the index for its dimension, and probes enough cells to reach the target recall. Tasks
emit only link counts and a spanning forest, so a dense cluster never produces a row for every pair.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbpin.functions.common import total
from kerbpin.lineage import checkpoint_frame
from kerbpin.llm.batches import bounds_of, broadcast_helper
from kerbpin.llm.fitting import bounded_sample
from kerbpin.llm.multi_index import MultiIndex, normalise_rows
from kerbpin.llm.tiles import compare_in_tiles, with_component_minimum
from kerbpin.operators.components import find_component_roots
from kerbpin.operators.shuffles import HotKeys, salted_join

_SAMPLED_ROWS_PER_CENTROID = 16


def link_embeddings(
    embeddings: DataFrame,
    min_cosine: float = 0.98,
    target_recall: float = 0.995,
    sample_rows: int = 32_768,
    cell_rows: int = 64,
    tile_rows: int = 1024,
) -> DataFrame:
    """Cluster near duplicates, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row.

    Two rows are linked if they share a ``label`` and their ``embedding`` cosine similarity, in double
    precision, is at least ``min_cosine``. There are no false positives, and recall for pairs exactly
    at the threshold is about ``target_recall``. ``component_id`` is the smallest id in the connected
    component, and rows with that id are marked ``kept``. Each vector dimension has its own codebooks,
    fitted on at most ``sample_rows`` vectors and sized for about ``cell_rows`` vectors per cell;
    every row is indexed by its full vector.

    A row has no links if its label is null, or its vector is null, empty, zero, or has a null or
    non-finite element. Vectors of different dimensions are never linked. Duplicate rows are linked to
    each other. Null ids sort last, and are kept only if every id in the component is null.
    """
    if not (0 < min_cosine <= 1 and 0 < target_recall <= 1):
        raise ValueError("The cosine and the recall must be above 0 and at most 1.")
    keyed_df = _add_block_keys(embeddings)
    vectors = checkpoint_frame(_deduplicate_vectors(keyed_df))
    indexed_df = _assign_cells(
        vectors, min_cosine, target_recall, sample_rows, cell_rows
    )
    edges_df = checkpoint_frame(
        compare_in_tiles(
            indexed_df.select("node", "block", "vector", "copies", "cells"),
            _explode_cells,
            lambda batch, bounds: _build_verified_edges(batch, bounds, min_cosine),
            "node long, other long, links long",
            identity="node",
            cell=["block", "cell"],
            tile_rows=tile_rows,
        )
    )

    forest_df = edges_df.select("node", "other").filter("node != other").distinct()
    components_df = with_component_minimum(
        vectors.select("node", "key", "copies", "own"), forest_df
    )
    degrees_df = edges_df.groupBy("node").agg(F.sum("links").alias("links"))
    node_stats_df = components_df.join(degrees_df, "node", "left").fillna({"links": 0})
    linked_df = salted_join(
        keyed_df.select("vec_id", "key"),
        node_stats_df,
        "left",
        HotKeys(keyed_df, ["key"]),
    )
    component_id = F.coalesce("least", "vec_id").cast("long")
    return linked_df.select(
        "vec_id",
        F.coalesce(F.col("links") + F.col("copies") - 1, F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def measure_recall(
    embeddings: DataFrame,
    linked_df: DataFrame,
    min_cosine: float = 0.98,
    id_stride: int = 20,
) -> float:
    """Return the link recall of ``linked_df`` over the rows whose id is a multiple of ``id_stride``.

    Ground truth is a tiled brute-force comparison of those rows against all rows with the same label.
    Returns 1 if there are no true links.
    """
    is_query = F.coalesce(F.col("vec_id") % id_stride == 0, F.lit(False))
    valid_df = _add_block_keys(embeddings).filter(F.isnotnull("key"))
    valid_df = checkpoint_frame(
        valid_df.select(
            "vec_id", "block", "vector", F.monotonically_increasing_id().alias("node")
        )
    )
    probe_flags = F.array_distinct(F.array(F.lit(False), is_query))

    def count_links(batch: pa.RecordBatch, bounds: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "links": [
                    sum(
                        len(probe_rows)
                        for probe_rows, _ in _find_similar_pairs(
                            batch, bounds, min_cosine
                        )
                    )
                ]
            }
        )

    exact_counts_df = compare_in_tiles(
        valid_df,
        lambda df: df.withColumn("visitor", F.explode(probe_flags)),
        count_links,
        "links long",
        identity="node",
        cell=["block"],
        tile_rows=1024,
    )
    n_true_links = exact_counts_df.agg(total("links")).first()[0]
    return (
        linked_df.filter(is_query).agg(total("n_links")).first()[0] / n_true_links
        if n_true_links
        else 1.0
    )


def _add_block_keys(embeddings: DataFrame) -> DataFrame:
    """Add a blocking key (``block``) and an exact-duplicate hash (``key``), which is null for invalid rows."""
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    is_valid = (
        F.isnotnull("label") & is_finite & F.exists(vector, lambda value: value != 0)
    )
    block = F.concat_ws(":", F.size(vector), F.col("label").cast("string"))
    key = F.when(is_valid, F.unhex(F.sha2(F.concat(block, vector.cast("string")), 224)))
    return embeddings.select(
        "vec_id", block.alias("block"), vector.alias("vector"), key.alias("key")
    )


def _deduplicate_vectors(keyed_df: DataFrame) -> DataFrame:
    vectors = keyed_df.filter(F.isnotnull("key")).groupBy("key", "block", "vector")
    vectors = vectors.agg(F.count("*").alias("copies"), F.min("vec_id").alias("own"))
    return vectors.withColumn("node", F.monotonically_increasing_id())


def _assign_cells(
    vectors: DataFrame,
    min_cosine: float,
    recall: float,
    sample_rows: int,
    cell_rows: int,
) -> DataFrame:
    """Fit an index per vector dimension and add the ``cells`` that each vector probes, primary cell first.

    Dimensions with at most ``cell_rows`` vectors need no index: all their vectors go to a single cell.
    """

    def fit_index(dim: int, n_vectors: int) -> tuple[MultiIndex, int]:
        sample = bounded_sample(
            vectors.filter(F.size("vector") == dim),
            n_vectors,
            sample_rows,
            F.col("key"),
        )
        sample = _to_normalised_matrix(sample["vector"].combine_chunks(), max(2, dim))
        n_centroids = math.ceil(
            min(
                math.sqrt(n_vectors / cell_rows),
                len(sample) / _SAMPLED_ROWS_PER_CENTROID,
            )
        )
        rng = np.random.default_rng(0)
        index = MultiIndex.fit(sample, n_centroids, rng)
        return index, index.probes_for(sample, min_cosine, recall, rng)

    counts = (
        vectors.groupBy(F.size("vector"))
        .count()
        .filter(F.col("count") > cell_rows)
        .collect()
    )
    indexes = broadcast_helper(
        vectors.sparkSession,
        {dim: fit_index(dim, n_vectors) for dim, n_vectors in counts},
    )

    def find_cells(lists: pa.ListArray, dim: int) -> pa.Array:
        cells = np.zeros((len(lists), 1), dtype=np.int32)
        if dim in indexes.value:
            index, n_probes = indexes.value[dim]
            cells = index.nearest_cells(
                _to_normalised_matrix(lists, index.dimensions), n_probes
            )
        return pa.FixedSizeListArray.from_arrays(cells.ravel(), cells.shape[1]).cast(
            pa.list_(pa.int32())
        )

    @F.arrow_udf("array<int>")
    def nearest_cells(lists: pa.Array) -> pa.Array:
        dims = pc.list_value_length(lists).to_numpy()
        cells_by_dim = [
            find_cells(lists.filter(dims == dim), dim)
            for dim in np.unique(dims).tolist()
        ]
        return pa.concat_arrays(cells_by_dim).take(
            np.argsort(np.argsort(dims, kind="stable"))
        )

    return checkpoint_frame(vectors.withColumn("cells", nearest_cells("vector")))


def _explode_cells(vectors: DataFrame) -> DataFrame:
    primary_and_probe_cells = F.concat(F.slice("cells", 1, 1), "cells")
    exploded_df = vectors.select(
        "*", F.posexplode(primary_and_probe_cells).alias("turn", "cell")
    )
    return exploded_df.withColumn("visitor", F.col("turn") > 0).drop("turn")


def _to_padded_matrix(
    lists: pa.ListArray, width: int, fill_value: np.generic
) -> np.ndarray:
    """Convert lists to matrix rows, padded to ``width`` with ``fill_value``, which also sets the dtype."""
    matrix = np.full((len(lists), width), fill_value)
    matrix[np.arange(width) < pc.list_value_length(lists).to_numpy()[:, None]] = (
        lists.flatten().to_numpy()
    )
    return matrix


def _to_normalised_matrix(lists: pa.ListArray, width: int) -> np.ndarray:
    """Convert lists to L2-normalised float64 rows, zero-padded to ``width``."""
    return normalise_rows(_to_padded_matrix(lists, width, np.float64(0)))


def _find_similar_pairs(
    batch: pa.RecordBatch, bounds: np.ndarray, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each tile's (probe, build) row indices with similarity of at least ``min_cosine``, excluding self-pairs."""
    vectors = _to_normalised_matrix(
        batch["vector"], pc.max(pc.list_value_length(batch["vector"])).as_py()
    )
    nodes = batch["node"].to_numpy()
    cumulative_probes = bounds_of(batch["visitor"].to_numpy(zero_copy_only=False))
    for start, end in pairwise(bounds):
        probe_start = end - (cumulative_probes[end] - cumulative_probes[start])
        probe_rows, build_rows = np.nonzero(
            vectors[probe_start:end] @ vectors[start:probe_start].T >= min_cosine
        )
        probe_rows = probe_rows + probe_start
        build_rows = build_rows + start
        is_distinct = nodes[probe_rows] != nodes[build_rows]
        if is_distinct.any():
            yield probe_rows[is_distinct], build_rows[is_distinct]


def _build_verified_edges(
    batch: pa.RecordBatch, bounds: np.ndarray, min_cosine: float
) -> pa.RecordBatch:
    """Return each linked ``node``, its spanning-forest root (``other``) and its count of ``links`` in this batch."""
    nodes = batch["node"].to_numpy()
    copies = batch["copies"].to_numpy()
    cells = _to_padded_matrix(
        batch["cells"],
        pc.max(pc.list_value_length(batch["cells"])).as_py(),
        np.int32(-1),
    )
    link_counts = np.zeros(len(nodes), dtype=np.int64)
    roots = np.arange(len(nodes))
    for probe_rows, build_rows in _find_similar_pairs(batch, bounds, min_cosine):
        # Vectors that probe each other's primary cells match twice, so count only one direction.
        is_mutual = (cells[build_rows] == cells[probe_rows, :1]).any(axis=1)
        should_count = ~is_mutual | (nodes[probe_rows] < nodes[build_rows])
        probe_rows = probe_rows[should_count]
        build_rows = build_rows[should_count]
        np.add.at(link_counts, probe_rows, copies[build_rows])
        np.add.at(link_counts, build_rows, copies[probe_rows])
        roots = find_component_roots(roots[probe_rows], roots[build_rows], len(nodes))[
            roots
        ]
    has_links = link_counts > 0
    return pa.record_batch(
        {
            "node": nodes[has_links],
            "other": nodes[roots[has_links]],
            "links": link_counts[has_links],
        }
    )
