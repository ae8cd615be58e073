import math

import numpy as np
import pyarrow as pa
import pytest

from kerbpin.lineage import staged
from kerbpin.llm.embedding_dedup import link_embeddings, measure_recall
from kerbpin.llm.multi_index import MultiIndex, normalise_rows
from tests.llm.corpus import reference_components, with_clashing_columns
from tests.support import assert_same_rows

EMBEDDING_SCHEMA = pa.struct(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
)


def make_embeddings_df(spark, rows: list[tuple]):
    return staged(
        with_clashing_columns(
            spark.createDataFrame(
                pa.Table.from_struct_array(pa.array(rows, EMBEDDING_SCHEMA))
            )
        )
    )


def generate_clusters(sizes: list[int], noise: float) -> list[tuple]:
    rng = np.random.default_rng(0)
    cluster_ids = np.repeat(np.arange(len(sizes)), sizes)
    vectors = rng.standard_normal((len(sizes), 32))[
        cluster_ids
    ] + noise * rng.standard_normal((len(cluster_ids), 32))
    return [
        (i, vectors[i].astype(np.float32).tolist(), int(cluster_ids[i] % 2))
        for i in range(len(cluster_ids))
    ]


def brute_force_duplicates(rows: list[tuple]) -> list[tuple]:
    def is_valid(vector, label) -> bool:
        return (
            label is not None
            and any(vector or [])
            and all(v is not None and math.isfinite(v) for v in vector)
        )

    unit_vectors = {
        i: np.array(row[1]) / np.linalg.norm(row[1])
        for i, row in enumerate(rows)
        if is_valid(*row[1:])
    }
    blocking_keys = {
        i: (rows[i][2], len(unit_vector)) for i, unit_vector in unit_vectors.items()
    }
    candidate_pairs = [
        (a, b)
        for a in unit_vectors
        for b in unit_vectors
        if a != b and blocking_keys[a] == blocking_keys[b]
    ]
    edges = [
        (a, b) for a, b in candidate_pairs if unit_vectors[a] @ unit_vectors[b] >= 0.98
    ]
    components = reference_components([*edges, *((i, i) for i in range(len(rows)))])
    expected = []
    for i, (vec_id, _, _) in enumerate(rows):
        min_id = min(
            (rows[j][0] for j in components[i] if rows[j][0] is not None), default=None
        )
        expected.append(
            (vec_id, sum(src == i for src, _ in edges), min_id, vec_id == min_id)
        )
    return expected


def test_edge_cases_and_tiled_groups_match_brute_force(spark):
    rows = generate_clusters([90, 5, 3, 2, *[1] * 20], noise=0.13)
    vector = rows[0][1]
    invalid_vectors = [
        None,
        [],
        [0.0] * 32,
        *([value, *vector[1:]] for value in (None, math.nan, math.inf, -math.inf)),
    ]
    rows += [
        (200 + i, invalid_vector, 0)
        for i, invalid_vector in enumerate(invalid_vectors + invalid_vectors)
    ]
    rows += [
        rows[0],
        rows[0],
        (None, vector, 0),
        (300, vector, None),
        (301, vector, None),
        (302, vector, 7),
    ]
    rows += [
        (303, vector[:31], 0),
        (304, [1.0], 0),
        (305, [2.0], 0),
        (5, rows[110][1], rows[110][2]),
        (None, None, 0),
    ]
    linked_df = link_embeddings(
        make_embeddings_df(spark, rows), target_recall=1.0, cell_rows=16, tile_rows=32
    )
    assert_same_rows(linked_df, brute_force_duplicates(rows))


def test_recall_is_high_for_pairs_near_the_threshold(spark):
    rows = generate_clusters([3] * 1000, noise=0.13)
    embeddings_df = make_embeddings_df(spark, rows)
    linked_df = staged(link_embeddings(embeddings_df, cell_rows=4))
    vectors = normalise_rows(np.array([row[1] for row in rows]))
    labels = np.array([row[2] for row in rows])
    true_link_counts = (
        (vectors @ vectors.T >= 0.98) & (labels[:, None] == labels)
    ).sum(axis=1) - 1
    link_counts = np.array([row.n_links for row in sorted(linked_df.collect())])
    assert (link_counts <= true_link_counts).all()
    assert link_counts.sum() / true_link_counts.sum() > 0.98
    assert measure_recall(embeddings_df, linked_df) == pytest.approx(
        link_counts[::20].sum() / true_link_counts[::20].sum()
    )


def test_links_longer_vectors_differing_only_in_leading_dimensions(spark):
    rng = np.random.default_rng(2)
    rows = generate_clusters([2] * 150, noise=0.05)
    for n_dims, n_pairs in ((64, 80), (48, 20), (96, 2)):
        for suffix in np.repeat(rng.standard_normal((n_pairs, n_dims - 32)), 2, axis=0):
            vector = np.append(0.03 * rng.standard_normal(32), suffix)
            rows.append((len(rows), vector.astype(np.float32).tolist(), 0))
    assert_same_rows(
        link_embeddings(make_embeddings_df(spark, rows), cell_rows=4),
        brute_force_duplicates(rows),
    )


def test_nearest_cells_are_ordered_by_distance():
    rng = np.random.default_rng(1)
    vectors = normalise_rows(rng.standard_normal((200, 9)))
    index = MultiIndex.fit(vectors, 5, rng)
    centroids = np.array(
        [[*first, *second] for first in index.first for second in index.second]
    )
    cells_by_distance = np.linalg.norm(vectors[:, None] - centroids, axis=2).argsort(
        axis=1
    )
    for n_cells in (1, 3, 25):
        assert (
            index.nearest_cells(vectors, n_cells) == cells_by_distance[:, :n_cells]
        ).all()


def test_empty_input_returns_no_rows(spark):
    assert link_embeddings(make_embeddings_df(spark, [])).collect() == []
