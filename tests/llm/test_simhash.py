import random
import re

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from kerbpin.llm.anchors import (
    CHECK_BITS,
    CODE_BITS,
    Covering,
    find_spanning_edges,
    compute_syndromes,
)
from kerbpin.llm.jobs import simhash_groups
from kerbpin.llm.simhash import drop_near_duplicates, group_near_duplicates
from tests.llm.corpus import reference_components, split_words
from tests.support import assert_same_rows


def reference_fingerprint(text: str | None) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        words[start : start + 3]
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def close_pairs(fingerprints, max_distance: int = 3) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def flip_random_bits(rng: random.Random, value: int, n_bits: int) -> int:
    return (value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))) % 2**64


def to_signed(values: list[int]) -> np.ndarray:
    return np.array(values, dtype=np.uint64).view(np.int64)


@pytest.fixture(scope="module")
def expected(rows) -> list[tuple]:
    fingerprints = [reference_fingerprint(text) for _, text, _ in rows]
    groups = reference_components(close_pairs(set(fingerprints)))
    doc_fps = [
        (row[0], fp)
        for row, fp in zip(rows, fingerprints, strict=True)
        if row[0] is not None
    ]
    min_ids = {
        fp: min(
            (doc_id for doc_id, other in doc_fps if other in groups[fp]), default=None
        )
        for fp in fingerprints
    }
    return [
        (row[0], f"{fp:016x}", min_ids[fp], min(groups[fp]))
        for row, fp in zip(rows, fingerprints, strict=True)
    ]


def test_groups_match_brute_force(spark, corpus_dir, expected):
    assert_same_rows(simhash_groups(spark, corpus_dir), [row[:3] for row in expected])


def test_deduplication_keeps_one_complete_row_per_group(docs, expected):
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert_same_rows(
        deduped_df.select("doc_id", "row"),
        [(min_id, "own row") for min_id, _ in {row[2:] for row in expected}],
    )


def test_fingerprint_maps_to_every_anchor_within_radius_plus_threshold():
    messages = np.arange(1 << (CODE_BITS - CHECK_BITS)) << CHECK_BITS
    codewords = messages | compute_syndromes(messages)
    covering = Covering.for_threshold(3)
    for word in random.Random(0).sample(range(1 << CODE_BITS), 50):
        anchors_by_shell = [
            shell.anchors(np.array([word]))[1].tolist() for shell in covering.shells
        ]
        distances = np.bitwise_count(codewords ^ word)
        assert anchors_by_shell[0] == [distances.argmin()]
        assert (
            sorted(sum(anchors_by_shell, [])) == np.flatnonzero(distances <= 6).tolist()
        )


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_fingerprints_within_hamming_threshold_share_a_cell(distance):
    rng = random.Random(1)
    covering = Covering.for_threshold(distance)
    originals = [rng.getrandbits(64) for _ in range(2000)]
    perturbed = [
        flip_random_bits(rng, fingerprint, distance) for fingerprint in originals
    ]
    cells = {}
    for entries in covering.entries(to_signed(originals + perturbed)):
        for cell, is_probe, fingerprint in zip(
            *entries.to_pydict().values(), strict=True
        ):
            cells.setdefault((fingerprint % 2**64, is_probe), set()).add(cell)
    assert all(
        cells[left, True] & cells[right, False]
        for left, right in zip(originals, perturbed, strict=True)
    )


def test_skewed_cells_are_tiled_without_losing_connectivity(spark):
    rng = random.Random(2)
    centre = rng.getrandbits(64)
    fingerprints = to_signed(
        list({flip_random_bits(rng, centre, rng.randint(2, 3)) for _ in range(400)})
    )
    edges = find_spanning_edges(
        spark.createDataFrame(pa.table({"fingerprint": fingerprints})), 3, tile_rows=64
    ).collect()
    nodes = fingerprints.tolist()
    assert reference_components(
        [*edges, *zip(nodes, nodes, strict=True)]
    ) == reference_components(close_pairs(nodes))


def test_empty_input_returns_no_groups(no_docs):
    assert group_near_duplicates(no_docs).collect() == []
