"""Hamming-distance self-join of 64-bit fingerprints, using anchor-point covering.

The anchors are the 4,096 codewords of the binary Golay code, applied to a fingerprint's low 23 bits.
It is a perfect covering code of radius 3, so every fingerprint has exactly one *primary* anchor within
that distance. Each fingerprint probes every anchor within the covering radius plus the threshold,
which by the triangle inequality includes the primary anchor of each of its neighbours.

Bucketing by anchor alone would put a fixed fraction of the corpus in each bucket, so buckets are
subdivided by the other 41 bits. A probe that is ``excess`` bits beyond the radius differs from all of
the anchor's primary rows in at least that many low bits, leaving at most ``threshold - excess``
differences in the high bits. Splitting those into ``threshold - excess + 1`` bands guarantees an exact
match in at least one band. A cell is keyed by anchor, band and band value, so no pair is missed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kerbpin.llm.batches import (
    bounds_of,
    broadcast_helper,
    concat_ranges,
    slice_by_size,
)
from kerbpin.llm.tiles import compare_in_tiles
from kerbpin.operators.components import find_component_roots
from kerbpin.operators.shuffles import for_costly_work

CODE_BITS = 23
CHECK_BITS = 11
COVERING_RADIUS = 3
# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b1100_0111_0101

_REMAINING_BITS = 64 - CODE_BITS
_MAX_HAMMING_DISTANCE = 4
_FINGERPRINT_BATCH_SIZE = 2048
_PAIR_BATCH_SIZE = 1 << 19


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, tile_rows: int = 2048
) -> DataFrame:
    """Return edges (``node``, ``other``) spanning the graph of all pairs within ``max_distance`` bits.

    ``fingerprints`` must contain distinct, non-null ``fingerprint`` values. Each task reduces its
    matching pairs to a spanning forest, so the edge count of a dense cluster is linear in its size.
    """
    covering = broadcast_helper(
        fingerprints.sparkSession, Covering.for_threshold(max_distance)
    )

    def replicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            for start in range(0, len(values), _FINGERPRINT_BATCH_SIZE):
                yield pa.concat_batches(
                    list(
                        covering.value.entries(
                            values[start : start + _FINGERPRINT_BATCH_SIZE]
                        )
                    )
                )

    return compare_in_tiles(
        for_costly_work(fingerprints.select("fingerprint"), ["fingerprint"]),
        lambda df: df.mapInArrow(
            replicate, "cell long, visitor boolean, fingerprint long"
        ),
        lambda batch, bounds: _build_spanning_forest(batch, bounds, max_distance),
        "node long, other long",
        identity="fingerprint",
        cell=["cell"],
        tile_rows=tile_rows,
    )


def compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each 23-bit word modulo the generator polynomial. Anchors have syndrome 0."""
    for shift in reversed(range(CODE_BITS - CHECK_BITS)):
        words = words ^ ((words >> (shift + CHECK_BITS)) & 1) * (GENERATOR << shift)
    return words


@dataclass(frozen=True)
class _Shell:
    """All error patterns of the given Hamming weights, grouped by syndrome.

    XORing a word with a pattern that has the same syndrome gives an anchor.
    """

    flips: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_weights(cls, weights: range) -> "_Shell":
        bits = [1 << bit for bit in range(CODE_BITS)]
        flips = np.array(
            [
                sum(set_bits)
                for weight in weights
                for set_bits in combinations(bits, weight)
            ]
        )
        syndromes = compute_syndromes(flips)
        return cls(
            flips[np.argsort(syndromes)],
            bounds_of(np.bincount(syndromes, minlength=1 << CHECK_BITS)),
        )

    def anchors(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of fingerprints and anchor ids, one entry per anchor in each fingerprint's shell."""
        words = fingerprints & ((1 << CODE_BITS) - 1)
        syndromes = compute_syndromes(words)
        counts = self.bounds[syndromes + 1] - self.bounds[syndromes]
        code_words = (
            np.repeat(words, counts)
            ^ self.flips[concat_ranges(self.bounds[syndromes], counts)]
        )
        return np.repeat(fingerprints, counts), code_words >> CHECK_BITS


@dataclass(frozen=True)
class Covering:
    """Anchor lookup tables: one shell for the primary anchor, then one per bit beyond the covering radius."""

    shells: list[_Shell]

    @classmethod
    def for_threshold(cls, max_distance: int) -> "Covering":
        """Build a covering that finds all pairs within Hamming distance ``max_distance``."""
        if not 0 <= max_distance <= _MAX_HAMMING_DISTANCE:
            raise ValueError(
                f"The distance must be between 0 and {_MAX_HAMMING_DISTANCE} bits."
            )
        outer_weights = range(COVERING_RADIUS + 1, COVERING_RADIUS + max_distance + 1)
        weights = [
            range(COVERING_RADIUS + 1),
            *(range(weight, weight + 1) for weight in outer_weights),
        ]
        return cls(list(map(_Shell.of_weights, weights)))

    def entries(self, fingerprints: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Yield every ``cell`` assignment of each ``fingerprint``; ``visitor`` marks the probe side."""
        build_side = self.shells[0].anchors(fingerprints)
        band_id = 0
        for excess, shell in enumerate(self.shells):
            sides = {False: build_side, True: shell.anchors(fingerprints)}
            n_bands = len(self.shells) - excess
            for first_bit in range(n_bands):
                mask = sum(
                    1 << bit for bit in range(first_bit, _REMAINING_BITS, n_bands)
                )
                for is_probe, (values, anchors) in sides.items():
                    cell_prefix = band_id << (CODE_BITS - CHECK_BITS) | anchors
                    cells = (
                        cell_prefix << _REMAINING_BITS | (values >> CODE_BITS) & mask
                    )
                    probe_flags = np.full(len(cells), is_probe)
                    yield pa.record_batch(
                        {"cell": cells, "visitor": probe_flags, "fingerprint": values}
                    )
                band_id += 1


def _build_spanning_forest(
    batch: pa.RecordBatch, bounds: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    values = batch["fingerprint"].to_numpy()
    is_probe = batch["visitor"].to_numpy(zero_copy_only=False)
    tile_ids = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    build_counts = np.bincount(tile_ids[~is_probe], minlength=len(bounds) - 1)[tile_ids]
    probe_rows = np.flatnonzero(is_probe & (build_counts > 0))

    # The forest's nodes are row indices. Merge candidate pairs in chunks to bound memory use.
    roots = np.arange(len(values))
    for chunk in slice_by_size(build_counts[probe_rows], _PAIR_BATCH_SIZE):
        rows = probe_rows[chunk]
        left = np.repeat(rows, build_counts[rows])
        right = concat_ranges(bounds[tile_ids[rows]], build_counts[rows])
        probes, candidates = values[left], values[right]
        # Neighbours probe each other's cells, so keeping one direction is enough.
        is_match = (
            np.bitwise_count((probes ^ candidates).view(np.uint64)) <= max_distance
        ) & (probes > candidates)
        roots = find_component_roots(
            roots[left[is_match]], roots[right[is_match]], len(values)
        )[roots]
    has_edge = values != values[roots]
    return pa.record_batch({"node": values[has_edge], "other": values[roots[has_edge]]})
