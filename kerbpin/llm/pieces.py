"""Split texts into pieces so that identical windows can be shuffled to the same partition.

A *window* is a fixed-length substring, and its *seed* is its minimizer: the short substring with the
lowest hash. Identical windows have identical seeds. Adjacent windows usually share a seed, so a run
of them is shuffled as one *piece*: about 70 bytes for 20 windows of 50 bytes, instead of 1,000.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, fields, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from kerbpin.llm.batches import to_byte_buffer, concat_ranges, find_run_starts
from kerbpin.llm.suffix_sort import sliding_uint64_view

SEED_BYTES = 12

_BLOCK_BITS = 17
_POSITION_MASK = np.uint64((2 << _BLOCK_BITS) - 1)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Pieces:
    """A columnar batch of pieces, with each piece's bytes stored as a zero-padded row of ``content``.

    ``doc_id`` and ``variant`` identify the text. ``start`` is the piece's byte offset in the text,
    ``seed_at`` is the seed's offset in the piece, and ``windows`` is its window count. A piece also
    represents overlapping duplicates that start up to ``reach`` bytes later. ``route`` is the
    partition key, which is the same for any pieces that could share a window.
    """

    content: np.ndarray
    route: np.ndarray
    doc_id: np.ndarray
    variant: np.ndarray
    start: np.ndarray
    seed_at: np.ndarray
    windows: np.ndarray
    reach: np.ndarray

    def __len__(self) -> int:
        return len(self.start)

    def take(self, indices: np.ndarray) -> "Pieces":
        """Return the pieces at ``indices``."""
        return Pieces(
            *(getattr(self, field.name).take(indices, axis=0) for field in fields(self))
        )

    def share(self, shard_index: int, num_shards: int) -> "Pieces":
        """Hash-partition the pieces by ``route`` into ``num_shards`` shards and return the given shard."""
        return self.take(
            np.flatnonzero(
                (mixed([self.route, self.route]) >> np.uint64(32)) % num_shards
                == shard_index
            )
        )

    @classmethod
    def concat(cls, batches: Sequence["Pieces"]) -> "Pieces":
        """Concatenate ``batches`` in order."""
        return cls(
            *(
                np.concatenate([getattr(batch, field.name) for batch in batches])
                for field in fields(cls)
            )
        )


@dataclass(frozen=True)
class TextSplitter:
    """Splits texts into pieces using a window size of ``window`` bytes.

    Seeds in ``hot_seeds``, which must be sorted, would cause partition skew. Each of their windows
    therefore becomes a separate piece, partitioned by a hash of its full content.
    """

    window: int
    hot_seeds: np.ndarray

    @property
    def width(self) -> int:
        """The maximum piece length, rounded up to a multiple of 8 bytes."""
        return -(-(2 * self.window - SEED_BYTES) // 8) * 8

    def cut(self, batches: Iterable[pa.RecordBatch]) -> Iterator[Pieces]:
        """Split the ``text`` column into pieces, working in fixed-size blocks regardless of text length."""
        for batch in batches:
            data, text_offsets = to_byte_buffer(batch["text"])
            doc_ids = batch["doc_id"].to_numpy()
            variants = batch["variant"].to_numpy()
            for block_start in range(0, len(data), 1 << _BLOCK_BITS):
                size = min(1 << _BLOCK_BITS, len(data) - block_start)
                block = data[block_start : block_start + size + self.width]
                block = np.pad(block, (0, size + self.width - len(block)))
                pieces = self._cut_block(
                    block, size, text_offsets - block_start, doc_ids, variants
                )
                yield merge_overlapping_pieces(
                    pieces, _label_duplicate_runs(pieces), self.window
                )

    def pack(self, pieces: Pieces, num_buckets: int) -> pa.RecordBatch:
        """Serialise ``pieces`` into one compressed row per non-empty ``bucket``."""
        bucket_ids = (mixed([pieces.route]) >> np.uint64(32)).astype(
            np.int64
        ) % num_buckets
        order = np.argsort(bucket_ids, kind="stable")
        pieces, bucket_ids = pieces.take(order), bucket_ids[order]
        compress = zstandard.ZstdCompressor(level=1).compress
        bucket_starts = find_run_starts(bucket_ids)
        content_blobs, metadata_blobs = [], []
        for rows in (
            slice(*bounds) for bounds in pairwise([*bucket_starts, len(pieces)])
        ):
            content_blobs.append(
                compress(pieces.content[rows][self._used(pieces.windows[rows])])
            )
            columns = (
                pieces.doc_id,
                pieces.variant,
                pieces.start,
                pieces.seed_at,
                pieces.windows,
                pieces.reach,
            )
            metadata = np.stack([column[rows] for column in columns], axis=1)
            # Delta-encode the ids and split into byte planes, which are mostly zeros and compress well.
            metadata[1:, 0] = np.diff(metadata[:, 0])
            metadata_blobs.append(compress(metadata.view(np.uint8).T.tobytes()))
        arrays = [
            bucket_ids[bucket_starts],
            pa.array(content_blobs, pa.binary()),
            pa.array(metadata_blobs, pa.binary()),
        ]
        return pa.record_batch(arrays, ["bucket", "contents", "numbers"])

    def unpack(self, content_blob: bytes, metadata_blob: bytes) -> Pieces:
        """Deserialise the pieces from one row produced by ``pack``."""
        byte_planes = np.frombuffer(
            zstandard.decompress(metadata_blob), np.uint8
        ).reshape(6 * 8, -1)
        doc_id_deltas, variant, *position_columns = (
            np.ascontiguousarray(byte_planes.T).view(np.int64).T
        )
        start, seed_offsets, window_counts, reach = (
            column.astype(np.int32) for column in position_columns
        )
        content = np.zeros((len(start), self.width), dtype=np.uint8)
        content[self._used(window_counts)] = np.frombuffer(
            zstandard.decompress(content_blob), np.uint8
        )
        partition_keys = self._routes(content, seed_offsets)
        return Pieces(
            content,
            partition_keys,
            np.cumsum(doc_id_deltas),
            variant.copy(),
            start,
            seed_offsets,
            window_counts,
            reach,
        )

    def _routes(self, content: np.ndarray, seed_offsets: np.ndarray) -> np.ndarray:
        words = sliding_uint64_view(content.ravel(), "<")
        seed_starts = np.arange(len(content)) * self.width + seed_offsets
        partition_keys = _seed_hashes(
            words[seed_starts], words[seed_starts + SEED_BYTES - 8]
        )
        is_hot = _isin_sorted(partition_keys, self.hot_seeds)
        partition_keys[is_hot] = hash_rows(content[is_hot])
        return partition_keys

    def _used(self, window_counts: np.ndarray) -> np.ndarray:
        """Return a mask of the non-padding bytes for pieces with the given ``window_counts``."""
        lengths = np.arange(self.window - 1, self.width + 1)
        return (np.arange(self.width) < lengths[:, None]).take(window_counts, axis=0)

    def _cut_block(
        self,
        block: np.ndarray,
        size: int,
        text_offsets: np.ndarray,
        doc_ids: np.ndarray,
        variants: np.ndarray,
    ) -> Pieces:
        """Build pieces from the windows that start in the first ``size`` bytes of ``block``."""
        seeds_per_window = self.window - SEED_BYTES + 1
        words = sliding_uint64_view(block, "<").copy()
        num_seeds = size + seeds_per_window - 1
        hashes = _seed_hashes(words[:num_seeds], words[SEED_BYTES - 8 :][:num_seeds])
        # Store the position in the low bits so that ties between equal hashes go to the leftmost seed.
        minimizers = _sliding_minimum(
            hashes | np.arange(num_seeds, dtype=np.uint64), seeds_per_window
        )

        is_piece_start = np.append(True, minimizers[1:] != minimizers[:-1])
        is_piece_start[text_offsets[(text_offsets >= 0) & (text_offsets < size)]] = True
        starts = np.flatnonzero(is_piece_start)
        text_indices = np.searchsorted(text_offsets, starts, "right") - 1
        window_counts = (
            np.minimum(
                np.append(starts[1:], size),
                text_offsets[text_indices + 1] - self.window + 1,
            )
            - starts
        )

        is_hot = _isin_sorted(minimizers[starts] & ~_POSITION_MASK, self.hot_seeds)
        piece_counts = np.where(is_hot, window_counts, 1) * (window_counts > 0)
        starts = concat_ranges(starts, piece_counts)
        text_indices = np.repeat(text_indices, piece_counts)
        window_counts = np.repeat(np.where(is_hot, 1, window_counts), piece_counts)
        content = sliding_window_view(block, self.width)[starts] * self._used(
            window_counts
        ).view(np.uint8)
        seed_offsets = (minimizers[starts] & _POSITION_MASK).astype(np.int64) - starts
        partition_keys = self._routes(content, seed_offsets)
        position_columns = (
            starts - text_offsets[text_indices],
            seed_offsets,
            window_counts,
            np.zeros(len(starts)),
        )
        return Pieces(
            content,
            partition_keys,
            doc_ids[text_indices],
            variants[text_indices],
            *(column.astype(np.int32) for column in position_columns)
        )


def merge_overlapping_pieces(
    pieces: Pieces, group_ids: np.ndarray, window_size: int
) -> Pieces:
    """Merge overlapping duplicate pieces into one, such as those from a text that repeats a single word.

    Pieces with the same group id must be identical, share a ``doc_id``, and be sorted by variant and start.
    """
    last_starts = pieces.start + pieces.reach
    is_run_start = np.zeros(len(pieces), dtype=bool)
    is_run_start[find_run_starts(group_ids, pieces.variant)] = True
    is_run_start[1:] |= pieces.start[1:] - last_starts[:-1] > window_size
    run_starts = np.flatnonzero(is_run_start)
    return replace(
        pieces.take(run_starts),
        reach=np.maximum.reduceat(last_starts, run_starts) - pieces.start[run_starts],
    )


def mixed(keys: Iterable[np.ndarray]) -> np.ndarray:
    """Combine arrays of 64-bit keys with a multiplicative hash. The high bits are the best distributed."""
    hashes = np.uint64(0)
    for key in keys:
        hashes = ((hashes >> np.uint64(29)) + hashes ^ key) * _GOLDEN_RATIO
    return hashes


def hash_rows(content: np.ndarray) -> np.ndarray:
    """Hash each row of bytes."""
    words = content.view(np.uint64)
    return mixed(
        [words @ np.cumprod(np.full(words.shape[1], _GOLDEN_RATIO)), words[:, 0]]
    )


def _label_duplicate_runs(pieces: Pieces) -> np.ndarray:
    """Assign a group id to each run of consecutive identical pieces with the same ``doc_id``."""
    is_run_start = np.zeros(len(pieces), dtype=bool)
    is_run_start[find_run_starts(pieces.route, pieces.windows, pieces.doc_id)] = True
    candidates = np.flatnonzero(~is_run_start)
    is_run_start[candidates] = (
        pieces.content[candidates] != pieces.content[candidates - 1]
    ).any(axis=1)
    return np.cumsum(is_run_start)


def _seed_hashes(first_bytes: np.ndarray, last_bytes: np.ndarray) -> np.ndarray:
    return mixed([first_bytes, last_bytes]) & ~_POSITION_MASK


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    if not len(sorted_values):
        return np.zeros(len(values), dtype=bool)
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )
