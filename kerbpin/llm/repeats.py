"""Find the windows in a task's pieces that also occur in a document with a smaller id.

Hashes are only a prefilter to rule out pieces that cannot contain duplicates. Equality is always
confirmed by suffix sorting, so the result is exact.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from kerbpin.llm.batches import bounds_of, concat_ranges, find_run_starts
from kerbpin.llm.pieces import (
    SEED_BYTES,
    Pieces,
    merge_overlapping_pieces,
    hash_rows,
    mixed,
)
from kerbpin.llm.suffix_sort import deep_shallow_ranks, sliding_uint64_view

_SUFFIX_BATCH_SIZE = 250_000


def split_exact_duplicates(pieces: Pieces, window: int) -> tuple[Pieces, Pieces]:
    """Split ``pieces`` into unresolved pieces and exact duplicates of a piece with a smaller id.

    Only the first suffix of each piece needs sorting. This also runs before the shuffle, so a passage
    shared by many documents is sent to its bucket once per batch rather than once per document.
    """
    is_candidate = _has_shared_hash(hash_rows(pieces.content), np.arange(len(pieces)))
    candidates = pieces.take(np.flatnonzero(is_candidate))
    width = pieces.content.shape[1]
    ranks = deep_shallow_ranks(
        candidates.content.ravel(), np.arange(len(candidates)) * width, width
    )
    group_keys = ranks * width + candidates.windows
    order = np.lexsort((candidates.start, candidates.variant, group_keys))
    is_duplicate = _has_earlier_duplicate(
        np.unique(group_keys, return_inverse=True)[1], candidates.doc_id
    )[order]
    originals = merge_overlapping_pieces(
        candidates.take(order[~is_duplicate]), group_keys[order[~is_duplicate]], window
    )
    return Pieces.concat(
        [pieces.take(np.flatnonzero(~is_candidate)), originals]
    ), candidates.take(np.sort(order[is_duplicate]))


def find_duplicate_spans_in_bucket(
    piece_batches: Iterable[Pieces], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the duplicate spans in one bucket. Exact duplicates are emitted per batch, not buffered."""
    originals = []
    for batch in piece_batches:
        unresolved, duplicates = split_exact_duplicates(
            Pieces.concat([*originals, batch]), window
        )
        originals = [unresolved]
        yield build_full_spans(duplicates, window)
    for pieces in originals:
        yield _find_partial_spans(
            pieces.take(np.flatnonzero(_may_share_a_window(pieces, window))), window
        )


def _may_share_a_window(pieces: Pieces, window: int) -> np.ndarray:
    """Flag pieces that may share a window. Any match must include the half-window on one side of the seed."""
    flank_bytes = (window - SEED_BYTES) // 2
    context_bytes = flank_bytes + SEED_BYTES
    keys = sliding_uint64_view(pieces.content.ravel(), "<")
    is_candidate = np.zeros(len(pieces), dtype=bool)
    for context_start in (pieces.seed_at - flank_bytes, pieces.seed_at):
        rows = np.flatnonzero(
            (context_start >= 0)
            & (context_start + context_bytes < pieces.windows + window)
        )
        starts = rows * pieces.content.shape[1] + context_start[rows]
        context_hashes = mixed(
            keys[starts + offset]
            for offset in (*range(0, context_bytes - 8, 8), context_bytes - 8)
        )
        is_candidate[rows] |= _has_shared_hash(context_hashes, pieces.doc_id[rows])
    return is_candidate


def _find_partial_spans(pieces: Pieces, window: int) -> pa.RecordBatch:
    """Find duplicate windows by suffix sorting. A piece's windows overlap, so it yields at most one span."""
    data = pieces.content.ravel()
    width = pieces.content.shape[1]
    starts = concat_ranges(np.arange(len(pieces)) * width, pieces.windows)
    keys = sliding_uint64_view(data, "<")
    n_batches = 1 + len(starts) // _SUFFIX_BATCH_SIZE
    batch_ids = (
        mixed(keys[starts + offset] for offset in (0, window // 2 - 4, window - 8))
        >> np.uint64(32)
    ) % n_batches

    is_duplicate = np.zeros(len(starts), dtype=bool)
    for batch_id in range(n_batches):
        indices = np.flatnonzero(batch_ids == batch_id)
        ranks = deep_shallow_ranks(data, starts[indices], window)
        is_duplicate[indices] = _has_earlier_duplicate(
            ranks, pieces.doc_id[starts[indices] // width]
        )

    rows, offsets = np.divmod(starts[is_duplicate], width)
    run_starts = find_run_starts(rows)
    return _build_span_batch(
        pieces.take(rows[run_starts]),
        offsets[run_starts],
        np.maximum.reduceat(offsets, run_starts) + window,
    )


def _has_earlier_duplicate(ranks: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    min_doc_ids = np.full(len(ranks), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, ranks, doc_ids)
    return doc_ids > min_doc_ids[ranks]


def _has_shared_hash(hashes: np.ndarray, owner_ids: np.ndarray) -> np.ndarray:
    """Flag hashes whose high bits also occur under another owner id. The low bits are reused for the index."""
    index_bits = np.uint64(len(hashes).bit_length())
    sorted_keys = np.sort(
        hashes >> index_bits << index_bits | np.arange(len(hashes), dtype=np.uint64)
    )
    order = (sorted_keys & ~(~np.uint64(0) << index_bits)).astype(np.int64)
    same_hash = (sorted_keys[1:] ^ sorted_keys[:-1]) >> index_bits == 0
    run_ids = bounds_of(~same_hash)[: len(order)]
    has_multiple_owners = np.zeros(len(order), dtype=bool)
    has_multiple_owners[run_ids[1:][same_hash & (np.diff(owner_ids[order]) != 0)]] = (
        True
    )
    is_shared = np.zeros(len(order), dtype=bool)
    is_shared[order[has_multiple_owners[run_ids]]] = True
    return is_shared


def build_full_spans(pieces: Pieces, window: int) -> pa.RecordBatch:
    """Build removal spans that cover each piece in full."""
    return _build_span_batch(pieces, 0, pieces.windows + window - 1)


def _build_span_batch(
    pieces: Pieces, start_offset: np.ndarray | int, end_offset: np.ndarray
) -> pa.RecordBatch:
    piece_starts = pieces.start.astype(np.int64)
    spans = (piece_starts + start_offset) << 32 | (
        piece_starts + pieces.reach + end_offset
    )
    return pa.record_batch(
        {"doc_id": pieces.doc_id, "variant": pieces.variant, "span": spans}
    )
