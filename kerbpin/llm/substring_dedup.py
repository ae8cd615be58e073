"""Exact substring deduplication across documents using a partitioned suffix array.

A corpus-wide suffix array would not fit in one task, but only suffixes sharing their first ``window``
bytes need to be co-located. ``pieces`` routes those to the same bounded-size bucket, and each bucket
is sorted with deep-shallow suffix sorting. Among equal suffixes, the one with the smallest id is kept.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import replace
from functools import partial, reduce
from itertools import count, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbpin.functions.common import total
from kerbpin.lineage import staged
from kerbpin.llm.batches import (
    from_byte_buffer,
    bounds_of,
    to_byte_buffer,
    broadcast_helper,
    find_run_starts,
    slice_by_size,
)
from kerbpin.llm.columns import text_or_empty
from kerbpin.llm.pieces import SEED_BYTES, TextSplitter, Pieces, mixed
from kerbpin.llm.repeats import (
    find_duplicate_spans_in_bucket,
    split_exact_duplicates,
    build_full_spans,
)
from kerbpin.operators.joins import Lookup
from kerbpin.operators.shuffles import HotKeys, salted_join, shuffle_partitions
from kerbpin.settings import configured

Batches = Iterator[pa.RecordBatch]

_TEXT_KEY = ["doc_id", "variant"]
_PACKED_SCHEMA = "bucket long, contents binary, numbers binary, settled boolean"
_TRIMMED_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start long, end long>>, kept binary"
_LANES_PER_PARTITION = 4
_PIECE_BATCH_SIZE = 200_000
_SAMPLED_BYTES_PER_BUCKET = 16_384
_MAX_HOT_SEEDS = 1_000_000
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, bucket_bytes: int = 4 << 20, fan_out: int = 1024
) -> DataFrame:
    """Remove duplicate passages, returning ``doc_id``, ``n_bytes``, ``removed`` spans and ``kept`` bytes per row.

    A byte of the UTF-8 ``text`` is removed if it lies in a ``window``-byte substring that also occurs
    in a document with a smaller id. Matching uses the original texts and never crosses document
    boundaries. Spans are maximal and sorted, with byte offsets ``start`` and ``end`` (exclusive);
    they may split a multi-byte character.

    One bucket is sorted for roughly every ``bucket_bytes`` of text. Pieces are shuffled in compressed blocks,
    which stay large because a task writes to at most ``fan_out`` buckets; more buckets need extra shuffles.

    Null text is treated as empty. Repeats within a text or between rows with the same id do not count
    as duplicates. Rows with a null id are excluded from matching and keep their full text.
    """
    if window < SEED_BYTES + 2 or fan_out < 2:
        raise ValueError(
            f"A window must have at least {SEED_BYTES + 2} bytes, and the fan-out be 2 or more."
        )
    texts = _with_variants(docs)
    spans = _find_duplicate_spans(
        texts.filter(F.isnotnull("doc_id")), window, bucket_bytes, fan_out
    )
    spans_by_text = spans.groupBy(*_TEXT_KEY).agg(F.collect_set("span").alias("spans"))
    texts_with_spans = salted_join(
        texts, spans_by_text, "left", HotKeys(texts, _TEXT_KEY)
    )
    return texts_with_spans.mapInArrow(_trim_batches, _TRIMMED_SCHEMA)


def _with_variants(docs: DataFrame) -> DataFrame:
    """Cast texts to binary and add ``variant``: a text hash to disambiguate duplicate ids, otherwise 0."""
    texts = docs.select(
        F.col("doc_id").cast("long"), text_or_empty("text").cast("binary").alias("text")
    )
    duplicate_ids = texts.groupBy("doc_id").count().filter("count > 1").drop("count")
    flagged = Lookup(duplicate_ids, ["doc_id"]).flag(texts, "repeated")
    return flagged.select(
        "doc_id",
        F.when(F.col("repeated"), F.xxhash64("text")).otherwise(0).alias("variant"),
        "text",
    )


def _find_duplicate_spans(
    texts: DataFrame, window: int, bucket_bytes: int, fan_out: int
) -> DataFrame:
    """Find the spans to remove, which may overlap. Each ``span`` packs its start and end into 32 bits each."""
    spark = texts.sparkSession
    n_bytes = texts.agg(total(F.octet_length("text"))).first()[0]
    bucket_counts = _bucket_counts(
        max(math.ceil(n_bytes / bucket_bytes), shuffle_partitions(spark)), fan_out
    )
    cutter = broadcast_helper(
        spark, TextSplitter(window, find_hot_seeds(texts, window, bucket_bytes))
    )
    with configured(spark, _SHUFFLE_CLEANUP_SETTINGS):
        spans_by_wave = [
            staged(_find_spans_in_wave(texts, cutter, bucket_counts, wave))
            for wave in range(len(bucket_counts))
        ]
    return reduce(DataFrame.union, spans_by_wave)


def _find_spans_in_wave(
    texts: DataFrame, cutter: Broadcast, bucket_counts: list[int], wave: int
) -> DataFrame:
    """Find spans for one subset of routing keys. One wave per shuffle caps disk use at one full shuffle."""

    def split_and_pack(batches: Batches) -> Batches:
        wave_pieces = (
            pieces.share(wave, len(bucket_counts))
            for pieces in cutter.value.cut(batches)
        )
        return _pack_pieces(
            cutter.value, _rebatch_pieces(wave_pieces), bucket_counts[0]
        )

    n_partitions = shuffle_partitions(texts.sparkSession)
    # Map-side deduplication depends on input order, so sort to keep task retries deterministic.
    blocks = texts.sortWithinPartitions(*_TEXT_KEY).mapInArrow(
        split_and_pack, _PACKED_SCHEMA
    )
    for n_input_buckets, n_output_buckets in pairwise(bucket_counts):
        salt = F.pmod(
            F.xxhash64("numbers"),
            math.ceil(_LANES_PER_PARTITION * n_partitions / n_input_buckets),
        )
        sorted_blocks = blocks.repartition("bucket", salt).sortWithinPartitions(
            "bucket", "settled", "numbers"
        )
        blocks = sorted_blocks.mapInArrow(
            partial(_rebucket, cutter, n_output_buckets), _PACKED_SCHEMA
        )
    sorted_blocks = blocks.repartitionById(
        n_partitions, F.col("bucket").cast("int")
    ).sortWithinPartitions("bucket", "settled")
    return sorted_blocks.mapInArrow(
        partial(_sort_buckets, cutter), "doc_id long, variant long, span long"
    )


def _bucket_counts(buckets: int, fan_out: int) -> list[int]:
    """Return the bucket count after each shuffle. Each is a multiple of the previous one, so buckets nest."""
    n_shuffles = next(level for level in count(1) if fan_out**level >= buckets)
    branching_factor = math.ceil(buckets ** (1 / n_shuffles))
    return [branching_factor**level for level in range(1, n_shuffles + 1)]


def _rebucket(cutter: Broadcast, buckets: int, batches: Batches) -> Batches:
    for settled, piece_batches in _unpack_buckets(cutter.value, batches):
        if settled:
            yield from (
                _pack_duplicates(cutter.value, duplicates, buckets)
                for duplicates in piece_batches
            )
        else:
            yield from _pack_pieces(cutter.value, piece_batches, buckets)


def _sort_buckets(cutter: Broadcast, batches: Batches) -> Batches:
    for settled, piece_batches in _unpack_buckets(cutter.value, batches):
        if settled:
            yield from (
                build_full_spans(duplicates, cutter.value.window)
                for duplicates in piece_batches
            )
        else:
            yield from find_duplicate_spans_in_bucket(
                piece_batches, cutter.value.window
            )


def _pack_pieces(
    cutter: TextSplitter, piece_batches: Iterable[Pieces], buckets: int
) -> Batches:
    for pieces in piece_batches:
        unresolved, duplicates = split_exact_duplicates(pieces, cutter.window)
        yield _with_settled_flag(cutter.pack(unresolved, buckets), settled=False)
        yield _pack_duplicates(cutter, duplicates, buckets)


def _pack_duplicates(
    cutter: TextSplitter, duplicates: Pieces, buckets: int
) -> pa.RecordBatch:
    """Pack confirmed duplicates as positions only, routing them to one bucket by their combined hash."""
    routing_key = mixed(
        [duplicates.doc_id.view(np.uint64), duplicates.start.astype(np.uint64)]
    ).sum(keepdims=True)
    positions = replace(
        duplicates,
        content=np.zeros_like(duplicates.content),
        route=np.repeat(routing_key, len(duplicates)),
    )
    return _with_settled_flag(cutter.pack(positions, buckets), settled=True)


def _with_settled_flag(blocks: pa.RecordBatch, settled: bool) -> pa.RecordBatch:
    return blocks.append_column("settled", pa.repeat(settled, blocks.num_rows))


def _unpack_buckets(
    cutter: TextSplitter, batches: Batches
) -> Iterator[tuple[bool, Iterator[Pieces]]]:
    """Yield each bucket's piece batches, grouped into unresolved pieces and confirmed duplicates (``settled``)."""
    blocks = (
        batch.slice(row, 1).to_pylist()[0]
        for batch in batches
        for row in range(batch.num_rows)
    )
    for (_, settled), bucket_blocks in groupby(blocks, itemgetter("bucket", "settled")):
        yield settled, _rebatch_pieces(
            cutter.unpack(block["contents"], block["numbers"])
            for block in bucket_blocks
        )


def find_hot_seeds(texts: DataFrame, window: int, bucket_bytes: int) -> np.ndarray:
    """Estimate from a sample which seeds would each fill more than a quarter of a bucket.

    The list only affects how windows are partitioned, so capping its size does not change the result.
    """
    sample_interval = max(1, bucket_bytes // _SAMPLED_BYTES_PER_BUCKET)
    cutter = TextSplitter(window, np.empty(0, dtype=np.uint64))

    def emit_seed_window_counts(batches: Batches) -> Batches:
        for pieces in _rebatch_pieces(cutter.cut(batches)):
            originals, _ = split_exact_duplicates(pieces, window)
            yield pa.record_batch(
                {"seed": originals.route.view(np.int64), "windows": originals.windows}
            )

    sample = texts.filter(F.pmod(F.xxhash64(*_TEXT_KEY), sample_interval) == 0)
    sample = sample.mapInArrow(emit_seed_window_counts, "seed long, windows int")
    estimated_sizes = sample.groupBy("seed").agg(
        (F.sum("windows") * sample_interval).alias("size")
    )
    hot_seeds = (
        estimated_sizes.filter(F.col("size") > bucket_bytes / 4)
        .orderBy(F.desc("size"), "seed")
        .limit(_MAX_HOT_SEEDS)
    )
    return np.sort(hot_seeds.toArrow()["seed"].to_numpy().view(np.uint64))


def _rebatch_pieces(piece_batches: Iterable[Pieces]) -> Iterator[Pieces]:
    """Combine pieces into batches that are large enough to sort efficiently but still fit in memory."""
    buffer, size = [], 0
    for pieces in piece_batches:
        buffer.append(pieces)
        size += len(pieces)
        if size >= _PIECE_BATCH_SIZE:
            combined = Pieces.concat(buffer)
            buffer = []
            size = 0
            yield combined
    if size:
        combined, buffer = Pieces.concat(buffer), []
        yield combined


def _trim_batches(batches: Batches) -> Batches:
    for batch in batches:
        for row_slice in slice_by_size(
            np.diff(to_byte_buffer(batch["text"])[1]), 4 << 20
        ):
            yield _remove_spans(batch[row_slice])


def _remove_spans(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Merge each text's overlapping or adjacent ``spans`` and remove them from the text."""
    data, bounds = to_byte_buffer(batch["text"])
    spans = batch["spans"].flatten().to_numpy()
    row_indices = np.repeat(
        np.arange(batch.num_rows),
        batch["spans"].value_lengths().fill_null(0).to_numpy(),
    )
    starts = (spans >> 32) + bounds[row_indices]
    ends = (spans & 0xFFFFFFFF) + bounds[row_indices]
    order = np.argsort(starts)
    starts = starts[order]
    ends = np.maximum.accumulate(ends[order])
    run_starts = find_run_starts(
        row_indices, bounds_of(starts[1:] > ends[:-1])[: len(row_indices)]
    )
    row_indices = row_indices[run_starts]
    starts = starts[run_starts]
    ends = np.maximum.reduceat(ends, run_starts)

    segment_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
    )
    retained_bytes = data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    span_bounds = np.searchsorted(row_indices, np.arange(batch.num_rows + 1))
    removed_spans = pa.StructArray.from_arrays(
        [starts - bounds[row_indices], ends - bounds[row_indices]], ["start", "end"]
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_bytes": np.diff(bounds),
            "removed": pa.ListArray.from_arrays(
                span_bounds.astype(np.int32), removed_spans
            ),
            "kept": from_byte_buffer(
                retained_bytes, bounds - bounds_of(ends - starts)[span_bounds]
            ).cast(pa.binary()),
        }
    )
