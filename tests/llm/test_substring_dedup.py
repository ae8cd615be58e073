import random
import re
from bisect import bisect_left
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kerbpin.llm.jobs import repeated_passages
from kerbpin.llm.pieces import TextSplitter, Pieces
from kerbpin.llm.substring_dedup import find_hot_seeds, remove_repeated_passages
from kerbpin.llm.suffix_sort import deep_shallow_ranks
from tests.llm.corpus import documents, generate_prose
from tests.support import assert_same_rows


def brute_force_trim(rows: list[tuple], window: int) -> list[tuple]:
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text, _ in rows]
    min_id_by_window = {}
    for doc_id, data in sorted(doc for doc in encoded_docs if doc[0] is not None):
        for start in range(len(data) - window + 1):
            min_id_by_window.setdefault(data[start : start + window], doc_id)
    trimmed = []
    for doc_id, data in encoded_docs:
        removal_mask = bytearray(len(data))
        for start in range(0 if doc_id is None else len(data) - window + 1):
            if min_id_by_window[data[start : start + window]] < doc_id:
                removal_mask[start : start + window] = b"x" * window
        retained = bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )
        trimmed.append(
            (
                doc_id,
                len(data),
                [match.span() for match in re.finditer(b"x+", removal_mask)],
                retained,
            )
        )
    return trimmed


def test_job_matches_brute_force(spark, corpus_dir, rows):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained),
            len(spans),
            sha256(retained).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained in brute_force_trim(rows, 50)
    ]
    assert_same_rows(repeated_passages(spark, corpus_dir), expected)


@pytest.mark.parametrize(
    ("window", "bucket_bytes", "fan_out"),
    [(50, 1 << 20, 1024), (50, 1000, 4), (21, 1000, 10)],
)
def test_highly_repetitive_texts_match_brute_force(
    spark, window, bucket_bytes, fan_out
):
    rng = random.Random(window)
    parts = ["".join(rng.choices("ab\0é", k=rng.randint(1, 60))) for _ in range(20)] + [
        "a" * 45,
        "\0" * 30,
        "abc" * 30,
    ]
    rows = [
        (rng.randint(-5, 150), "".join(rng.choices(parts, k=rng.randint(0, 12))), None)
        for _ in range(200)
    ]
    docs = documents(spark, rows)
    if bucket_bytes == 1000:
        assert len(
            find_hot_seeds(
                docs.select("doc_id", F.lit(0).alias("variant"), "text"),
                window,
                bucket_bytes,
            )
        )

    result = remove_repeated_passages(docs, window, bucket_bytes, fan_out).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), bytes(row.kept))
        for row in result
    ]
    assert_same_rows(actual, brute_force_trim(rows, window))


@pytest.mark.parametrize("buckets", [8, 26])
def test_bucket_sizes_are_balanced(buckets):
    splitter = TextSplitter(50, np.empty(0, dtype=np.uint64))
    batch = pa.record_batch(
        {"doc_id": [1], "variant": [0], "text": [generate_prose(0, 100_000)]}
    )
    sizes = list(
        map(
            len,
            splitter.pack(Pieces.concat(list(splitter.cut([batch]))), buckets)[
                "contents"
            ].to_pylist(),
        )
    )
    assert len(sizes) == buckets and max(sizes) < 1.3 * min(sizes)


@pytest.mark.parametrize(
    ("depth", "shallow_depth"), [(50, 16), (50, 0), (16, 16), (5, 16), (88, 24)]
)
def test_ranks_match_sorted_suffixes(depth, shallow_depth):
    rng = random.Random(0)
    parts = [
        bytes(rng.choices(b"\x00\x01a\xff", k=rng.randint(1, 40))) for _ in range(8)
    ]
    data = b"".join(rng.choices(parts, k=300))
    suffixes = [data[start : start + depth] for start in range(len(data) - depth + 1)]
    ranks = deep_shallow_ranks(
        np.frombuffer(data, np.uint8), np.arange(len(suffixes)), depth, shallow_depth
    )
    sorted_suffixes = sorted(suffixes)
    assert ranks.tolist() == [
        bisect_left(sorted_suffixes, suffix) for suffix in suffixes
    ]


def test_empty_input_returns_no_rows(no_docs):
    assert remove_repeated_passages(no_docs).collect() == []
