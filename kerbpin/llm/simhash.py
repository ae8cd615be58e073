"""Near-duplicate detection with SimHash: similar texts get fingerprints with a small Hamming distance.

Fingerprints are deduplicated before comparison, and ``anchors`` finds the edges between distinct
fingerprints. Each connected component is one group of near-duplicates.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from kerbpin.functions.common import ColumnOrName, nulls_last_key
from kerbpin.lineage import checkpoint_frame, staged
from kerbpin.llm.anchors import find_spanning_edges
from kerbpin.llm.batches import apply_text_udf
from kerbpin.llm.tiles import with_component_minimum
from kerbpin.operators.shuffles import HotKeys, salted_join

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15


def fingerprint(text: ColumnOrName, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of ``text``: the bits set in more than half of its XXH64 shingle hashes.

    A shingle is ``shingle_words`` consecutive words, ASCII-lowercased and joined by spaces; every
    occurrence counts. A shorter text forms a single shingle. Null or blank text has fingerprint 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _fingerprint_bytes(data, shingle_words)
            for data in texts.cast(pa.large_binary()).to_pylist()
        )
        return pa.array(np.frombuffer(packed, np.int64))

    return apply_text_udf(fingerprint_batch, "long", text)


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    tile_rows: int = 2048,
) -> DataFrame:
    """Return ``doc_id``, the ``fingerprint`` of ``text``, and ``component_id`` for each row of ``docs``.

    ``component_id`` is the smallest id in the row's connected component, where edges join fingerprints
    within Hamming distance ``max_distance``. Null and blank texts are duplicates of each other. Rows with
    null or duplicate ids are grouped by text as usual; ``component_id`` is null only if all ids in a group are.
    """
    fingerprints = staged(
        docs.select("doc_id", fingerprint("text", shingle_words).alias("fingerprint"))
    )
    representatives = find_group_representatives(
        fingerprints, F.col("doc_id"), max_distance, tile_rows
    )
    grouped = salted_join(
        fingerprints, representatives, "inner", HotKeys(fingerprints, ["fingerprint"])
    )
    return grouped.select(
        "doc_id", "fingerprint", F.col("leader").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    tile_rows: int = 2048,
) -> DataFrame:
    """Keep exactly one full row per ``group_near_duplicates`` group: the one with the smallest id.

    Null ids sort last, and a content hash breaks ties between rows with the same id.
    """
    identity = F.concat_ws(":", "doc_id", F.xxhash64("text")).alias("identity")
    fingerprints = docs.select(
        "doc_id", identity, fingerprint("text", shingle_words).alias("fingerprint")
    )
    representatives = find_group_representatives(
        fingerprints,
        nulls_last_key("doc_id", then=["identity"]),
        max_distance,
        tile_rows,
    )

    # Spark pushes down the window limit, so each task shuffles only one row per identity.
    dedup_window = Window.partitionBy("identity").orderBy(
        F.xxhash64(F.to_json(F.col("row").dropFields("text")))
    )
    rows = docs.select(F.struct("*").alias("row"), identity)
    deduplicated = rows.withColumn("turn", F.row_number().over(dedup_window)).filter(
        "turn = 1"
    )
    return deduplicated.join(
        representatives.select("leader.identity").distinct(), "identity", "left_semi"
    ).select("row.*")


def find_group_representatives(
    fingerprints: DataFrame, sort_key: Column, max_distance: int, tile_rows: int
) -> DataFrame:
    """Return each distinct ``fingerprint`` with the minimum ``sort_key`` in its group as ``leader``."""
    nodes = checkpoint_frame(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("own"))
    )
    edges = find_spanning_edges(nodes, max_distance, tile_rows).distinct()
    components = with_component_minimum(
        nodes.withColumnRenamed("fingerprint", "node"), checkpoint_frame(edges)
    )
    return components.select(
        F.col("node").alias("fingerprint"), F.col("least").alias("leader")
    )


def _fingerprint_bytes(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = zip(
        *(words[start:] for start in range(min(shingle_words, len(words)))),
        strict=False
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()
