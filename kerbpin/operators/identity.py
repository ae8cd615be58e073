"""Deterministic, content-based document ids that make publishing idempotent."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbpin.operators.joins import Lookup
from kerbpin.operators.shuffles import for_costly_work


def with_document_ids(
    df: DataFrame, content_cols: Sequence[str], copies_per_task: int = 1_000_000
) -> DataFrame:
    """Add ``copy_no``, which numbers identical rows from 1, and a unique ``doc_id``.

    The id is a digest of ``content_cols``, which must determine all other columns, followed by the copy
    number. Ids are therefore stable when rows are reordered or added.

    ``df`` is scanned several times. Rows with a unique hash get ``copy_no`` 1 without being shuffled,
    unless the set of duplicate hashes is too large to broadcast.
    """
    hashed = df.withColumn("_hash", F.xxhash64(*content_cols))
    duplicate_hashes = Lookup(
        hashed.groupBy("_hash").count().filter(F.col("count") > 1).select("_hash"),
        ["_hash"],
    )
    if duplicate_hashes.is_broadcast:
        unique_rows = duplicate_hashes.missing(hashed).withColumn(
            "copy_no", F.lit(1).cast("long")
        )
        numbered = unique_rows.unionByName(
            _number_duplicates(duplicate_hashes.inner(hashed), copies_per_task)
        )
    else:
        numbered = _number_duplicates(hashed, copies_per_task)
    digest = F.sha2(F.to_json(F.struct(*content_cols)), 256)
    return numbered.select(
        *df.columns, F.concat_ws("-", digest, "copy_no").alias("doc_id"), "copy_no"
    )


def _number_duplicates(df: DataFrame, copies_per_task: int) -> DataFrame:
    """Number identical rows by counting them and exploding in chunks, spreading large groups across tasks."""
    counts = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    counts = counts.withColumn("_from", F.lit(1).cast("long"))

    is_large_group = F.col("_copies") > copies_per_task
    chunk_start = F.explode(F.sequence("_from", "_copies", F.lit(copies_per_task)))
    chunks = counts.filter(is_large_group).withColumn("_from", chunk_start)
    chunks = counts.filter(~is_large_group).union(
        for_costly_work(chunks, ["_hash", "_from"])
    )
    chunk_end = F.least("_copies", F.col("_from") + (copies_per_task - 1))
    return chunks.withColumn("copy_no", F.explode(F.sequence("_from", chunk_end))).drop(
        "_copies", "_from"
    )
