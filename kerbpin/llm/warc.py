"""Write web pages to WARC archives with payload deduplication, and read them back.

Tasks stream the files directly, so the folder must be on a file system that all executors share
and that PyArrow can open: a shared mount, HDFS or an object store.
"""

import re
import uuid
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from kerbpin import files
from kerbpin.functions.common import nulls_last_key
from kerbpin.llm.batches import slice_by_size
from kerbpin.llm.columns import text_or_empty
from kerbpin.llm.warc_records import format_record, iter_gzip_members, parse_record
from kerbpin.operators.joins import Lookup
from kerbpin.operators.shuffles import shuffle_partitions

_MANIFEST_NAME = "manifest"
_BATCH_BYTES = 4 << 20
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: str | None = None,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 1 << 30,
    compression_level: int = 3,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` into the new ``folder``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id becomes a
    response, and the others become revisits of it. ``captured_at`` may name a timestamp column; missing
    timestamps default to the Unix epoch. Files roll over once they reach ``archive_bytes``.

    Each task attempt writes uniquely named files, and only those listed in the manifest that Spark
    commits at the end count as archives. Orphaned files from a lost executor are therefore never read.

    A null ``html`` becomes an empty payload, and a null or empty ``url`` becomes ``about:blank``. Null
    ids sort last. Rows that tie for the smallest id of a payload are all written as responses.
    """
    if files.exists(pages.sparkSession, files.join_path(folder, _MANIFEST_NAME)):
        raise FileExistsError(f"{folder} already holds archives.")
    folder_uri = files.qualify_path(pages.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = _resolve_filesystem(folder_uri)
        file_system.create_dir(path)
        members = (
            format_record(page, compression_level) for page in _iter_rows(batches)
        )
        for first_member in members:
            name = f"{uuid.uuid4().hex}.warc.gz"
            with file_system.open_output_stream(
                f"{path}/{name}", compression=None, buffer_size=1 << 20
            ) as archive:
                size = 0
                for member in chain([first_member], members):
                    size += archive.write(member)
                    if size >= archive_bytes:
                        break
            yield pa.record_batch({"archive": [name], "bytes": [size]})

    records = _with_revisit_references(pages, captured_at, min_revisit_bytes)
    records.mapInArrow(write_partition, "archive string, bytes long").write.parquet(
        files.join_path(folder, _MANIFEST_NAME)
    )


def read_archives(
    spark: SparkSession, folder: str, payloads: bool = False
) -> DataFrame:
    """Read the archives in ``folder`` into one row per record, with its archive name, offset and length.

    ``payload_bytes`` and ``payload_digest`` describe the full payload, even for a revisit, where
    ``refers_to`` holds the id of its response. Every stored payload is verified against its digest, and
    is included in the result if ``payloads`` is true.
    """
    folder_uri = files.qualify_path(spark, folder)
    schema = (
        _RECORD_SCHEMA.append(pa.field("payload", pa.binary()))
        if payloads
        else _RECORD_SCHEMA
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = _resolve_filesystem(folder_uri)
        for name in chain.from_iterable(
            batch["archive"].to_pylist() for batch in batches
        ):
            with file_system.open_input_stream(
                f"{path}/{name}", compression=None, buffer_size=1 << 20
            ) as archive:
                records, size = [], 0
                for offset, length, record in iter_gzip_members(archive):
                    records.append(
                        parse_record(record)
                        | {"archive": name, "offset": offset, "length": length}
                    )
                    size += len(record)
                    if size >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(records, schema)
                        records, size = [], 0
                yield pa.RecordBatch.from_pylist(records, schema)

    manifest = spark.read.parquet(files.join_path(folder, _MANIFEST_NAME))
    return manifest.repartitionByRange(shuffle_partitions(spark), "archive").mapInArrow(
        read_partition, from_arrow_schema(schema)
    )


def _with_revisit_references(
    pages: DataFrame, captured_at: str | None, min_revisit_bytes: int
) -> DataFrame:
    """Build each record's fields. The lookup holds only duplicate payloads, so pages rarely need a shuffle."""
    payload = text_or_empty("html").cast("binary")
    timestamp = (
        F.col(captured_at).cast("timestamp")
        if captured_at
        else F.lit(None).cast("timestamp")
    )
    records = pages.select(
        F.col("page_id").cast("long"),
        "url",
        F.coalesce(F.unix_seconds(timestamp), F.lit(0)).alias("seconds"),
        payload.alias("payload"),
        F.octet_length(payload).alias("payload_bytes"),
        F.sha2(payload, 256).alias("digest"),
    )
    by_payload = records.where(F.col("payload_bytes") >= min_revisit_bytes).groupBy(
        "digest"
    )
    first_page = F.min(nulls_last_key("page_id", then=["seconds", "url"]))
    first_pages = by_payload.agg(
        F.count("*").alias("copies"), first_page.alias("first")
    )
    duplicate_lookup = Lookup(
        first_pages.where("copies > 1").drop("copies"), ["digest"]
    )
    original = F.struct("first.page_id", "first.seconds", "first.url")
    is_revisit = F.isnotnull("first") & ~F.col("page_id").eqNullSafe(
        F.col("first.page_id")
    )
    return (
        duplicate_lookup.left(records)
        .withColumn("original", F.when(is_revisit, original))
        .drop("first")
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for row_slice in slice_by_size(batch["payload_bytes"].to_numpy(), _BATCH_BYTES):
            yield from batch[row_slice].to_pylist()


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the PyArrow file system and path for a Hadoop URI, mapping the ``s3a`` scheme to PyArrow's ``s3``."""
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
