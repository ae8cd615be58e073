"""End-to-end pipeline from raw messages and address files to map documents."""

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbpin.functions.tickets import CAMERA, issuer_type
from kerbpin.lake import Lake, StoredTable
from kerbpin.lineage import staged
from kerbpin.operators.cascade import is_map_ready
from kerbpin.operators.diagnosis import rows_by_match_type
from kerbpin.operators.joins import Lookup
from kerbpin.operators.shuffles import join_null_safe
from kerbpin.operators.silver import to_silver_addresses, to_silver_tickets
from kerbpin.plans.bronze.tickets import store_latest_tickets
from kerbpin.plans.gold.tables import store_cascade
from kerbpin.schemas import MESSAGE_ID, MESSAGE_ORDER
from kerbpin.settings import get_setting
from kerbpin.sinks.index import MapIndex, to_documents
from kerbpin.sinks.reports import print_report
from kerbpin.sources.address_export import read_address_export
from kerbpin.sources.messages import decode_tickets, read_messages


def messages_to_map(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the bronze, silver and gold layers from the raw sources and publish ``map_documents``.

    Each stage writes one table, labelled with a fingerprint of the sources. A rerun with the same output
    directory skips stages whose fingerprint matches, so interrupted runs resume and source changes
    trigger a rebuild. Change the ``loadId`` setting to force a rebuild.
    """
    lake = Lake(spark, output_dir)
    messages = read_messages(spark, input_dir)
    export = read_address_export(spark, input_dir)
    fingerprint = _source_fingerprint(messages, export)

    def run_stage(
        table_name: str, write_fn: Callable[[StoredTable], DataFrame]
    ) -> DataFrame:
        table = lake.table(table_name)
        return table.read() if table.last_label() == fingerprint else write_fn(table)

    tickets = run_stage(
        "tickets", lambda table: store_latest_tickets(table, messages, fingerprint)
    )
    points = run_stage(
        "address_points", lambda table: table.overwrite(export, fingerprint)
    )
    silver_tickets = run_stage(
        "silver_tickets",
        lambda table: table.overwrite(to_silver_tickets(tickets), fingerprint),
    )
    silver_addresses = run_stage(
        "silver_addresses",
        lambda table: table.overwrite(to_silver_addresses(points), fingerprint),
    )
    gold = run_stage(
        "gold_tickets",
        lambda table: store_cascade(
            table, silver_tickets, silver_addresses, fingerprint
        ),
    )
    print_report("Gold rows and map rows by match type", rows_by_match_type(gold))

    index = MapIndex(lake.table("map_documents"))
    documents = _map_documents(gold)
    if index.table.last_label() != fingerprint:
        index.sync(documents, fingerprint)
    published = index.table.read(documents.schema)
    return published.select(
        "summons_number", "boro_norm", "match_type", "location.lat", "location.lon"
    )


def reconcile_topic_to_map(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile the topic with the map, reporting whether each message was published or why it was dropped.

    Runs or resumes ``messages_to_map``. The ``fate`` of a ticket's latest message is 'published' if the
    ticket has documents, otherwise 'camera' or 'unmatched'. Earlier messages are 'superseded'.
    Messages without a summons number, including malformed ones, are 'no_summons_number'.
    """
    join_keys = ["summons_number"]
    doc_counts = (
        messages_to_map(spark, input_dir, output_dir)
        .groupBy(*join_keys)
        .agg(F.count("*").alias("documents"))
    )
    decoded = staged(
        decode_tickets(
            read_messages(spark, input_dir),
            [*join_keys, "violation_code"],
            keep=MESSAGE_ORDER,
        )
    )
    latest = decoded.groupBy(*join_keys).agg(
        F.max(F.struct(*MESSAGE_ORDER)).alias("latest")
    )
    ticket_lookup = Lookup(
        join_null_safe(latest, doc_counts, join_keys, "left"),
        join_keys,
        match_nulls=True,
    )

    is_latest = F.struct(*MESSAGE_ORDER) == F.col("latest")
    is_published = is_latest & F.isnotnull("documents")
    outcome = (
        F.when(is_published, "published")
        .when(F.isnull("summons_number"), "no_summons_number")
        .when(~is_latest, "superseded")
        .when(issuer_type("violation_code") == CAMERA, "camera")
        .otherwise("unmatched")
    )
    document_count = F.when(is_published, F.col("documents")).otherwise(0)
    outcomes = ticket_lookup.inner(decoded).select(
        *MESSAGE_ID,
        *join_keys,
        outcome.alias("fate"),
        document_count.alias("document_count")
    )
    totals = outcomes.groupBy("fate").agg(
        F.count("*").alias("messages"), F.sum("document_count").alias("documents")
    )
    print_report("Messages and documents by fate", totals)
    return outcomes


def _source_fingerprint(messages: DataFrame, export: DataFrame) -> str:
    """Hash the contents of both sources and the ``loadId`` setting, independent of row order."""
    hashes = messages.select(F.xxhash64("*").alias("hash")).union(
        export.select(F.xxhash64(F.to_json(F.struct("*"))))
    )
    checksum = hashes.agg(
        F.count("*"), F.sum(F.col("hash").cast("decimal(28, 0)"))
    ).first()
    return hashlib.sha256(
        repr((*checksum, get_setting(messages.sparkSession, "loadId"))).encode()
    ).hexdigest()[:16]


def _map_documents(gold: DataFrame) -> DataFrame:
    """Convert map-ready gold rows to documents.

    Bronze has one row per summons number, so adding the match type and coordinates is enough for ``doc_id``.
    """
    document_key = F.to_json(
        F.struct("summons_number", "match_type", "latitude", "longitude")
    )
    map_ready = gold.filter(is_map_ready()).withColumn(
        "doc_id", F.sha2(document_key, 256)
    )
    return to_documents(
        map_ready.withColumnsRenamed({"latitude": "lat", "longitude": "lon"})
    )
