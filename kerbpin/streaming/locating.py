"""Streaming jobs that geocode tickets as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbpin.lake import Lake
from kerbpin.lineage import checkpoint_frame
from kerbpin.operators import geocoding
from kerbpin.operators.cascade import AddressMatcher
from kerbpin.operators.joins import Lookup
from kerbpin.operators.silver import to_silver_tickets
from kerbpin.operators.versions import latest_versions
from kerbpin.plans.geocoding.store import CacheStore
from kerbpin.plans.inputs import load_silver_addresses
from kerbpin.schemas import MATCHED_FIELDS, MESSAGE_ID, MESSAGE_ORDER, RAW_ADDRESS
from kerbpin.settings import get_connector
from kerbpin.sinks.index import to_documents, diff_documents, send_changes
from kerbpin.sources.messages import decode_tickets, stream_messages
from kerbpin.sources.tables import read_gazetteer, read_geo_cache
from kerbpin.streaming import runner

_MATCH_SUMMARY_SCHEMA = """
    msg_partition int, msg_offset bigint, summons_number string, match_type string, house_dist int,
    longitude double, latitude double
"""
_DOCUMENT_VERSION_SCHEMA = """
    summons_number string, msg_time timestamp_ntz, msg_partition int, msg_offset bigint,
    house_number string, street_name string, violation_county string,
    location struct<lat double, lon double>
"""


def stream_match_tickets(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match each incoming ticket to its exact or a nearby address and append it to ``gold_stream``."""
    matcher = AddressMatcher(load_silver_addresses(spark, input_dir))
    decoded_df = decode_tickets(
        stream_messages(spark, input_dir), MATCHED_FIELDS, keep=MESSAGE_ID
    )
    tickets_df = to_silver_tickets(decoded_df.dropna(subset="summons_number"))
    lake = Lake(spark, output_dir)
    runner.append_to_table(tickets_df, lake, "gold_stream", matcher.match_batch)
    return lake.table("gold_stream").read(StructType.fromDDL(_MATCH_SUMMARY_SCHEMA))


def stream_document_upsert(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert one map document per ticket into the index, using locations from the geocode cache.

    Each micro-batch sends its inserts, updates and deletes keyed by summons number. Its versions
    are then appended to ``document_log``, from which ``read_live_documents`` reads the current ones.
    """
    location_lookup = geocoding.cached_locations(read_geo_cache(spark, input_dir))
    fields = ["summons_number", *RAW_ADDRESS]
    decoded_df = decode_tickets(
        stream_messages(spark, input_dir), fields, keep=MESSAGE_ORDER
    )
    lake = Lake(spark, output_dir)

    def publish_batch(batch_df: DataFrame) -> DataFrame:
        versions_df = to_documents(location_lookup.left(latest_versions(batch_df)))
        if get_connector(spark, "index"):
            versions_df = checkpoint_frame(versions_df)
            history_df = Lookup.of_keys(versions_df, ["summons_number"]).inner(
                _read_document_log(lake)
            )
            changes_df = diff_documents(
                _current_documents(history_df),
                _current_documents(history_df.unionByName(versions_df)),
            )
            send_changes(checkpoint_frame(changes_df))
        return versions_df

    runner.append_to_table(
        decoded_df.dropna(subset="summons_number"),
        lake,
        "document_log",
        publish_batch,
        latest_versions,
    )
    return _current_documents(_read_document_log(lake)).select(
        *fields, "location.lat", "location.lon", "msg_time"
    )


def read_live_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read each ticket's current document from the output directory of ``stream_document_upsert``."""
    return _current_documents(_read_document_log(Lake(spark, folder)))


def _read_document_log(lake: Lake) -> DataFrame:
    return lake.table("document_log").read(StructType.fromDDL(_DOCUMENT_VERSION_SCHEMA))


def _current_documents(versions_df: DataFrame) -> DataFrame:
    """Return the latest version of each ticket, provided that version has a location.

    A version without one stays in the log as a tombstone, so an older message cannot restore the document.
    """
    return (
        latest_versions(versions_df)
        .filter("location.lat IS NOT NULL")
        .withColumn("doc_id", F.col("summons_number"))
    )


def stream_geocode_cache(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Geocode each new address in the stream once, add it to ``geo_cache``, and return the new entries."""
    lake = Lake(spark, output_dir)
    initial_cache_keys = Lookup.of_keys(
        read_geo_cache(spark, input_dir), RAW_ADDRESS, match_nulls=True
    )
    cache = CacheStore(lake, input_dir)
    geocoder = geocoding.GazetteerGeocoder(read_gazetteer(spark, input_dir))
    addresses_df = decode_tickets(stream_messages(spark, input_dir), RAW_ADDRESS)
    runner.for_each_batch(
        addresses_df,
        lake,
        "geo_cache",
        lambda batch_df, _: cache.extend(batch_df, geocoder),
    )
    return geocoding.flatten_coords(initial_cache_keys.missing(cache.entries()))
