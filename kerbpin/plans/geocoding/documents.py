"""Jobs that geocode messages and tickets and publish them as map documents."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbpin.functions.boroughs import MESSAGE_AREAS, lettered_area, spelled_out_area
from kerbpin.lake import Lake
from kerbpin.lineage import staged
from kerbpin.operators import geocoding
from kerbpin.operators.geocoding import GazetteerGeocoder
from kerbpin.operators.identity import with_document_ids
from kerbpin.plans.geocoding.store import CacheStore
from kerbpin.schemas import RAW_ADDRESS, TICKET_COLUMNS
from kerbpin.sinks.index import MapIndex, to_documents
from kerbpin.sinks.reports import print_report
from kerbpin.sources.messages import decode_tickets, read_messages
from kerbpin.sources.tables import read_gazetteer, read_tickets, repartition_input

_DOCUMENT_SUMMARY_COLUMNS = [
    "summons_number",
    *RAW_ADDRESS,
    "location.lat",
    "location.lon",
]


def geocode_messages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Geocode every message's address, with one lookup per distinct address."""
    addresses = decode_tickets(read_messages(spark, input_dir), RAW_ADDRESS)
    geocoder = GazetteerGeocoder(
        read_gazetteer(spark, input_dir), partial(lettered_area, letters=MESSAGE_AREAS)
    )
    geocoded = geocoding.geocode_distinct_addresses(addresses, geocoder)
    print_report("Sample of geocoded messages", geocoded, rows=50)
    return geocoded


def assign_document_ids(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the document ID of each ticket row, including rows with null or duplicate summons numbers.

    IDs depend only on the row's content and on ``copy_no``, which numbers identical rows.
    """
    tickets_with_ids = with_document_ids(
        repartition_input(read_tickets(spark, input_dir)), TICKET_COLUMNS
    )
    return tickets_with_ids.select("doc_id", "summons_number", *RAW_ADDRESS, "copy_no")


def publish_all_documents(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Geocode all tickets without a cache and publish them to ``all_documents``, including unmatched ones."""
    geocoder = GazetteerGeocoder(read_gazetteer(spark, input_dir), spelled_out_area)
    geocoded = staged(
        geocoding.flatten_coords(
            geocoder(repartition_input(read_tickets(spark, input_dir)))
        )
    )
    index = MapIndex(Lake(spark, output_dir).table("all_documents"))
    index.sync(to_documents(with_document_ids(geocoded, TICKET_COLUMNS)))
    return index.table.read().select(*_DOCUMENT_SUMMARY_COLUMNS)


def publish_cached_documents(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Geocode addresses missing from ``geo_cache`` and add tickets with coordinates to ``located_documents``.

    Previously published ticket rows are not duplicated. Returns the documents for this run.
    """
    lake = Lake(spark, output_dir)
    tickets = read_tickets(spark, input_dir)
    cache = CacheStore(lake, input_dir)
    new_entries = cache.extend(
        tickets, GazetteerGeocoder(read_gazetteer(spark, input_dir))
    )
    print_report(
        "New addresses",
        new_entries.agg(
            F.count("*").alias("looked_up"), F.count("coords").alias("found")
        ),
    )

    geocoded = staged(
        geocoding.cached_locations(cache.entries()).inner(repartition_input(tickets))
    )
    documents = to_documents(with_document_ids(geocoded, TICKET_COLUMNS))
    return (
        MapIndex(lake.table("located_documents"))
        .add(documents)
        .select(*_DOCUMENT_SUMMARY_COLUMNS)
    )
