"""Jobs that update, repair and validate the geocode cache."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbpin.lake import Lake
from kerbpin.lineage import checkpoint_frame
from kerbpin.operators import geocoding
from kerbpin.operators.places import nearest_addresses
from kerbpin.plans.geocoding.store import CacheStore
from kerbpin.plans.inputs import load_silver_addresses
from kerbpin.schemas import GEO_CACHE, RAW_ADDRESS
from kerbpin.sources.tables import (
    read_address_points,
    read_gazetteer,
    read_geo_cache,
    read_tickets,
)


def geocode_pending_addresses(spark: SparkSession, input_dir: str) -> DataFrame:
    """List uncached ticket addresses with their geocoder query text."""
    return geocoding.pending_addresses(
        read_tickets(spark, input_dir), read_geo_cache(spark, input_dir)
    )


def geocode_cache_update(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Geocode new ticket addresses and append the results, including misses, to ``geo_cache``."""
    cache = CacheStore(Lake(spark, output_dir), input_dir)
    old_entries = cache.entries()
    geocoder = geocoding.GazetteerGeocoder(read_gazetteer(spark, input_dir))
    new_entries = cache.extend(read_tickets(spark, input_dir), geocoder)
    entries = old_entries.withColumn("is_new", F.lit(False)).unionByName(
        new_entries.withColumn("is_new", F.lit(True))
    )
    return entries.select(*RAW_ADDRESS, "coords.lat", "coords.lon", "is_new")


def geocode_cache_repair(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate ``geo_cache`` by address and backfill misses from the address points."""
    table = Lake(spark, output_dir).table("geo_cache")
    cache = (
        table.read(GEO_CACHE) if table.exists() else read_geo_cache(spark, input_dir)
    )
    repaired = checkpoint_frame(
        geocoding.repair_cache(cache, load_silver_addresses(spark, input_dir))
    )
    table.overwrite(repaired.select(*GEO_CACHE.fieldNames()))
    return repaired.select(
        *RAW_ADDRESS, "coords.lat", "coords.lon", "origin", "entries"
    )


def geocode_cross_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure the distance from each cached result to the city's address point to detect false matches."""
    return geocoding.cross_check(
        read_geo_cache(spark, input_dir), load_silver_addresses(spark, input_dir)
    )


def geocode_nearest_address(spark: SparkSession, input_dir: str) -> DataFrame:
    """Match each cached location to the nearest address point within 100 metres, regardless of name."""
    locations = geocoding.flatten_coords(read_geo_cache(spark, input_dir))
    return nearest_addresses(locations, read_address_points(spark, input_dir))
