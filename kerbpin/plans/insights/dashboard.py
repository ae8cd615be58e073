"""Aggregates for the dashboard's charts and map layers."""

from pyspark.sql import DataFrame, SparkSession

from kerbpin.operators import dashboard, violations
from kerbpin.operators.geocoding import rows_per_location
from kerbpin.operators.places import estimate_intersection_locations
from kerbpin.plans.inputs import (
    load_best_locations,
    load_silver_addresses,
    keyed_tickets,
)
from kerbpin.sources.tables import (
    read_geo_cache,
    read_tickets,
    read_violation_sheet,
    repartition_input,
)


def fines_by_violation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate ticket counts and fines by violation code, with descriptions from the violation sheet."""
    codes = violations.cast_violation_codes(read_violation_sheet(spark, input_dir))
    return violations.fines_per_code(read_tickets(spark, input_dir), codes)


def daily_borough_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count tickets per day, borough and issuer type; missing days indicate ingestion gaps."""
    return dashboard.daily_counts(repartition_input(read_tickets(spark, input_dir)))


def map_grid_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count geocoded officer-issued tickets per grid cell at three zoom levels for the heat map."""
    return dashboard.grid_counts(load_best_locations(spark, input_dir))


def top_ticketed_addresses(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank each borough's twenty most ticketed addresses, combining spelling variants and nearby matches."""
    return dashboard.top_addresses(load_best_locations(spark, input_dir))


def hotspot_regions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Merge adjacent grid cells with high ticket counts into hotspot regions."""
    location_counts = rows_per_location(
        read_tickets(spark, input_dir), read_geo_cache(spark, input_dir)
    )
    return dashboard.find_hotspots(location_counts)


def locate_intersections(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate intersection coordinates for camera-issued tickets, which cannot be located by house number."""
    return estimate_intersection_locations(
        keyed_tickets(spark, input_dir), load_silver_addresses(spark, input_dir)
    )
