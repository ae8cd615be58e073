"""Baseline matching strategies, simpler than the cascade, with their match rates and failure reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbpin.functions.common import percent
from kerbpin.functions.geometry import has_coordinates
from kerbpin.lineage import checkpoint_frame
from kerbpin.operators import plain_matching
from kerbpin.operators.addresses import import_shapes
from kerbpin.operators.cascade import join_exact_addresses
from kerbpin.operators.profiling import combine_summaries
from kerbpin.operators.selection import top_values
from kerbpin.operators.silver import MATCH_INPUT_COLUMNS
from kerbpin.plans.inputs import load_silver_addresses, keyed_tickets
from kerbpin.sinks.reports import print_report
from kerbpin.sources.tables import (
    read_address_points,
    read_gazetteer,
    read_shape_records,
    read_tickets,
    repartition_input,
)


def match_basic(spark: SparkSession, input_dir: str) -> DataFrame:
    """Match tickets to the gazetteer on minimally normalized house number, street and borough."""
    tickets = read_tickets(spark, input_dir)
    matched = checkpoint_frame(
        plain_matching.match_gazetteer(
            repartition_input(tickets), read_gazetteer(spark, input_dir)
        )
    )
    counts = combine_summaries(
        tickets.agg(F.count("*").alias("ticket_rows")),
        matched.agg(F.count_if(has_coordinates("lat", "lon")).alias("located_rows")),
    )
    match_rate = percent("located_rows", "ticket_rows", if_empty=0.0)
    print_report("Basic match", counts.withColumn("percentage", match_rate))
    print_report("Sample of the basic match", matched)
    return matched


def match_compact(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the match rate against the shapefiles on compact house and street keys, ignoring borough."""
    tickets = read_tickets(spark, input_dir).select(
        "summons_number", "house_number", "street_name"
    )
    shapes = checkpoint_frame(import_shapes(read_shape_records(spark, input_dir)))
    print_report(
        "Sample of the compact match",
        plain_matching.match_squeezed(tickets.limit(20), shapes),
    )
    return plain_matching.compact_match_rate(tickets, shapes)


def dedupe_addresses(spark: SparkSession, input_dir: str) -> DataFrame:
    """Deduplicate address points by bare street name and house number segment to prevent join fan-out."""
    return plain_matching.bare_name_points(read_address_points(spark, input_dir))


def match_suffix_strip(spark: SparkSession, input_dir: str) -> DataFrame:
    """Match each ticket to at most one address point on bare street name and first house number segment."""
    tickets = repartition_input(read_tickets(spark, input_dir))
    matched = checkpoint_frame(
        plain_matching.match_bare_names(tickets, read_address_points(spark, input_dir))
    )
    match_rate = matched.agg(
        F.count("*").alias("tickets"),
        F.count("longitude").alias("matched"),
        percent(F.count("longitude"), F.count("*")).alias("percentage"),
        F.count_if(F.col("longitude").isNull()).alias("unmatched"),
    )
    print_report("Bare-name match", match_rate)
    print_report(
        "Sample of bare-name matches", matched.dropna(subset="longitude"), rows=10
    )
    return matched


def match_failure_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the tickets that fail bare-name matching, with their raw and normalized addresses."""
    failures = checkpoint_frame(_bare_name_failures(spark, input_dir))
    print_report("Sample of bare-name failures", failures, rows=100)
    print_report("Streets that fail most often", _top_streets_by_failures(failures))
    return failures


def top_failed_streets(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the twenty raw street names with the most bare-name match failures."""
    return _top_streets_by_failures(_bare_name_failures(spark, input_dir))


def _bare_name_failures(spark: SparkSession, input_dir: str) -> DataFrame:
    tickets = repartition_input(read_tickets(spark, input_dir))
    return plain_matching.bare_name_failures(
        tickets, read_address_points(spark, input_dir)
    )


def _top_streets_by_failures(failures: DataFrame) -> DataFrame:
    return top_values(
        failures, "original_street", 20, F.count("*").alias("failed_tickets")
    )


def match_v6(spark: SparkSession, input_dir: str) -> DataFrame:
    """Left join tickets that have a house number to addresses on the v6 street, house and borough keys."""
    tickets = checkpoint_frame(
        plain_matching.v6_tickets(read_tickets(spark, input_dir))
    )
    address_lookup = plain_matching.v6_lookup(read_address_points(spark, input_dir))
    coverage = checkpoint_frame(
        plain_matching.v6_key_coverage(tickets, address_lookup.table)
    )
    print_report("Match rates under v6", plain_matching.v6_match_rates(coverage))
    print_report(
        "Failed keys in known boroughs", plain_matching.v6_failed_keys(coverage)
    )
    return address_lookup.left(tickets)


def match_rates_v6(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the v6 match rate overall, for known boroughs, and with each ticket row counted once."""
    return plain_matching.v6_match_rates(_v6_coverage(spark, input_dir))


def failed_keys_v6(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the normalized addresses in known boroughs that have no coordinates after v6 matching."""
    return plain_matching.v6_failed_keys(_v6_coverage(spark, input_dir))


def _v6_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    return plain_matching.v6_key_coverage(
        plain_matching.v6_tickets(read_tickets(spark, input_dir)),
        plain_matching.v6_addresses(read_address_points(spark, input_dir)),
    )


def match_exact(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run only the cascade's first step: join tickets to addresses on exact v7 keys."""
    tickets = keyed_tickets(spark, input_dir).select(*MATCH_INPUT_COLUMNS)
    return join_exact_addresses(tickets, load_silver_addresses(spark, input_dir))
