"""Match quality jobs for the gold layer: match rates and diagnostics for unmatched tickets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbpin.operators import cascade, diagnosis
from kerbpin.operators.silver import (
    MATCH_INPUT_COLUMNS,
    STREET_KEYS,
    TICKET_KEYS,
    to_silver_addresses,
)
from kerbpin.plans.inputs import (
    load_silver_addresses,
    keyed_tickets,
    should_read_stored,
)
from kerbpin.schemas import RAW_ADDRESS
from kerbpin.sources.address_export import read_address_export
from kerbpin.sources.tables import read_address_points, read_table, read_tickets


def map_ready_tickets(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the map-ready gold rows: officer-issued tickets matched to an address."""
    if should_read_stored(spark, "gold"):
        gold = read_table(spark, input_dir, "gold_tickets")
    else:
        tickets = keyed_tickets(spark, input_dir).select(*MATCH_INPUT_COLUMNS)
        gold = cascade.match_cascade(tickets, load_silver_addresses(spark, input_dir))
    return gold.filter(cascade.is_map_ready()).select(
        "summons_number",
        "st_name_norm",
        "h_num_addr",
        "boro_norm",
        "match_type",
        "longitude",
        "latitude",
    )


def match_remainder(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the gold rows with no exact or nearby-house match, including their raw address."""
    unmatched = cascade.explode_counted_rows(
        _gold_match_counts(spark, input_dir, *RAW_ADDRESS).filter(~cascade.is_matched())
    )
    return unmatched.select("summons_number", *RAW_ADDRESS, *TICKET_KEYS, "issuer_type")


def gold_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count gold rows, map-ready rows and distinct tickets per match type."""
    return diagnosis.totals_by_match_type(_gold_match_counts(spark, input_dir))


def officer_match_shares(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the share of officer-issued gold rows with an exact match, a nearby match or no match."""
    return diagnosis.officer_shares(_gold_match_counts(spark, input_dir))


def top_unmatched_streets(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the ten raw street names with the most unmatched officer-issued tickets in gold."""
    return diagnosis.worst_streets(_gold_match_counts(spark, input_dir, "street_name"))


def _gold_match_counts(
    spark: SparkSession, input_dir: str, *extra_columns: str
) -> DataFrame:
    if should_read_stored(spark, "gold"):
        return read_table(spark, input_dir, "gold_tickets").withColumn(
            "gold_rows", F.lit(1)
        )
    tickets = keyed_tickets(spark, input_dir).select(
        *MATCH_INPUT_COLUMNS, *extra_columns
    )
    return cascade.count_cascade(tickets, load_silver_addresses(spark, input_dir))


def near_house_candidates(spark: SparkSession, input_dir: str) -> DataFrame:
    """For each ticket address, list all points within four house numbers on the same side of the street."""
    candidates = cascade.find_nearby_houses(
        keyed_tickets(spark, input_dir), load_silver_addresses(spark, input_dir)
    )
    return candidates.select(*STREET_KEYS, "h_num_norm", *cascade.MATCH_COLUMNS)


def ambiguous_address_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find join keys shared by multiple address points and count the extra gold rows from the fan-out."""
    return diagnosis.find_ambiguous_keys(
        keyed_tickets(spark, input_dir), load_silver_addresses(spark, input_dir)
    )


def unmatched_reasons(spark: SparkSession, input_dir: str) -> DataFrame:
    """Classify unmatched tickets by failure reason, to show which rule or source to improve first."""
    return diagnosis.failure_reasons(
        keyed_tickets(spark, input_dir), load_silver_addresses(spark, input_dir)
    )


def street_rule_comparison(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare the v5, v6 and v7 street normalization rule sets on the same tickets."""
    return diagnosis.compare_rule_sets(
        read_tickets(spark, input_dir),
        read_address_points(spark, input_dir),
        ("v5", "v6", "v7"),
    )


def rematch_after_address_refresh(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the tickets that would gain, lose or change their location with the new address export."""
    return diagnosis.find_location_changes(
        keyed_tickets(spark, input_dir),
        old=load_silver_addresses(spark, input_dir),
        new=to_silver_addresses(read_address_export(spark, input_dir)),
    )
