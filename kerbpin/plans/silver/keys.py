"""Jobs that audit each normalization rule against the values in the source data."""

from pyspark.sql import DataFrame, SparkSession

from kerbpin.functions.boroughs import ALIAS_LISTS, borough_key
from kerbpin.functions.common import cell_number
from kerbpin.functions.geometry import point_coordinates
from kerbpin.functions.houses import house_digits, house_segment, house_without_dashes
from kerbpin.functions.tickets import issuer_type
from kerbpin.operators.silver import count_rows
from kerbpin.operators.spelling import converged_keys, spelling_keys
from kerbpin.sources.tables import read_address_points, read_tickets


def normalize_street_v7(spark: SparkSession, input_dir: str) -> DataFrame:
    """Normalize each street spelling to its v7 key, the street join key for the gold tables."""
    return spelling_keys(read_tickets(spark, input_dir), street_key="v7")


def normalize_street_v6(spark: SparkSession, input_dir: str) -> DataFrame:
    """Normalize each street spelling to its v6 key, which abbreviates only a trailing street suffix."""
    return spelling_keys(read_tickets(spark, input_dir), street_key="v6")


def normalize_street_v5(spark: SparkSession, input_dir: str) -> DataFrame:
    """Normalize each street spelling with the oldest rule set, v5, for comparison with later versions."""
    return spelling_keys(read_tickets(spark, input_dir), street_key="v5")


def normalize_street_simple(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each street spelling with the keys used by the single-join matching strategies.

    The compact key drops lowercase letters ('Main St' becomes 'MS'); its case-folded variant keeps them.
    """
    rule_sets = ("basic", "compact", "compact_folded", "bare", "suffix_strip")
    return spelling_keys(
        read_tickets(spark, input_dir), **{f"{name}_key": name for name in rule_sets}
    )


def street_key_fixpoint(spark: SparkSession, input_dir: str) -> DataFrame:
    """Apply the v7 rules until each key converges, to find keys that one pass only partially normalizes."""
    return converged_keys(read_tickets(spark, input_dir))


def normalize_house_numbers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each distinct ticket house number with its three normalized keys and row count."""
    return count_rows(read_tickets(spark, input_dir), ["house_number"]).select(
        "house_number",
        house_digits("house_number").alias("digits_key"),
        house_segment("house_number").alias("segment_key"),
        house_without_dashes("house_number").alias("nodash_key"),
        "ticket_rows",
    )


def borough_alias_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each raw county value with its row count and the borough each alias list maps it to."""
    borough_columns = (
        borough_key("violation_county", name).alias(f"{name}_borough")
        for name in ALIAS_LISTS
    )
    return count_rows(read_tickets(spark, input_dir), ["violation_county"]).select(
        "*", *borough_columns
    )


def issuer_type_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each raw violation code with its issuer type and row count.

    ``misread`` flags camera codes formatted like '07', whose tickets appear on the map as officer-issued.
    """
    raw_issuer_type = issuer_type("violation_code")
    normalized_issuer_type = issuer_type(cell_number("violation_code").cast("string"))
    code_counts = count_rows(read_tickets(spark, input_dir), ["violation_code"])
    return code_counts.select(
        "*",
        raw_issuer_type.alias("issuer_type"),
        (raw_issuer_type != normalized_issuer_type).alias("misread"),
    )


def parse_point_geometry(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse each point's geometry in strict and lenient mode, to show what strict parsing rejects."""
    strict_longitude, strict_latitude = point_coordinates("the_geom", strict=True)
    return read_address_points(spark, input_dir).select(
        "addresspointid",
        "the_geom",
        strict_longitude.alias("strict_longitude"),
        strict_latitude.alias("strict_latitude"),
        *point_coordinates("the_geom"),
    )
