"""The silver layer: tickets and addresses with normalized join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbpin.functions.boroughs import borough_key, borough_of_code
from kerbpin.functions.geometry import point_coordinates
from kerbpin.functions.houses import house_digits
from kerbpin.functions.streets import street_key
from kerbpin.functions.tickets import issuer_type
from kerbpin.operators.joins import with_memoized_columns

# The street, house and borough join keys in the ticket and address schemas.
TICKET_KEYS = ["st_name_norm", "h_num_norm", "boro_norm"]
ADDRESS_KEYS = ["st_name", "h_num_addr", "boro_name"]

# The silver ticket columns required for matching.
MATCH_INPUT_COLUMNS = ["summons_number", *TICKET_KEYS, "issuer_type"]

# Composite key for a street: the same name may exist in several boroughs.
STREET_KEYS = ["boro_norm", "st_name_norm"]


def with_match_keys(
    df: DataFrame, rule_set: str = "v7", alias_list: str = "fuzzy"
) -> DataFrame:
    """Add ``TICKET_KEYS``, derived from the raw ticket address columns."""
    return with_memoized_columns(
        df, "street_name", st_name_norm=street_key("street_name", rule_set)
    ).select(
        "*",
        house_digits("house_number").alias("h_num_norm"),
        borough_key("violation_county", alias_list).alias("boro_norm"),
    )


def to_silver_tickets(
    tickets: DataFrame, rule_set: str = "v7", alias_list: str = "fuzzy"
) -> DataFrame:
    """Build silver tickets by adding the join keys and ``issuer_type`` to every row."""
    keyed = with_match_keys(tickets, rule_set, alias_list)
    return keyed.withColumn("issuer_type", issuer_type("violation_code"))


def to_silver_addresses(points: DataFrame, rule_set: str = "v7") -> DataFrame:
    """Build silver addresses from the distinct ``ADDRESS_KEYS`` and coordinates of bronze address points.

    Rows with null keys or coordinates are retained, and one key may have several points.
    """
    keyed = with_memoized_columns(
        points, "full_street_name", st_name=street_key("full_street_name", rule_set)
    )
    return keyed.select(
        "st_name",
        house_digits("house_number").alias("h_num_addr"),
        borough_of_code("boroughcode").alias("boro_name"),
        *point_coordinates("the_geom", strict=True),
    ).distinct()


def rename_to_ticket_keys(addresses: DataFrame) -> DataFrame:
    """Rename ``ADDRESS_KEYS`` to ``TICKET_KEYS`` so silver addresses can be joined to tickets."""
    return addresses.withColumnsRenamed(
        dict(zip(ADDRESS_KEYS, TICKET_KEYS, strict=True))
    )


def count_rows(tickets: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and return each group's row count as ``ticket_rows``."""
    return tickets.groupBy(*keys).agg(F.count("*").alias("ticket_rows"))
