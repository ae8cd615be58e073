"""Single-join matching strategies for bronze tickets, from least to most normalization.

They geocode fewer tickets than the cascade and serve as baselines for each level of normalization.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbpin.functions.boroughs import UNKNOWN, borough_display_name
from kerbpin.functions.common import evaluate_once, percent, total
from kerbpin.functions.geometry import has_coordinates, point_coordinates
from kerbpin.functions.houses import (
    has_house_digits,
    house_segment,
    house_without_dashes,
)
from kerbpin.functions.streets import street_key
from kerbpin.operators.joins import Lookup
from kerbpin.operators.selection import first_per_group
from kerbpin.operators.silver import (
    TICKET_KEYS,
    count_rows,
    to_silver_addresses,
    to_silver_tickets,
)

_BASIC_KEYS = ["house_key", "street_key", "borough_key"]
_COMPACT_KEYS = ["house_key", "street_key"]
_BARE_KEYS = ["h_k", "s_k"]
V6_KEYS = ["st_name", "h_num", "boro_name"]


def match_gazetteer(tickets: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Left join tickets to the gazetteer on house, street and borough, adding ``lat`` and ``lon`` per match."""
    keyed_gazetteer = _with_basic_keys(gazetteer).select(
        *_BASIC_KEYS, F.col("latitude").alias("lat"), F.col("longitude").alias("lon")
    )
    ticket_addresses = tickets.select(
        "summons_number",
        "house_number",
        "street_name",
        borough_display_name("violation_county").alias("borough"),
    )
    lookup = Lookup(keyed_gazetteer, _BASIC_KEYS, has_hot_keys=True)
    return lookup.left(_with_basic_keys(ticket_addresses)).drop(*_BASIC_KEYS)


def _with_basic_keys(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        F.upper(F.trim("house_number")).alias("house_key"),
        evaluate_once(street_key("street_name", "basic")).alias("street_key"),
        F.upper(F.trim("borough")).alias("borough_key"),
    )


def match_squeezed(tickets: DataFrame, shapes: DataFrame) -> DataFrame:
    """Left join tickets to imported shapes on compact address keys, adding ``lat`` and ``lon`` per match."""
    lookup = Lookup(_compact_shapes(shapes), _COMPACT_KEYS, has_hot_keys=True)
    return lookup.left(_with_compact_keys(tickets)).drop(*_COMPACT_KEYS)


def compact_match_rate(tickets: DataFrame, shapes: DataFrame) -> DataFrame:
    """Return a single-row summary of the pairs and ticket rows matched by ``match_squeezed``.

    Pairs are counted by multiplying the per-key counts of both sides, without materializing them.
    """
    point_counts = (
        _compact_shapes(shapes)
        .groupBy(*_COMPACT_KEYS)
        .agg(F.count("*").alias("points"))
    )
    key_counts = count_rows(_with_compact_keys(tickets), _COMPACT_KEYS).join(
        point_counts, _COMPACT_KEYS, "left"
    )
    row_count = total("ticket_rows")
    pair_count = total(F.col("ticket_rows") * F.col("points"))
    return key_counts.agg(
        row_count.alias("total_rows"),
        pair_count.alias("matched_rows"),
        percent(pair_count, row_count, if_empty=0.0).alias("match_percent"),
        total("ticket_rows", where=F.col("points") > 0).alias("matched_ticket_rows"),
    )


def _compact_shapes(shapes: DataFrame) -> DataFrame:
    keyed = _with_compact_keys(
        shapes.filter(has_coordinates("lat", "lon")), "h_no", "st_name"
    )
    return keyed.select(*_COMPACT_KEYS, "lat", "lon")


def _with_compact_keys(
    df: DataFrame, house_col: str = "house_number", street_col: str = "street_name"
) -> DataFrame:
    return df.select(
        "*",
        F.coalesce(house_without_dashes(house_col), F.lit("")).alias("house_key"),
        F.coalesce(street_key(street_col, "compact"), F.lit("")).alias("street_key"),
    )


def bare_name_points(points: DataFrame) -> DataFrame:
    """Deduplicate points by bare street name and first house segment, keeping the smallest coordinates."""
    keyed = _with_bare_keys(points, "suffix_strip").select(
        *_BARE_KEYS, *point_coordinates("the_geom")
    )
    return first_per_group(keyed, _BARE_KEYS, "longitude", "latitude")


def match_bare_names(tickets: DataFrame, points: DataFrame) -> DataFrame:
    """Return one row per summons number that has a house number, geocoded by bare street name."""
    keyed = _with_bare_keys(
        tickets.filter(F.col("house_number").isNotNull()), "suffix_strip"
    )
    deduplicated = first_per_group(
        keyed.select("summons_number", *_BARE_KEYS), ["summons_number"], "s_k", "h_k"
    )
    return Lookup(bare_name_points(points), _BARE_KEYS).left(deduplicated)


def bare_name_failures(tickets: DataFrame, points: DataFrame) -> DataFrame:
    """Return raw and normalized addresses of tickets with no match on bare street name and house segment."""
    raw_addresses = tickets.select("summons_number", "house_number", "street_name")
    deduplicated = first_per_group(
        raw_addresses, ["summons_number"], "street_name", "house_number"
    )
    address_lookup = Lookup.of_keys(_with_bare_keys(points, "bare"), _BARE_KEYS)
    return address_lookup.missing(_with_bare_keys(deduplicated, "bare")).select(
        "summons_number",
        F.col("house_number").alias("original_house"),
        "h_k",
        F.col("street_name").alias("original_street"),
        "s_k",
    )


def _with_bare_keys(df: DataFrame, rule_set: str) -> DataFrame:
    return df.select(
        "*",
        house_segment("house_number").alias("h_k"),
        evaluate_once(street_key("street_name", rule_set)).alias("s_k"),
    )


def match_dimensions(
    tickets: DataFrame, export: DataFrame, shapes: DataFrame
) -> DataFrame:
    """Add a count of geocoded matches and one location from each address dimension to every ticket row.

    The export is joined on bare keys and the shapes on compact keys. Each is first deduplicated by
    key, keeping the smallest longitude and then latitude, so the joins cannot fan out ticket rows.
    """

    def build_lookup(
        keyed: DataFrame, keys: list[str], prefix: str, lon: str, lat: str
    ) -> Lookup:
        geocoded = keyed.filter(has_coordinates(lat, lon)).select(*keys, lon, lat)
        deduplicated = first_per_group(
            geocoded, keys, lon, lat, matches=F.count("*")
        ).select(*keys, "matches", lon, lat)
        return Lookup(
            deduplicated.toDF(
                *keys, f"{prefix}_matches", f"{prefix}_lon", f"{prefix}_lat"
            ),
            keys,
        )

    export_lookup = build_lookup(
        _with_bare_keys(export, "suffix_strip"),
        _BARE_KEYS,
        "export",
        "longitude",
        "latitude",
    )
    shapes_lookup = build_lookup(
        _with_compact_keys(shapes, "h_no", "st_name"),
        _COMPACT_KEYS,
        "shapes",
        "lon",
        "lat",
    )
    raw_addresses = tickets.select("summons_number", "house_number", "street_name")
    keyed_tickets = _with_compact_keys(_with_bare_keys(raw_addresses, "suffix_strip"))
    matched = shapes_lookup.left(export_lookup.left(keyed_tickets)).drop(
        *_BARE_KEYS, *_COMPACT_KEYS
    )
    return matched.fillna({"export_matches": 0, "shapes_matches": 0})


def filter_with_house_digits(tickets: DataFrame) -> DataFrame:
    """Keep the ticket rows eligible for v6 matching: those with digits in the house number."""
    return tickets.filter(has_house_digits("house_number"))


def v6_tickets(tickets: DataFrame, alias_list: str = "silver") -> DataFrame:
    """Return the ticket rows that have house digits, with ``V6_KEYS`` and ``issuer_type``."""
    keyed = to_silver_tickets(filter_with_house_digits(tickets), "v6", alias_list)
    projected = keyed.select("summons_number", *TICKET_KEYS, "issuer_type")
    return projected.withColumnsRenamed(dict(zip(TICKET_KEYS, V6_KEYS, strict=True)))


def v6_addresses(points: DataFrame) -> DataFrame:
    """Return the distinct address points with ``V6_KEYS`` and coordinates."""
    return to_silver_addresses(points, "v6").withColumnRenamed("h_num_addr", "h_num")


def v6_lookup(points: DataFrame) -> Lookup:
    """Build a lookup of ``v6_addresses`` for joining to ``v6_tickets``."""
    return Lookup(v6_addresses(points), V6_KEYS, has_hot_keys=True)


def v6_key_coverage(tickets: DataFrame, addresses: DataFrame) -> DataFrame:
    """Count ``ticket_rows``, address ``points`` and ``located`` points per v6 ticket key."""
    point_counts = addresses.groupBy(*V6_KEYS).agg(
        F.count("*").alias("points"), F.count("longitude").alias("located")
    )
    return count_rows(tickets, V6_KEYS).join(point_counts, V6_KEYS, "left").fillna(0)


def v6_match_rates(coverage: DataFrame) -> DataFrame:
    """Aggregate ``v6_key_coverage`` into a single row of match rates.

    ``overall_percent`` counts a ticket once per point and may exceed 100; ``located_percent`` cannot.
    """
    ticket_rows = F.col("ticket_rows")
    matched_rows = total(ticket_rows * F.col("located"))
    known_borough_rows = total(
        ticket_rows * F.greatest("points", F.lit(1)),
        where=F.col("boro_name") != UNKNOWN,
    )
    located_rows = total(ticket_rows, where=F.col("located") > 0)
    return coverage.agg(
        total(ticket_rows).alias("ticket_rows"),
        matched_rows.alias("matched_rows"),
        percent(matched_rows, total(ticket_rows)).alias("overall_percent"),
        known_borough_rows.alias("known_rows"),
        percent(matched_rows, known_borough_rows).alias("known_percent"),
        located_rows.alias("located_ticket_rows"),
        percent(located_rows, total(ticket_rows)).alias("located_percent"),
    )


def v6_failed_keys(coverage: DataFrame) -> DataFrame:
    """The keys in known boroughs that have no address, or an address without a longitude."""
    is_failed = (F.col("points") == 0) | (F.col("located") < F.col("points"))
    return coverage.filter(is_failed & (F.col("boro_name") != UNKNOWN)).select(*V6_KEYS)
