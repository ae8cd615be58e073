"""Cached geocoding: resolve each distinct address once, cache the result, and join it back.

The cache key is ``RAW_ADDRESS``, exactly as written on a ticket. Joins on it are null-safe, since an
incomplete address would otherwise be looked up and stored again on every run.
"""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbpin.functions.boroughs import address_text, lettered_area
from kerbpin.functions.common import has_text
from kerbpin.functions.geometry import has_coordinates, has_valid_coordinates
from kerbpin.lineage import checkpoint_frame
from kerbpin.operators import cascade
from kerbpin.operators.joins import Lookup
from kerbpin.operators.nearest import nearest_points
from kerbpin.operators.selection import first_per_group
from kerbpin.operators.shuffles import join_null_safe
from kerbpin.operators.silver import (
    TICKET_KEYS,
    count_rows,
    rename_to_ticket_keys,
    with_match_keys,
)
from kerbpin.schemas import RAW_ADDRESS

# Takes a DataFrame with the RAW_ADDRESS columns and adds ``coords``, which is null for a miss.
Geocoder = Callable[[DataFrame], DataFrame]

_LOOKUP_KEYS = ["_house", "_street", "_area"]
# Lowercase, so it cannot collide with an uppercased borough name.
_ANY_AREA = "anywhere"


class GazetteerGeocoder:
    """A ``Geocoder`` backed by a flat address table, ignoring case and leading or trailing spaces.

    ``area_of`` maps the county column to the borough to search, or null to search all boroughs.
    If several entries match, the one with the smallest latitude, then longitude, is used.
    """

    def __init__(
        self, gazetteer: DataFrame, area_of: Callable[[str], Column] = lettered_area
    ):
        self._gazetteer = gazetteer
        self._area_of = area_of

    @cached_property
    def _answers(self) -> Lookup:
        entries = self._gazetteer.filter(has_coordinates()).select(
            _upper_trim("house_number").alias("_house"),
            _upper_trim("street_name").alias("_street"),
            F.explode(F.array(F.lit(_ANY_AREA), _upper_trim("borough"))).alias("_area"),
            F.struct(
                F.col("latitude").alias("lat"), F.col("longitude").alias("lon")
            ).alias("coords"),
        )
        coords_by_key = entries.groupBy(*_LOOKUP_KEYS).agg(
            F.min("coords").alias("coords")
        )
        return Lookup(coords_by_key, _LOOKUP_KEYS)

    @cached_property
    def _streets(self) -> Lookup:
        return Lookup.of_keys(self._answers.table, ["_street"])

    def __call__(self, rows: DataFrame) -> DataFrame:
        is_complete = has_text("house_number") & has_text("street_name")
        queries = rows.select(
            "*",
            F.when(is_complete, _upper_trim("house_number")).alias("_house"),
            _upper_trim("street_name").alias("_street"),
            F.coalesce(
                F.upper(self._area_of("violation_county")), F.lit(_ANY_AREA)
            ).alias("_area"),
        )
        if self._answers.is_broadcast or not self._streets.is_broadcast:
            return self._answers.left(queries).drop(*_LOOKUP_KEYS)

        # Shuffle only the rows that can match: those with a house number on a known street.
        queries = self._streets.flag(queries, "_is_listed")
        can_match = F.col("_is_listed") & F.col("_house").isNotNull()
        geocoded = self._answers.left(queries.filter(can_match))
        return geocoded.unionByName(
            queries.filter(~can_match), allowMissingColumns=True
        ).drop(*_LOOKUP_KEYS, "_is_listed")


def _upper_trim(col_name: str) -> Column:
    return F.upper(F.trim(col_name))


def flatten_coords(rows: DataFrame) -> DataFrame:
    """Flatten the ``coords`` struct into ``lat`` and ``lon`` columns."""
    return rows.select("*", "coords.lat", "coords.lon").drop("coords")


def geocode_distinct_addresses(rows: DataFrame, geocoder: Geocoder) -> DataFrame:
    """Add ``lat`` and ``lon`` to all ``rows``, geocoding each distinct address once."""
    rows = checkpoint_frame(rows)
    geocoded = geocoder(rows.select(*RAW_ADDRESS).distinct())
    return Lookup(flatten_coords(geocoded), RAW_ADDRESS, match_nulls=True).left(rows)


def find_uncached_addresses(addresses: DataFrame, cache: DataFrame) -> DataFrame:
    """Return those of the distinct ``addresses`` that are not in ``cache``. A stored miss counts as cached."""
    return join_null_safe(
        addresses, cache.select(*RAW_ADDRESS).distinct(), RAW_ADDRESS, "left_anti"
    )


def pending_addresses(tickets: DataFrame, cache: DataFrame) -> DataFrame:
    """Return the uncached ticket addresses with their ``address_text`` and ``ticket_rows``."""
    pending = find_uncached_addresses(count_rows(tickets, RAW_ADDRESS), cache)
    return pending.select(
        *RAW_ADDRESS, address_text(*RAW_ADDRESS).alias("address_text"), "ticket_rows"
    )


def cached_locations(cache: DataFrame, condition: Column | None = None) -> Lookup:
    """Build a lookup of the smallest (``lat``, ``lon``) per address among entries matching ``condition``.

    The default condition requires a non-null latitude.
    """
    hits = flatten_coords(cache).filter(
        F.col("lat").isNotNull() if condition is None else condition
    )
    deduplicated = first_per_group(hits, RAW_ADDRESS, "lat", "lon")
    return Lookup(deduplicated, RAW_ADDRESS, match_nulls=True)


def rows_per_location(tickets: DataFrame, cache: DataFrame) -> DataFrame:
    """Count the tickets at each distinct valid cached location, as ``ticket_rows``."""
    located = cached_locations(cache, has_valid_coordinates("lat", "lon")).inner(
        tickets.select(*RAW_ADDRESS)
    )
    return count_rows(located, ["lat", "lon"])


def locate_with_fallback(
    tickets: DataFrame, addresses: DataFrame, cache: DataFrame
) -> DataFrame:
    """Return the best-matched silver row per summons number, falling back to the cache for coordinates.

    Both lookups use only summons numbers and addresses, so full rows are shuffled once at any input size.
    """
    tickets = tickets.dropna(subset="summons_number")
    matches = cascade.AddressMatcher(addresses).best_per_ticket(tickets)
    hits = cached_locations(cache, has_coordinates("lat", "lon")).inner(
        tickets.select("summons_number", *RAW_ADDRESS)
    )
    cached = hits.groupBy("summons_number").agg(
        F.min(F.struct("lat", "lon")).alias("cached")
    )
    located_by = (
        F.when(cascade.is_matched(), F.col("match_type"))
        .when(F.col("cached").isNotNull(), "CACHE")
        .otherwise(cascade.NONE)
    )
    coord_cols = {
        "longitude": F.coalesce("longitude", "cached.lon"),
        "latitude": F.coalesce("latitude", "cached.lat"),
    }
    best_matches = cascade.join_source_rows(
        matches.join(cached.hint("merge"), "summons_number", "left"), tickets
    )
    return best_matches.withColumns({"located_by": located_by, **coord_cols}).drop(
        "cached"
    )


def repair_cache(cache: DataFrame, addresses: DataFrame) -> DataFrame:
    """Deduplicate the cache by address and backfill misses from the silver ``addresses`` where possible.

    ``origin`` is the source of ``coords``, and ``entries`` is the address's original row count.
    """
    hit_coords = F.when(has_coordinates("coords.lat", "coords.lon"), F.col("coords"))
    by_address = with_match_keys(cache).groupBy(*RAW_ADDRESS, *TICKET_KEYS)
    deduplicated = by_address.agg(
        F.min(hit_coords).alias("hit"), F.count("*").alias("entries")
    )
    point_coords = F.struct(
        F.col("latitude").alias("lat"), F.col("longitude").alias("lon")
    )
    address_points = (
        _addresses_with_house_number(addresses)
        .filter(has_coordinates())
        .groupBy(*TICKET_KEYS)
        .agg(F.min(point_coords).alias("door"))
    )
    origin = (
        F.when(F.col("hit").isNotNull(), "cache")
        .when(F.col("door").isNotNull(), "address_points")
        .otherwise("miss")
    )
    joined = Lookup(address_points, TICKET_KEYS).left(deduplicated)
    return joined.select(
        *RAW_ADDRESS,
        F.coalesce("hit", "door").alias("coords"),
        origin.alias("origin"),
        "entries"
    )


def cross_check(
    cache: DataFrame, addresses: DataFrame, threshold_metres: float = 250
) -> DataFrame:
    """Compute the distance from each distinct cached hit to the nearest official point for its address."""
    hits = flatten_coords(cache).filter(has_valid_coordinates("lat", "lon"))
    address_points = _addresses_with_house_number(addresses).filter(
        has_valid_coordinates()
    )
    nearest = nearest_points(
        with_match_keys(hits).distinct(), address_points, same=TICKET_KEYS
    )
    is_suspect = F.col("distance_m") > threshold_metres
    return nearest.select(*hits.columns, "distance_m", is_suspect.alias("suspect"))


def _addresses_with_house_number(addresses: DataFrame) -> DataFrame:
    return rename_to_ticket_keys(addresses.filter(has_text("h_num_addr")))
