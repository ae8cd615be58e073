"""Geospatial expressions: WKT point parsing, distances and grid cells."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbpin.functions.common import ColumnOrName, as_column

EARTH_RADIUS_METRES = 6_371_000.0

# Well-known text (WKT) point patterns: the first requires single spaces, the second allows any whitespace.
_STRICT_POINT = r"POINT \(([-0-9.]+) ([-0-9.]+)\)"
_SPACED_POINT = r"POINT\s*\(\s*([-0-9.]+)\s+([-0-9.]+)\s*\)"


def point_coordinates(
    geometry: ColumnOrName, *, strict: bool = False
) -> tuple[Column, Column]:
    """Parse 'POINT (x y)' into ``longitude`` and ``latitude`` columns; each is null if malformed."""
    pattern = _STRICT_POINT if strict else _SPACED_POINT

    def extract_coordinate(group: int) -> Column:
        return F.regexp_extract(geometry, pattern, group).try_cast("double")

    return extract_coordinate(1).alias("longitude"), extract_coordinate(2).alias(
        "latitude"
    )


def has_coordinates(
    lat: ColumnOrName = "latitude", lon: ColumnOrName = "longitude"
) -> Column:
    """Return whether both coordinates are non-null."""
    return as_column(lat).isNotNull() & as_column(lon).isNotNull()


def has_valid_coordinates(
    lat: ColumnOrName = "latitude", lon: ColumnOrName = "longitude"
) -> Column:
    """Return whether both coordinates are non-null and within range."""
    return as_column(lat).between(-90, 90) & as_column(lon).between(-180, 180)


def great_circle_metres(
    lat_a: ColumnOrName, lon_a: ColumnOrName, lat_b: ColumnOrName, lon_b: ColumnOrName
) -> Column:
    """Compute the great-circle distance in metres between two points using the haversine formula."""

    def haversine(angle_a: ColumnOrName, angle_b: ColumnOrName) -> Column:
        return F.pow(F.sin(F.radians(as_column(angle_b) - as_column(angle_a)) / 2), 2)

    cos_lat_product = F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b))
    hav_theta = haversine(lat_a, lat_b) + cos_lat_product * haversine(lon_a, lon_b)
    return (
        2
        * EARTH_RADIUS_METRES
        * F.atan2(F.sqrt(hav_theta), F.sqrt(F.abs(1 - hav_theta)))
    )


def to_ecef(lat: ColumnOrName, lon: ColumnOrName) -> dict[str, Column]:
    """Convert a point to spherical Earth-centred (ECEF) coordinates ``x``, ``y`` and ``z``, in metres.

    Euclidean distances preserve great-circle ordering, including at the poles and the antimeridian.
    """
    lat, lon = F.radians(lat), F.radians(lon)
    return {
        "x": EARTH_RADIUS_METRES * F.cos(lat) * F.cos(lon),
        "y": EARTH_RADIUS_METRES * F.cos(lat) * F.sin(lon),
        "z": EARTH_RADIUS_METRES * F.sin(lat),
    }


def to_grid_cell(
    lat: ColumnOrName, lon: ColumnOrName, cells_per_degree: int
) -> tuple[Column, Column]:
    """Return the ``cell_x`` and ``cell_y`` indices of the grid cell containing a point."""
    return (
        F.floor(as_column(lon) * cells_per_degree).alias("cell_x"),
        F.floor(as_column(lat) * cells_per_degree).alias("cell_y"),
    )
