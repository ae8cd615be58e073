"""Spatial matching and interpolation for locations that key-based joins cannot resolve."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbpin.functions.common import has_text, evaluate_once
from kerbpin.functions.geometry import has_valid_coordinates, point_coordinates
from kerbpin.functions.houses import house_integer
from kerbpin.functions.streets import extract_cross_street, street_key
from kerbpin.lineage import checkpoint_frame
from kerbpin.operators.joins import Lookup
from kerbpin.operators.nearest import nearest_points
from kerbpin.operators.selection import first_per_group
from kerbpin.operators.silver import STREET_KEYS, count_rows, rename_to_ticket_keys

_INTERSECTION_KEYS = ["boro_norm", "street_a", "street_b"]


def nearest_addresses(
    locations: DataFrame, points: DataFrame, max_metres: float = 100
) -> DataFrame:
    """Reverse geocode each distinct valid ``lat`` and ``lon`` to the nearest bronze address point, or nulls."""
    probes = checkpoint_frame(
        locations.select("lat", "lon")
        .filter(has_valid_coordinates("lat", "lon"))
        .distinct()
    )
    id_cols = ["addresspointid", "boroughcode"]
    parsed = points.select(
        *id_cols, evaluate_once(F.struct(*point_coordinates("the_geom"))).alias("place")
    )
    valid_points = (
        parsed.select(*id_cols, "place.*")
        .filter(has_valid_coordinates())
        .dropna(subset="addresspointid")
    )
    nearest = nearest_points(
        probes, valid_points, max_metres=max_metres, tie_break=id_cols
    )
    return probes.join(nearest, ["lat", "lon"], "left").select(
        "lat", "lon", *id_cols, "distance_m"
    )


def filter_intersection_tickets(tickets: DataFrame) -> DataFrame:
    """Return the tickets whose street name includes a cross street."""
    return tickets.filter(extract_cross_street("street_name").isNotNull())


def cross_street_key() -> Column:
    """Return the join key for an intersection ticket's cross street."""
    return street_key(extract_cross_street("street_name"))


def estimate_intersection_locations(
    tickets: DataFrame, addresses: DataFrame, max_metres: float = 200
) -> DataFrame:
    """Locate each intersection on silver tickets at the midpoint of its two streets' closest address points."""
    street_pairs = count_rows(
        filter_intersection_tickets(tickets), [*STREET_KEYS, "street_name"]
    ).select(
        "boro_norm",
        F.col("st_name_norm").alias("street_a"),
        evaluate_once(cross_street_key()).alias("street_b"),
        "ticket_rows",
    )
    is_valid_pair = (
        has_text("street_a")
        & has_text("street_b")
        & (F.col("street_a") != F.col("street_b"))
    )
    intersections = checkpoint_frame(
        street_pairs.groupBy(*_INTERSECTION_KEYS).agg(
            F.sum("ticket_rows").alias("ticket_rows")
        )
    )

    valid_addresses = rename_to_ticket_keys(addresses).filter(
        has_valid_coordinates() & (F.col("longitude") != 0)
    )
    points = checkpoint_frame(
        valid_addresses.select(*STREET_KEYS, "latitude", "longitude").distinct()
    )
    probe_street_points = Lookup(
        points.toDF("boro_norm", "walked", "lat", "lon"),
        ["boro_norm", "walked"],
        has_hot_keys=True,
    )
    probes = probe_street_points.inner(
        _choose_probe_street(intersections.filter(is_valid_pair), points)
    )
    midpoints = nearest_points(
        probes, points, same=STREET_KEYS, max_metres=max_metres
    ).select(
        *_INTERSECTION_KEYS,
        "ticket_rows",
        F.col("distance_m").alias("gap_m"),
        ((F.col("lon") + F.col("longitude")) / 2).alias("longitude"),
        ((F.col("lat") + F.col("latitude")) / 2).alias("latitude"),
    )
    return first_per_group(
        midpoints, _INTERSECTION_KEYS, "gap_m", "longitude", "latitude"
    )


def _choose_probe_street(intersections: DataFrame, points: DataFrame) -> DataFrame:
    """For each intersection, select the street with fewer points as ``walked`` and the other as ``st_name_norm``.

    Only the points of the ``walked`` street become probes, so a long avenue with thousands of cross streets
    is not duplicated for each of them.
    """
    point_counts = Lookup(points.groupBy(*STREET_KEYS).count(), STREET_KEYS)
    with_counts = intersections
    for street_col in ("street_a", "street_b"):
        with_counts = point_counts.inner(
            with_counts.withColumn("st_name_norm", F.col(street_col))
        )
        with_counts = with_counts.withColumnRenamed("count", f"{street_col}_points")
    a_is_smaller = F.col("street_a_points") <= F.col("street_b_points")
    return with_counts.select(
        *intersections.columns,
        F.when(a_is_smaller, F.col("street_a"))
        .otherwise(F.col("street_b"))
        .alias("walked"),
        F.when(a_is_smaller, F.col("street_b"))
        .otherwise(F.col("street_a"))
        .alias("st_name_norm"),
    )


def numbered_points(addresses: DataFrame) -> DataFrame:
    """Return the silver addresses usable as interpolation training points, with an integer ``house`` column."""
    numbered = rename_to_ticket_keys(addresses).withColumn(
        "house", house_integer("h_num_norm")
    )
    located = numbered.filter((F.col("longitude") != 0) & (F.col("latitude") != 0))
    return located.dropna(subset=[*STREET_KEYS, "house"])


def fit_street_lines(points: DataFrame) -> DataFrame:
    """Fit a linear regression of each coordinate on ``house`` per street with at least three distinct houses."""
    fitted = points.groupBy(*STREET_KEYS).agg(
        F.count("*").alias("training_points"),
        F.count_distinct("house").alias("houses"),
        F.min("house").alias("first_house"),
        F.max("house").alias("last_house"),
        F.avg("house").alias("mean_house"),
        F.var_pop("house").alias("house_variance"),
        *(F.avg(axis).alias(f"mean_{axis}") for axis in ("longitude", "latitude")),
        *(
            F.regr_slope(axis, "house").alias(f"{axis}_slope")
            for axis in ("longitude", "latitude")
        ),
    )
    return fitted.filter(F.col("houses") >= 3)


def predict_coordinate(axis: str) -> Column:
    """Predict longitude or latitude from ``house`` using the regression from ``fit_street_lines``."""
    return F.col(f"mean_{axis}") + F.col(f"{axis}_slope") * (
        F.col("house") - F.col("mean_house")
    )


def interpolate_houses(tickets: DataFrame, addresses: DataFrame) -> DataFrame:
    """Interpolate coordinates for ticket addresses that lie between known houses but have no address point."""
    points = checkpoint_frame(numbered_points(addresses))
    keys = [*STREET_KEYS, "h_num_norm"]
    ticket_addresses = checkpoint_frame(
        tickets.select(*keys)
        .distinct()
        .withColumn("house", house_integer("h_num_norm"))
    )
    with_coefficients = Lookup(fit_street_lines(points), STREET_KEYS).inner(
        ticket_addresses
    )
    house = F.col("house")
    in_range = with_coefficients.filter(
        (house > F.col("first_house")) & (house < F.col("last_house"))
    )
    predicted_coords = (
        predict_coordinate(axis).alias(axis) for axis in ("longitude", "latitude")
    )
    interpolated = in_range.select(*keys, *predicted_coords, "training_points")
    return interpolated.join(points.select(*keys).distinct(), keys, "left_anti")
