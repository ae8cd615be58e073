"""Measure the error, in metres, of the locations that address matching can only estimate."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbpin.functions.common import has_text
from kerbpin.functions.geometry import great_circle_metres, has_valid_coordinates
from kerbpin.functions.houses import house_integer
from kerbpin.lineage import checkpoint_frame
from kerbpin.operators import cascade
from kerbpin.operators.joins import Lookup
from kerbpin.operators.nearest import nearest_points
from kerbpin.operators.places import fit_street_lines, predict_coordinate
from kerbpin.operators.recovery import UnmatchedTickets
from kerbpin.operators.selection import exact_percentiles, first_per_group
from kerbpin.operators.silver import (
    STREET_KEYS,
    TICKET_KEYS,
    count_rows,
    rename_to_ticket_keys,
)

_COORDINATE_COLUMNS = ["longitude", "latitude"]
_HOUSE_KEYS = [*STREET_KEYS, "house"]


def infer_streets_by_code(tickets: DataFrame, addresses: DataFrame) -> DataFrame:
    """Map each known ``street_code1`` in the silver tickets to its most frequent official street.

    ``votes`` counts how many of the code's ``ticket_rows`` name that street. If that is less than a
    quarter of them, the street keys are null.
    """
    coded_tickets = tickets.filter(~F.col("street_code1").isin("", "0"))
    official_streets = Lookup.of_keys(
        rename_to_ticket_keys(addresses).filter(has_text("st_name_norm")), STREET_KEYS
    )
    street_counts = official_streets.flag(
        checkpoint_frame(count_rows(coded_tickets, ["street_code1", *STREET_KEYS])),
        "is_official",
    )
    candidates = street_counts.select(
        "street_code1",
        *STREET_KEYS,
        F.when(F.col("is_official"), F.col("ticket_rows")).otherwise(0).alias("votes"),
        F.col("ticket_rows").alias("rows"),
    )
    top_streets = first_per_group(
        candidates,
        ["street_code1"],
        -F.col("votes"),
        *STREET_KEYS,
        ticket_rows=F.sum("rows"),
    )
    meets_threshold = 4 * F.col("votes") >= F.col("ticket_rows")
    return top_streets.withColumns(
        {key: F.when(meets_threshold, F.col(key)) for key in STREET_KEYS}
    ).drop("rows")


def recovery_errors(unmatched: UnmatchedTickets, recovered: DataFrame) -> DataFrame:
    """Measure the distance from each unmatched ticket's ``recovered`` location to its nearest reference point.

    Reference points are the address points for the ticket's street code; tickets with none are omitted.
    ``basis`` is 'house' if that street has points at the ticket's house number, and otherwise 'street',
    meaning the whole street is used. Without a recovered location, the coordinates and ``distance_m``
    are null. The rows of ``unmatched`` must also include ``street_code1``.
    """
    addresses = unmatched.addresses
    street_lookup = Lookup(
        infer_streets_by_code(unmatched.all_tickets, addresses), ["street_code1"]
    )
    coded_tickets = street_lookup.inner(
        unmatched.rows.select("summons_number", "street_code1", "h_num_norm")
    )

    # An empty house key represents the whole street.
    house_or_street = F.explode(F.array_distinct(F.array("h_num_norm", F.lit(""))))
    points = checkpoint_frame(
        _filter_valid_points(addresses).withColumn("h_num_norm", house_or_street)
    )
    targets = Lookup.of_keys(points, TICKET_KEYS).inner(
        coded_tickets.withColumn("h_num_norm", house_or_street)
    )
    basis = F.when(has_text("h_num_norm"), "house").otherwise("street").alias("basis")
    targets = checkpoint_frame(
        targets.select("summons_number", basis, *TICKET_KEYS).distinct()
    )

    evaluated = targets.groupBy("summons_number").agg(F.min("basis").alias("basis"))
    evaluated = checkpoint_frame(
        evaluated.join(
            recovered.select("summons_number", *_COORDINATE_COLUMNS),
            "summons_number",
            "left",
        )
    )
    geocoded = evaluated.dropna(subset=_COORDINATE_COLUMNS).withColumnsRenamed(
        {"longitude": "lon", "latitude": "lat"}
    )
    nearest = nearest_points(
        Lookup(geocoded, ["summons_number", "basis"]).inner(targets),
        points,
        same=TICKET_KEYS,
    )
    distances = nearest.groupBy("summons_number").agg(
        F.min("distance_m").alias("distance_m")
    )
    return evaluated.join(distances, "summons_number", "left")


def placement_errors(addresses: DataFrame) -> DataFrame:
    """Summarise the leave-one-out location errors of known houses by borough and ``method``."""
    numbered_points = (
        _filter_valid_points(addresses)
        .withColumn("house", house_integer("h_num_norm"))
        .dropna(subset=_HOUSE_KEYS)
    )
    houses = checkpoint_frame(
        first_per_group(
            numbered_points.select(*_HOUSE_KEYS, *_COORDINATE_COLUMNS),
            _HOUSE_KEYS,
            *_COORDINATE_COLUMNS,
        )
    )
    neighbour_errors, regression_errors = (
        estimates.select(
            "boro_norm",
            F.lit(method),
            great_circle_metres("lat", "lon", "latitude", "longitude"),
        )
        for method, estimates in (
            ("near_house", _estimate_from_nearest_house(houses)),
            ("street_line", _estimate_from_street_regression(houses)),
        )
    )
    group_keys = ["boro_norm", "method"]
    errors = checkpoint_frame(
        neighbour_errors.union(regression_errors).toDF(*group_keys, "error")
    )
    means = errors.groupBy(*group_keys).agg(
        F.count("*").alias("placed_count"), F.avg("error").alias("mean_m")
    )
    return (
        means.join(
            houses.groupBy("boro_norm").agg(F.count("*").alias("house_count")),
            "boro_norm",
        )
        .join(
            exact_percentiles(errors, group_keys, "error", p50_m=50, p90_m=90),
            group_keys,
        )
        .select(*group_keys, "house_count", "placed_count", "mean_m", "p50_m", "p90_m")
    )


def _filter_valid_points(addresses: DataFrame) -> DataFrame:
    return rename_to_ticket_keys(addresses).filter(
        has_valid_coordinates() & (F.col("longitude") != 0)
    )


def _estimate_from_nearest_house(houses: DataFrame) -> DataFrame:
    """Add the ``lon`` and ``lat`` of each house's nearest same-side neighbour; ties go to the lower number."""
    offsets = [
        sign * distance
        for distance in range(2, cascade.MAX_HOUSE_DISTANCE + 1, 2)
        for sign in (1, -1)
    ]
    candidates = houses.select("*", F.posexplode(F.lit(offsets)).alias("turn", "step"))
    candidates = candidates.withColumn(
        "house", F.col("house").cast("long") + F.col("step")
    )
    nearest = (
        candidates.groupBy(*_HOUSE_KEYS)
        .agg(*(F.min_by(axis, "turn") for axis in _COORDINATE_COLUMNS))
        .toDF(*_HOUSE_KEYS, "lon", "lat")
    )
    return houses.join(nearest, _HOUSE_KEYS)


def _estimate_from_street_regression(houses: DataFrame) -> DataFrame:
    """Estimate each interior house's ``lon`` and ``lat`` by linear regression on its street's other houses.

    The leave-one-out residual is the residual divided by (1 - leverage), so one fit per street is enough.
    """
    house = F.col("house")
    house_count = F.col("houses")
    fitted = Lookup(
        fit_street_lines(houses).filter(house_count > 3), STREET_KEYS
    ).inner(houses)
    interior_houses = fitted.filter(
        (house > F.col("first_house")) & (house < F.col("last_house"))
    )
    leverage = (
        1 + F.pow(house - F.col("mean_house"), 2) / F.col("house_variance")
    ) / house_count
    lon, lat = (
        F.col(axis) - (F.col(axis) - predict_coordinate(axis)) / (1 - leverage)
        for axis in _COORDINATE_COLUMNS
    )
    return interior_houses.withColumns({"lon": lon, "lat": lat})
