"""Weighted k-means clustering of locations into compact zones.

The algorithm is deterministic and sums use exact decimals, so results do not depend on partitioning.
It starts from a uniform grid and never increases the error, so the zones are at least as compact as
that grid. To reduce passes over the data, the initial centroids are first refined on a histogram
whose size is bounded by ``_BINS_PER_CELL``, regardless of the number of locations.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbpin.lineage import checkpoint_with_metrics

Centre = tuple[float, float]

_BINS_PER_CELL = 32


def cluster_zones(
    locations: DataFrame, grid: tuple[int, int] = (5, 4), tolerance: float = 0.001
) -> DataFrame:
    """Cluster distinct ``lat``/``lon`` points, weighted by ``ticket_rows``, into one zone per ``grid`` cell.

    ``grid`` is the number of initial cells along latitude and longitude. Distances are in degrees, and
    each centroid converges to within ``tolerance`` of its zone's weighted mean. If there are fewer
    locations than cells, each location becomes its own zone.
    """
    zone_count = grid[0] * grid[1]
    extent = {axis: F.array(F.min(axis), F.max(axis)) for axis in ("lat", "lon")}
    locations, metrics = checkpoint_with_metrics(
        locations, places=F.count("*"), **extent
    )
    if metrics["places"] <= zone_count:
        centroids = sorted((row.lat, row.lon) for row in locations.take(zone_count))
    else:
        initial_centroids = _init_centres_from_histogram(
            _build_histogram(locations, grid, metrics), zone_count
        )
        centroids = _run_kmeans(locations, initial_centroids, zone_count, tolerance)

    zones = _assign_zones(locations, centroids).groupBy("zone_no")
    summary = zones.agg(
        F.sum("ticket_rows").alias("ticket_rows"),
        _weighted_sum("error").alias("squared_error"),
    )
    lats, lons = ([centroid[axis] for centroid in centroids] for axis in range(2))
    return summary.select(
        "zone_no",
        F.element_at(F.lit(lats).cast("array<double>"), F.col("zone_no")).alias(
            "centre_lat"
        ),
        F.element_at(F.lit(lons).cast("array<double>"), F.col("zone_no")).alias(
            "centre_lon"
        ),
        "ticket_rows",
        "squared_error",
    )


def _run_kmeans(
    locations: DataFrame, centroids: Sequence[Centre], zone_count: int, tolerance: float
) -> list[Centre]:
    """Run Lloyd's algorithm on all locations. Each iteration is one aggregation collecting one row per zone.

    Every iteration that moves a centroid reduces the squared error, which guarantees termination.
    """
    while True:
        centroids = sorted(set(centroids))
        farthest = F.max(F.struct("error", "lat", "lon")).alias("farthest")
        zones = (
            _assign_zones(locations, centroids)
            .groupBy("zone_no")
            .agg(*_weighted_centroid(), farthest)
            .collect()
        )
        max_shift = max(
            np.hypot(*np.subtract((z.lat, z.lon), centroids[z.zone_no - 1]))
            for z in zones
        )
        if len(zones) == zone_count and max_shift <= tolerance:
            return centroids
        # Reseed missing or empty clusters with points far from their assigned centroids.
        outliers = sorted(
            (zone.farthest for zone in zones if zone.farthest.error > 0), reverse=True
        )
        centroids = [
            (point.lat, point.lon) for point in (zones + outliers)[:zone_count]
        ]


def _assign_zones(locations: DataFrame, centroids: Sequence[Centre]) -> DataFrame:
    """Add each location's nearest ``zone_no`` and squared distance (``error``). Ties go to the lowest zone."""
    squared_distances_sql = ", ".join(
        f"(lat - {lat!r}D) * (lat - {lat!r}D) + (lon - {lon!r}D) * (lon - {lon!r}D)"
        for lat, lon in centroids
    )
    scored = locations.withColumn(
        "errors", F.expr(f"array({squared_distances_sql})").cast("array<double>")
    )
    zone_no = F.array_position("errors", F.array_min("errors")).cast("int")
    return scored.select(
        *locations.columns,
        zone_no.alias("zone_no"),
        F.array_min("errors").alias("error"),
    )


def _weighted_sum(column_name: str) -> Column:
    return F.sum(
        (F.col(column_name) * F.col("ticket_rows")).cast("decimal(38,20)")
    ).cast("double")


def _weighted_centroid() -> list[Column]:
    return [
        (_weighted_sum(axis) / F.sum("ticket_rows")).alias(axis)
        for axis in ("lat", "lon")
    ]


def _build_histogram(
    locations: DataFrame, grid: tuple[int, int], extent: dict[str, list[float]]
) -> np.ndarray:
    """Return one row of (grid cell, mean latitude, mean longitude, weight) per non-empty bin."""
    bins = []
    for axis, cell_count in zip(("lat", "lon"), grid, strict=True):
        (low, high), bin_count = extent[axis], cell_count * _BINS_PER_CELL
        fraction = (F.col(axis) - low) / ((high - low) or 1.0)
        bins.append(
            F.least(F.floor(fraction * bin_count), F.lit(bin_count - 1)).alias(
                f"{axis}_bin"
            )
        )
    cell_id = F.expr(
        f"(lat_bin div {_BINS_PER_CELL}) * {grid[1]} + lon_bin div {_BINS_PER_CELL}"
    )
    bin_stats = locations.groupBy(*bins).agg(
        *_weighted_centroid(), F.sum("ticket_rows").alias("weight")
    )
    return np.array(
        sorted(bin_stats.select(cell_id, "lat", "lon", "weight").collect()), dtype=float
    )


def _init_centres_from_histogram(
    histogram: np.ndarray, zone_count: int
) -> list[Centre]:
    """Compute initial centroids by running Lloyd's algorithm on the bins, seeded with the grid cells."""
    labels, points, weights = (
        histogram[:, 0].astype(int),
        histogram[:, 1:3],
        histogram[:, 3],
    )
    total_error = np.inf
    while True:
        masks = (labels == label for label in np.unique(labels))
        centroids = [
            np.average(points[mask], axis=0, weights=weights[mask]) for mask in masks
        ]
        errors = [((points - centroid) ** 2).sum(axis=1) for centroid in centroids]
        while len(centroids) < min(zone_count, len(points)):
            centroids.append(points[np.argmax(weights * np.min(errors, axis=0))])
            errors.append(((points - centroids[-1]) ** 2).sum(axis=1))
        labels = np.argmin(errors, axis=0)
        previous_error = total_error
        total_error = weights @ np.min(errors, axis=0)
        if total_error >= previous_error:
            return [(float(lat), float(lon)) for lat, lon in centroids]
