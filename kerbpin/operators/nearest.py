"""An exact nearest-neighbour join on the sphere that stays efficient for densely clustered points.

Points are indexed in cubic grid cells twice as wide as the search radius, and each probe (query point)
searches the eight cells that its radius can overlap. A dense cell is never joined to probes directly.
Its bounding box is subdivided recursively, and boxes that cannot contain a probe's nearest point are
pruned. Uniformly distributed data therefore needs a single join, and a dense cluster a few more.

When most cells hold many points, the search starts with a smaller radius, and only unmatched probes
are retried with a larger one. This keeps the cost per probe from growing with point density.
"""

import math
from collections.abc import Sequence
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbpin.functions.common import evaluate_once
from kerbpin.functions.geometry import to_ecef, great_circle_metres
from kerbpin.lineage import (
    checkpoint_frame,
    checkpoint_with_count,
    checkpoint_with_metrics,
)
from kerbpin.operators.joins import Lookup
from kerbpin.operators.selection import first_per_group
from kerbpin.operators.shuffles import for_costly_work, join_null_safe

_AXES = ("x", "y", "z")
_SPLITS_PER_AXIS = 4
# Target number of points in a typical cell at the smallest search radius.
_INITIAL_SEARCH_POINTS = 16
# Padding added to every bound to absorb floating-point error.
_TOLERANCE_METRES = 1e-6


def nearest_points(
    probes: DataFrame,
    points: DataFrame,
    *,
    same: Sequence[str] = (),
    max_metres: float | None = None,
    tie_break: Sequence[str] = ("longitude", "latitude"),
    points_per_cell: int = 128,
) -> DataFrame:
    """Join each probe to its nearest point and add the great-circle ``distance_m``.

    ``probes`` are distinct rows with ``lat`` and ``lon``; ``points`` have ``latitude`` and
    ``longitude``. A point qualifies if it matches the probe on the ``same`` columns and lies
    within ``max_metres``. Unmatched probes are dropped. ``tie_break`` orders equidistant points.
    """
    points = first_per_group(
        points.dropna(subset=list(same)), [*same, "latitude", "longitude"], *tie_break
    )
    points = checkpoint_frame(points)

    def find_nearest_within(
        radius: float | None, pending_probes: DataFrame
    ) -> DataFrame:
        candidates = _find_candidates(
            pending_probes, points, same, radius, points_per_cell
        )
        nearest = first_per_group(
            candidates, pending_probes.columns, "distance_m", *tie_break
        )
        return (
            nearest if radius is None else nearest.filter(F.col("distance_m") <= radius)
        )

    results = []
    for radius in _initial_search_radii(points, same, max_metres):
        results.append(checkpoint_frame(find_nearest_within(radius, probes)))
        matched = results[-1].select(*probes.columns)
        probes, unmatched_count = checkpoint_with_count(
            join_null_safe(probes, matched.hint("merge"), probes.columns, "left_anti")
        )
        if not unmatched_count:
            break
    else:
        results.append(find_nearest_within(max_metres, probes))
    return reduce(DataFrame.unionByName, results)


def _initial_search_radii(
    points: DataFrame, same: Sequence[str], max_metres: float | None
) -> list[float]:
    """Return the radii to try before ``max_metres``, based on the point count in a typical point's cell."""
    if max_metres is None:
        return []
    cell_counts = (
        _assign_grid_cells(points.withColumn("_on_grid", F.lit(True)), max_metres)
        .groupBy(*same, "_cell")
        .count()
    )
    (typical_count,) = cell_counts.agg(
        F.exp(F.sum(F.col("count") * F.log("count")) / F.sum("count"))
    ).first()
    radii = []
    radius = max_metres * math.sqrt(_INITIAL_SEARCH_POINTS / (typical_count or 1))
    while 0 < radius < max_metres / 2:
        radii.append(radius)
        radius *= _SPLITS_PER_AXIS
    return radii


def _find_candidates(
    probes: DataFrame,
    points: DataFrame,
    same: Sequence[str],
    radius: float | None,
    points_per_cell: int,
) -> DataFrame:
    """Return a few candidate points per probe with ``distance_m``, including its nearest within ``radius``."""
    probe_cols = probes.columns
    cell_keys = [*same, "_cell"]
    point_cols = [name for name in points.columns if name not in same]
    probes = for_costly_work(probes, probe_cols)
    if same and radius is not None:
        large_groups = Lookup(
            points.groupBy(*same)
            .count()
            .filter(F.col("count") > points_per_cell)
            .drop("count"),
            same,
        )
        probes, points = (large_groups.flag(df, "_on_grid") for df in (probes, points))
    else:
        probes, points = (
            df.withColumn("_on_grid", F.lit(radius is not None))
            for df in (probes, points)
        )

    probe_cells = _explode_search_cells(probes, radius)
    point_cells = _assign_grid_cells(points, radius)
    boxes, dense_cells = _bounding_boxes(point_cells, same, points_per_cell)
    pairs = []
    while dense_cells is not None:
        probe_cells = checkpoint_frame(probe_cells)
        pairs.append(
            _closest_in_cell(
                probe_cells, dense_cells.missing(point_cells), cell_keys, point_cols
            )
        )
        point_cells = checkpoint_frame(
            _split_dense_cells(dense_cells.inner(point_cells))
        )
        boxes, dense_cells = _bounding_boxes(point_cells, same, points_per_cell)
        probe_cells = _prune_subcells(probe_cells, boxes, same, probe_cols)
    pairs.append(_closest_in_cell(probe_cells, point_cells, cell_keys, point_cols))

    distance = great_circle_metres("lat", "lon", "latitude", "longitude").alias(
        "distance_m"
    )
    return reduce(DataFrame.unionByName, pairs).select(
        *probe_cols, *point_cols, distance
    )


def _ecef_position(lat: str, lon: str) -> Column:
    return F.struct(*(value.alias(axis) for axis, value in to_ecef(lat, lon).items()))


def _grid_index(coordinate: Column, max_metres: float) -> Column:
    return F.floor(coordinate / (2 * max_metres + 4 * _TOLERANCE_METRES))


def _assign_grid_cells(points: DataFrame, max_metres: float | None) -> DataFrame:
    """Assign each point to a grid cell; a group that is not ``_on_grid`` uses a single root cell."""
    cell = root_cell = F.lit(0).cast("bigint")
    if max_metres is not None:
        grid_cell = F.xxhash64(
            *(_grid_index(F.col(f"_point.{axis}"), max_metres) for axis in _AXES)
        )
        cell = F.when(F.col("_on_grid"), grid_cell).otherwise(root_cell)
    ecef_points = points.withColumn("_point", _ecef_position("latitude", "longitude"))
    return ecef_points.select(
        "*", root_cell.alias("_parent"), cell.alias("_cell")
    ).drop("_on_grid")


def _explode_search_cells(probes: DataFrame, max_metres: float | None) -> DataFrame:
    """Explode each probe into one row per cell to search, with the Euclidean search radius in ``_reach``."""
    root_cell = F.lit(0).cast("bigint")
    if max_metres is None:
        return probes.withColumns({"_reach": F.lit(math.inf), "_cell": root_cell}).drop(
            "_on_grid"
        )
    radius = max_metres + _TOLERANCE_METRES
    index_bounds = [
        [
            _grid_index(F.col(f"_probe.{axis}") + offset, max_metres)
            for offset in (-radius, radius)
        ]
        for axis in _AXES
    ]
    corner_cells = F.array_distinct(
        F.array(*(F.xxhash64(*corner) for corner in product(*index_bounds)))
    )
    cells = F.when(F.col("_on_grid"), corner_cells).otherwise(F.array(root_cell))
    probe_cells = _with_probe_position(probes).select(
        "*", F.lit(radius).alias("_reach"), F.explode(cells).alias("_cell")
    )
    return probe_cells.drop("_probe", "_on_grid")


def _with_probe_position(probes: DataFrame) -> DataFrame:
    """Add the ECEF position as ``_probe``. Recomputing it after each join is cheaper than shuffling it."""
    return probes.withColumn("_probe", evaluate_once(_ecef_position("lat", "lon")))


def _closest_in_cell(
    probe_cells: DataFrame,
    points: DataFrame,
    cell_keys: Sequence[str],
    point_cols: Sequence[str],
) -> DataFrame:
    """Return the closest in-range points per probe and cell; other pairs are never sorted or shuffled."""

    def distance_to_probe(member: Column) -> Column:
        return _euclidean_norm(
            [F.col("_probe")[axis] - member["_point"][axis] for axis in _AXES]
        )

    cells = points.groupBy(*cell_keys).agg(
        F.collect_list(F.struct(*point_cols, "_point")).alias("_members")
    )
    joined = _with_probe_position(Lookup(cells, cell_keys).inner(probe_cells))
    joined = joined.withColumn("_distances", F.transform("_members", distance_to_probe))
    joined = joined.withColumn("_reach", _tighten_radius(F.array_min("_distances")))
    exploded = joined.select(
        *probe_cells.columns,
        "_members",
        F.posexplode("_distances").alias("_index", "_straight"),
    )
    closest = exploded.filter(F.col("_straight") <= F.col("_reach")).withColumn(
        "_member", F.get("_members", "_index")
    )
    return closest.select(*probe_cells.columns, "_member.*")


def _bounding_boxes(
    points: DataFrame, same: Sequence[str], points_per_cell: int
) -> tuple[DataFrame, Lookup | None]:
    """Return each cell's bounding box and a lookup of the dense cells to split, or None if there are none."""
    boxes = points.groupBy(*same, "_parent", "_cell").agg(
        F.count("*").alias("_count"),
        F.struct(*(F.min(f"_point.{axis}").alias(axis) for axis in _AXES)).alias(
            "_low"
        ),
        F.struct(*(F.max(f"_point.{axis}").alias(axis) for axis in _AXES)).alias(
            "_high"
        ),
    )
    is_dense = (F.col("_count") > points_per_cell) & (
        _longest_side() > _TOLERANCE_METRES
    )
    boxes, metrics = checkpoint_with_metrics(boxes, crowded=F.count_if(is_dense))
    if not metrics["crowded"]:
        return boxes, None
    dense_cells = boxes.filter(is_dense).select(*same, "_cell", "_low", "_high")
    return boxes, Lookup(dense_cells, [*same, "_cell"])


def _split_dense_cells(points: DataFrame) -> DataFrame:
    """Reassign each point in a dense cell to a subcell of that cell's bounding box."""
    width = _longest_side() / _SPLITS_PER_AXIS
    subcell_indices = (
        F.floor((F.col(f"_point.{axis}") - F.col(f"_low.{axis}")) / width)
        for axis in _AXES
    )
    reassigned = points.withColumns(
        {"_parent": F.col("_cell"), "_cell": F.xxhash64("_cell", *subcell_indices)}
    )
    return reassigned.drop("_low", "_high")


def _prune_subcells(
    probe_cells: DataFrame,
    boxes: DataFrame,
    same: Sequence[str],
    probe_cols: Sequence[str],
) -> DataFrame:
    """Expand each probe's cells into subcells, pruning any whose minimum distance exceeds another's maximum.

    Subcells of the same parent are compared within a single row, so only the few that remain are shuffled.
    """
    box = F.struct("_cell", "_low", "_high")
    subcells = boxes.groupBy(*same, "_parent").agg(F.collect_list(box).alias("_parts"))
    joined = _with_probe_position(
        Lookup(subcells.withColumnRenamed("_parent", "_cell"), [*same, "_cell"]).inner(
            probe_cells
        )
    )
    joined = joined.withColumn(
        "_reach",
        evaluate_once(
            _tighten_radius(F.array_min(F.transform("_parts", _max_distance_to_box)))
        ),
    )
    subcells_in_range = F.filter(
        "_parts", lambda subcell: _min_distance_to_box(subcell) <= F.col("_reach")
    )
    exploded = joined.select(
        *probe_cols, "_probe", "_reach", F.explode(subcells_in_range).alias("_part")
    )
    exploded = exploded.select(
        *probe_cols,
        "_reach",
        "_part._cell",
        _min_distance_to_box(F.col("_part")).alias("_gap"),
    )
    tightened = exploded.withColumn(
        "_reach", F.min("_reach").over(Window.partitionBy(*probe_cols))
    )
    return tightened.filter(F.col("_gap") <= F.col("_reach")).drop("_gap")


def _tighten_radius(upper_bound: Column) -> Column:
    return F.least("_reach", upper_bound + _TOLERANCE_METRES)


def _min_distance_to_box(box: Column) -> Column:
    return _euclidean_norm(
        [F.greatest(below, above, F.lit(0.0)) for below, above in _axis_offsets(box)]
    )


def _max_distance_to_box(box: Column) -> Column:
    return _euclidean_norm(
        [F.least(below, above) for below, above in _axis_offsets(box)]
    )


def _axis_offsets(box: Column) -> list[tuple[Column, Column]]:
    """Return the probe's signed offsets below and above the bounds of ``box`` on each axis."""
    probe = F.col("_probe")
    return [
        (box["_low"][axis] - probe[axis], probe[axis] - box["_high"][axis])
        for axis in _AXES
    ]


def _longest_side() -> Column:
    return F.greatest(
        *(F.col(f"_high.{axis}") - F.col(f"_low.{axis}") for axis in _AXES)
    )


def _euclidean_norm(components: Sequence[Column]) -> Column:
    return F.sqrt(sum(F.pow(component, 2) for component in components))
