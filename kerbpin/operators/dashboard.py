"""Aggregates for the dashboard: daily series, heat map, top addresses and hotspots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbpin.functions.boroughs import borough_key
from kerbpin.functions.common import total
from kerbpin.functions.geometry import has_valid_coordinates, to_grid_cell
from kerbpin.functions.tickets import is_officer_issued, issue_day, issuer_type
from kerbpin.lineage import checkpoint_with_metrics
from kerbpin.operators.cascade import FUZZY, is_map_ready
from kerbpin.operators.components import connected_components
from kerbpin.operators.selection import top_rows

# The cell itself and four of its eight neighbours; the other four are covered by symmetry.
_NEIGHBOUR_OFFSETS = ((0, 0), (0, 1), (1, -1), (1, 0), (1, 1))
# Exceeds the number of cells from pole to pole, so x * stride + y is a unique cell ID ordered by x, then y.
_CELL_STRIDE = 1 << 32


def daily_counts(tickets: DataFrame) -> DataFrame:
    """Count bronze rows and distinct tickets per issue day, borough and issuer type."""
    return tickets.groupBy(
        issue_day("issue_date").alias("issue_day"),
        borough_key("violation_county").alias("borough"),
        issuer_type("violation_code").alias("issuer_type"),
    ).agg(
        F.count("*").alias("ticket_rows"),
        F.count_distinct("summons_number").alias("ticket_count"),
    )


def grid_counts(
    best_matches: DataFrame, levels: Sequence[int] = (16, 128, 1024)
) -> DataFrame:
    """Count geocoded officer-issued tickets per grid cell at each resolution in ``levels`` (cells per degree).

    Tickets are aggregated once at the finest level, then rolled up to the coarser ones. For the
    cells to nest, every level must divide the finest.
    """
    finest_level = max(levels)
    if any(finest_level % level for level in levels):
        raise ValueError(f"Every level must divide the finest one: {list(levels)}")
    finest_counts = (
        best_matches.filter(is_officer_issued() & has_valid_coordinates())
        .groupBy(*to_grid_cell("latitude", "longitude", finest_level))
        .agg(
            F.count("*").alias("tickets"),
            F.count_if(F.col("match_type") == FUZZY).alias("fuzzy"),
            F.sum("longitude").alias("longitude"),
            F.sum("latitude").alias("latitude"),
        )
    )
    level = F.col("cells_per_degree")
    cell_cols = (
        F.floor(F.col(name) * level / finest_level).alias(name)
        for name in ("cell_x", "cell_y")
    )
    return (
        finest_counts.withColumn("cells_per_degree", F.explode(F.lit(list(levels))))
        .groupBy(level, *cell_cols)
        .agg(
            F.sum("tickets").alias("ticket_count"),
            F.sum("fuzzy").alias("fuzzy_count"),
            (F.sum("longitude") / F.sum("tickets")).alias("mean_longitude"),
            (F.sum("latitude") / F.sum("tickets")).alias("mean_latitude"),
        )
    )


def top_addresses(best_matches: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top ``limit`` matched addresses per borough by number of officer-issued tickets."""
    address_counts = (
        best_matches.filter(is_map_ready())
        .groupBy("boro_norm", "st_name_norm", "h_num_addr")
        .agg(
            F.count("*").alias("ticket_count"),
            F.count_if(F.col("match_type") == FUZZY).alias("fuzzy_count"),
        )
    )
    sort_keys = [F.desc("ticket_count"), F.asc("st_name_norm"), F.asc("h_num_addr")]
    return top_rows(address_counts, limit, sort_keys, per=["boro_norm"])


def find_hotspots(locations: DataFrame, cells_per_degree: int = 1024) -> DataFrame:
    """Find regions of adjacent grid cells that each have at least the mean ``ticket_rows`` per cell.

    A region is identified by its cell with the smallest x, then y.
    """
    counts = locations.groupBy(*to_grid_cell("lat", "lon", cells_per_degree)).agg(
        F.sum("ticket_rows").alias("cell_rows")
    )
    with_node_ids = counts.withColumn(
        "node", F.col("cell_x") * _CELL_STRIDE + F.col("cell_y")
    )
    cells, metrics = checkpoint_with_metrics(
        with_node_ids, cells=F.count("*"), rows=total("cell_rows")
    )
    mean_ceiling = -(-metrics["rows"] // max(metrics["cells"], 1))
    dense_cells = cells.filter(F.col("cell_rows") >= mean_ceiling)

    neighbour_ids = F.array(
        *(F.col("node") + (x * _CELL_STRIDE + y) for x, y in _NEIGHBOUR_OFFSETS)
    )
    edges = dense_cells.select("node", F.explode(neighbour_ids).alias("other")).join(
        dense_cells.select(F.col("node").alias("other")), "other", "left_semi"
    )
    regions = (
        dense_cells.join(connected_components(edges), "node")
        .groupBy("component")
        .agg(
            F.min("cell_x").alias("cell_x"),
            F.min_by("cell_y", "node").alias("cell_y"),
            F.count("*").alias("cell_count"),
            F.sum("cell_rows").alias("ticket_rows"),
            F.max("cell_rows").alias("peak_rows"),
        )
    )
    return regions.drop("component")
