"""Pairwise comparison of the rows in each cell, with tiling to handle skewed cells.

Neighbour searches assign each row to its home cell, and replicate it as a *visitor* (a probe row) to
the cells that could contain a neighbour. Visitors are then compared with the home rows. Both sides
of a skewed cell are split into parts, and each pair of parts is a *tile*. Every visitor is still
compared with every home row of its cell exactly once, and no task has to hold a whole skewed cell.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbpin.lineage import checkpoint_frame
from kerbpin.operators.components import connected_components
from kerbpin.operators.joins import Lookup
from kerbpin.operators.shuffles import HotKeys, salted_join

_SAMPLED_ROWS_PER_PART = 32


def compare_in_tiles(
    df: DataFrame,
    assign_cells: Callable[[DataFrame], DataFrame],
    compare: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch],
    result_schema: str,
    *,
    identity: str,
    cell: Sequence[str],
    tile_rows: int,
) -> DataFrame:
    """Apply ``compare`` to tiles of at most roughly ``tile_rows`` rows per side and return the results.

    ``df`` must be unique on ``identity``. ``assign_cells`` maps it to entries with that column, the
    non-null ``cell`` columns and a boolean ``visitor``. ``compare`` receives a batch of whole tiles,
    each with its home rows first, and the boundary offsets of those tiles.

    Skewed cells are detected from a sample, which affects only the tiling, not which pairs are compared.
    """
    sample_modulus = max(1, tile_rows // _SAMPLED_ROWS_PER_PART)
    sample = assign_cells(
        df.filter(F.pmod(F.xxhash64(F.lit("sample"), identity), sample_modulus) == 0)
    )
    is_visitor = F.col("visitor")
    part_counts = sample.groupBy(*cell).agg(
        *(
            F.greatest(
                F.ceil(F.count_if(side) * sample_modulus / tile_rows), F.lit(1)
            ).alias(name)
            for name, side in (
                ("home_parts", ~is_visitor),
                ("visitor_parts", is_visitor),
            )
        )
    )
    entries = Lookup(part_counts.filter("home_parts * visitor_parts > 1"), cell).left(
        assign_cells(df)
    )
    tile_keys = [*cell, "tile"]
    # A total sort order ensures that a retried task emits the same edges.
    ordered = (
        _assign_to_tiles(entries, identity)
        .repartition(*tile_keys)
        .sortWithinPartitions(*tile_keys, "visitor", identity)
    )

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, bounds in _rebatch_by_group(batches, tile_keys):
            yield compare(batch, bounds)

    return ordered.mapInArrow(compare_partition, result_schema)


def with_component_minimum(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``least`` to each distinct ``node``: the minimum ``own`` value in its connected component."""
    members = checkpoint_frame(
        connected_components(edges).join(nodes.select("node", "own"), "node")
    )
    min_by_component = members.groupBy("component").agg(F.min("own").alias("least"))
    min_by_node = salted_join(
        members, min_by_component, "inner", HotKeys(members, ["component"])
    ).select("node", "least")
    return nodes.join(min_by_node, "node", "left").withColumn(
        "least", F.coalesce("least", "own")
    )


def _assign_to_tiles(entries: DataFrame, identity: str) -> DataFrame:
    """Hash each entry into one part of its own side, and replicate it for each part of the other side."""
    is_visitor = F.col("visitor")
    home_parts = F.col("home_parts")
    visitor_parts = F.col("visitor_parts")
    part_index = F.pmod(
        F.xxhash64(identity), F.when(is_visitor, visitor_parts).otherwise(home_parts)
    )
    visitor_tiles = F.sequence(
        part_index, home_parts * visitor_parts - 1, visitor_parts
    )
    home_tiles = F.sequence(
        part_index * visitor_parts, (part_index + 1) * visitor_parts - 1
    )
    tiled = entries.withColumn(
        "tile", F.explode_outer(F.when(is_visitor, visitor_tiles).otherwise(home_tiles))
    )
    return tiled.fillna({"tile": 0}).drop("home_parts", "visitor_parts")


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch rows sorted by ``keys`` so that no group is split, and yield each batch with its group bounds."""
    last_group = None
    for batch in batches:
        if last_group is not None:
            batch = pa.concat_batches([last_group, batch])
        key_changed = reduce(
            pc.or_, (pc.not_equal(batch[key][1:], batch[key][:-1]) for key in keys)
        )
        starts = np.concatenate(
            [[0], np.flatnonzero(key_changed.to_numpy(zero_copy_only=False)) + 1]
        )
        last_group = batch.slice(starts[-1])
        if len(starts) > 1:
            yield batch.slice(0, starts[-1]), starts
    if last_group is not None:
        yield last_group, np.array([0, last_group.num_rows])
