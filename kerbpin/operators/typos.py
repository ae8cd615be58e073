"""Fuzzy match misspelled streets to official ones within edit distance 2, without a cross join.

Candidates come from equi-joins on blocking keys that names this close are guaranteed to share, so no
suggestion is missed. Two edits leave at least one of a name's three segments intact, so names are
first joined on segments. A segment shared by many official names, such as a common prefix, is not
selective. Names in these oversized blocks are instead joined on variants with up to two deletions.

In both cases the number of candidates per name is bounded, however many similar names exist.
"""

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbpin.operators.joins import Lookup
from kerbpin.operators.selection import first_per_group, top_rows
from kerbpin.operators.shuffles import for_costly_work
from kerbpin.operators.silver import STREET_KEYS

_MAX_EDITS = 2
_SEGMENTS = _MAX_EDITS + 1
# A segment shared by at least this many official names is too common for pairwise comparison.
_MAX_BLOCK_SIZE = 32


def suggest_streets(unknown: DataFrame, official: DataFrame) -> DataFrame:
    """Return the closest official street within two edits of each unknown street, if any.

    Both must have the same borough and digits, since 'E 71 ST' is not a typo of 'E 72 ST'.
    Ties go to the name that sorts first.
    """
    distance = F.levenshtein("st_name_norm", "suggestion", _MAX_EDITS).alias(
        "edit_distance"
    )
    scored = candidate_pairs(unknown, official).select(
        *STREET_KEYS, "suggestion", distance, "ticket_rows"
    )
    return first_per_group(
        scored.filter(F.col("edit_distance") >= 0),
        STREET_KEYS,
        "edit_distance",
        "suggestion",
    )


def candidate_pairs(unknown: DataFrame, official: DataFrame) -> DataFrame:
    """Pair each unknown street with candidate official names (``suggestion``), including its best match."""
    street_name = F.col("st_name_norm")
    columns = [*STREET_KEYS, "ticket_rows"]
    capped_blocks = top_rows(
        _segment_keys(official, leeway=0), _MAX_BLOCK_SIZE, [street_name], per=["third"]
    ).groupBy("third")
    index = Lookup(
        capped_blocks.agg(F.collect_list(street_name).alias("names")), ["third"]
    )
    is_oversized = F.size("names") == _MAX_BLOCK_SIZE

    segment_matches = index.inner(_segment_keys(unknown, leeway=_MAX_EDITS))
    segment_pairs = segment_matches.filter(~is_oversized).select(
        *columns, F.explode("names").alias("suggestion")
    )
    oversized_block_streets = (
        index.inner(_segment_keys(official, leeway=0))
        .filter(is_oversized)
        .select(*STREET_KEYS)
    )
    deletion_pairs = _join_on_deletion_variants(
        segment_matches.filter(is_oversized).select(*columns), oversized_block_streets
    )
    return segment_pairs.union(deletion_pairs.select(*segment_pairs.columns))


def _segment_keys(streets: DataFrame, leeway: int) -> DataFrame:
    """Generate a join key (``third``) for each segment a street could share with a name within ``leeway`` edits.

    At least one intact segment has no more edits than segments before it, and likewise after it
    (Li et al., 2011). This limits the positions that need to be checked.
    """
    offsets = range(-leeway, leeway + 1)
    alignments = [
        [length_diff, segment_index, shift]
        for length_diff, segment_index, shift in product(
            offsets, range(_SEGMENTS), offsets
        )
        if abs(shift) <= segment_index
        and abs(length_diff - shift) <= _MAX_EDITS - segment_index
    ]
    length_diff, segment_index, shift = (F.col("third")[field] for field in range(3))
    length = F.length("st_name_norm") - length_diff
    start, end = (
        F.floor(length * boundary / _SEGMENTS)
        for boundary in (segment_index, segment_index + 1)
    )
    key = F.xxhash64(
        "kin",
        length,
        segment_index,
        F.substr("st_name_norm", start + shift + 1, end - start),
    )
    return (
        _with_blocking_key(streets)
        .withColumn("third", F.explode(F.lit(alignments)))
        .withColumn("third", key)
    )


def _with_blocking_key(streets: DataFrame) -> DataFrame:
    """Add the blocking key ``kin``: the borough and digits that a street and its suggestion must share."""
    return streets.withColumn(
        "kin", F.concat("boro_norm", F.regexp_replace("st_name_norm", "[^0-9]+", ""))
    )


def _join_on_deletion_variants(unknown: DataFrame, official: DataFrame) -> DataFrame:
    # Names with the same variant and deletion positions need the same edits via that variant, so only
    # the smallest can win the tie. This bounds the candidates per variant, however similar the names are.
    index = (
        _deletion_variants(official)
        .groupBy("remainder", "deleted")
        .agg(F.min("st_name_norm").alias("suggestion"))
    )
    # Force a sort-merge join: Spark's size estimates ignore the explode fan-out and could pick a broadcast.
    return _deletion_variants(unknown).join(index.hint("merge"), "remainder")


def _deletion_variants(streets: DataFrame) -> DataFrame:
    """Generate hashed variants of each distinct name with up to two deletions, and the deletion positions."""
    variant = F.col("remainder")
    last_position = F.element_at("deleted", -1)
    streets = _with_blocking_key(for_costly_work(streets, STREET_KEYS).distinct())
    streets = streets.withColumns(
        {"remainder": F.col("st_name_norm"), "deleted": F.array(F.lit(1))}
    )
    for _ in range(_MAX_EDITS):
        # Deleting at the position just past the end is a no-op.
        streets = streets.withColumn(
            "place", F.explode(F.sequence(last_position, F.length(variant) + 1))
        )
        next_variant = F.overlay(variant, F.lit(""), "place", 1)
        streets = streets.withColumns(
            {"remainder": next_variant, "deleted": F.array(last_position, "place")}
        )
    return streets.withColumn("remainder", F.xxhash64("kin", variant))
