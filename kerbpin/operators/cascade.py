"""Match silver tickets to their exact address, falling back to a nearby house on the same side of the street.

Comparing every ticket on a street with every house on it is quadratic in the street's length.
Instead, each address is exploded to the five house keys it can match, and the best address per key
is selected on that smaller side of the join. Tickets then need a single equi-join.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbpin.functions.common import ColumnOrName
from kerbpin.functions.geometry import has_coordinates
from kerbpin.functions.houses import MAX_HOUSE_NUMBER, house_integer
from kerbpin.functions.tickets import is_officer_issued
from kerbpin.lineage import checkpoint_frame, staged
from kerbpin.operators.joins import Lookup
from kerbpin.operators.packing import PackedRows
from kerbpin.operators.selection import first_per_group
from kerbpin.operators.shuffles import HotKeys, for_costly_work
from kerbpin.operators.silver import (
    MATCH_INPUT_COLUMNS,
    STREET_KEYS,
    TICKET_KEYS,
    rename_to_ticket_keys,
)

EXACT = "EXACT"
FUZZY = "FUZZY"
NONE = "NONE"

# Maximum difference in house numbers for a fuzzy match.
MAX_HOUSE_DISTANCE = 4

# Columns added to a ticket from its matched address.
MATCH_COLUMNS = ["h_num_addr", "house_dist", "longitude", "latitude"]

# Each side of a street is bucketed into ranges of this many numbers, so no task processes all of a long street.
_HOUSE_BUCKET_SIZE = 256


def join_exact_addresses(tickets: DataFrame, addresses: DataFrame) -> DataFrame:
    """Left join silver tickets to all addresses with the same keys; EXACT if there is a longitude, else NONE."""
    joined = Lookup(
        rename_to_ticket_keys(addresses), TICKET_KEYS, has_hot_keys=True
    ).left(tickets)
    return joined.withColumn(
        "match_type", F.when(F.col("longitude").isNull(), NONE).otherwise(EXACT)
    )


def find_nearby_houses(
    tickets: DataFrame, addresses: DataFrame, reach: int = MAX_HOUSE_DISTANCE
) -> DataFrame:
    """Return all addresses within ``reach`` of each distinct ticket key with a numeric house number."""
    ticket_keys = checkpoint_frame(tickets.select(*TICKET_KEYS).distinct())
    exploded = _explode_neighbour_keys(rename_to_ticket_keys(addresses), reach)
    candidates = Lookup(_with_matched_house(exploded), TICKET_KEYS, has_hot_keys=True)
    return candidates.inner(ticket_keys.filter(house_integer("h_num_norm").isNotNull()))


def best_addresses(addresses: DataFrame, reach: int = MAX_HOUSE_DISTANCE) -> DataFrame:
    """Return the ``MATCH_COLUMNS`` of the best silver address with coordinates for each matchable ticket key.

    The result is partitioned by street and ``stretch`` (the house number bucket), so grouping it by key
    and ``stretch`` needs no shuffle.
    """
    return _find_nearest_house(
        _deduplicate_houses(addresses.filter(has_coordinates())), reach
    )


def _deduplicate_houses(addresses: DataFrame, **aggregates: Column) -> DataFrame:
    return first_per_group(
        rename_to_ticket_keys(addresses),
        TICKET_KEYS,
        "longitude",
        "latitude",
        **aggregates
    )


def _find_nearest_house(houses: DataFrame, reach: int) -> DataFrame:
    """Return the nearest house within ``reach`` for each ticket key, breaking ties by the lower number.

    A house is the nearest up to the midpoint between it and the next one on its side of the street. Houses
    are therefore shuffled and windowed before the explode, which avoids shuffling the far more numerous keys.
    """
    house_number = F.col("_house")
    step = F.col("_step")
    buckets = F.sequence(
        _house_bucket(house_number, -reach),
        _house_bucket(house_number, reach),
        F.lit(2),
    )
    street_window = Window.partitionBy(*STREET_KEYS, "stretch").orderBy(house_number)
    with_gaps = (
        houses.withColumn("_house", house_integer("h_num_norm"))
        .withColumn("stretch", F.explode(buckets))
        .transform(for_costly_work, [*STREET_KEYS, "stretch"])
        .withColumn("_to_lower", F.lag(house_number).over(street_window) - house_number)
        .withColumn(
            "_to_higher", F.lead(house_number).over(street_window) - house_number
        )
    )
    outranks_lower = F.isnull("_to_lower") | (2 * step > F.col("_to_lower"))
    outranks_higher = F.isnull("_to_higher") | (2 * step <= F.col("_to_higher"))
    # Houses near a boundary are replicated to the adjacent bucket. Only a key's own bucket has all its candidates.
    in_own_bucket = F.col("stretch") == _house_bucket(house_number, step)
    nearest = _explode_neighbour_keys(with_gaps, reach).filter(
        outranks_lower & outranks_higher & in_own_bucket
    )
    return _with_matched_house(nearest.drop("_house", "_to_lower", "_to_higher"))


def _house_bucket(house_number: Column, offset: Column | int) -> Column:
    """Return the bucket of ``house_number + offset`` on the same street side. Non-numeric keys are hashed."""
    return F.coalesce(
        2 * F.floor((house_number + offset) / _HOUSE_BUCKET_SIZE) + house_number % 2,
        F.hash("h_num_norm"),
    )


def _explode_neighbour_keys(houses: DataFrame, reach: int) -> DataFrame:
    """Explode each row to its own house key and every number at an even offset (``_step``) within ``reach``."""
    house_number = F.col("_number")
    step = F.col("_step")
    even_steps = F.lit(
        [offset for offset in range(-reach, reach + 1) if offset % 2 == 0]
    )
    return (
        houses.withColumn("_number", house_integer("h_num_norm"))
        .withColumn("_step", F.explode(even_steps))
        .filter((step == 0) | (house_number + step).between(1, MAX_HOUSE_NUMBER))
        .withColumn(
            "h_num_norm", F.coalesce((house_number + step).cast("string"), "h_num_norm")
        )
        .drop("_number")
    )


def _with_matched_house(exploded: DataFrame) -> DataFrame:
    """Replace ``_step`` with the source house number and its distance from the key."""
    source_house = F.coalesce(
        (house_integer("h_num_norm") - F.col("_step")).cast("string"), "h_num_norm"
    )
    other_cols = (
        name for name in exploded.columns if name not in (*TICKET_KEYS, "_step")
    )
    return exploded.select(
        *TICKET_KEYS,
        source_house.alias("h_num_addr"),
        F.abs("_step").alias("house_dist"),
        *other_cols
    )


def match_type_of(house_dist: Column) -> Column:
    """Map a house number distance to its match type."""
    return F.when(house_dist == 0, EXACT).when(house_dist > 0, FUZZY).otherwise(NONE)


class AddressMatcher:
    """Match each ticket row to the best address with coordinates for its keys. Build once and reuse."""

    def __init__(self, addresses: DataFrame, reach: int = MAX_HOUSE_DISTANCE):
        self._best = Lookup(
            best_addresses(addresses, reach).drop("stretch"), TICKET_KEYS
        )

    def match_rows(self, tickets: DataFrame) -> DataFrame:
        """Add ``MATCH_COLUMNS`` and ``match_type`` to each silver ticket row, preserving the row count."""
        return self._best.left(tickets).withColumn(
            "match_type", match_type_of(F.col("house_dist"))
        )

    def match_batch(self, tickets: DataFrame) -> DataFrame:
        """Apply ``match_rows`` to input that is expensive to recompute, such as decoded messages.

        A lookup too large to broadcast scans the input to choose a join strategy, so it is checkpointed first.
        """
        return self.match_rows(
            tickets if self._best.is_broadcast else checkpoint_frame(tickets)
        )

    def best_per_ticket(self, tickets: DataFrame) -> DataFrame:
        """Return the best match across all rows of each non-null summons number."""
        return best_match_per_ticket(self.match_rows(select_numbered_tickets(tickets)))


def select_numbered_tickets(tickets: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the match input columns and ``extra_cols`` from silver rows with a non-null summons number."""
    numbered = tickets.filter(F.col("summons_number").isNotNull())
    return numbered.select(*MATCH_INPUT_COLUMNS, *extra_cols)


def best_match_per_ticket(matched: DataFrame) -> DataFrame:
    """Deduplicate matched rows to the best one per summons number, regardless of input order."""
    return first_per_group(
        matched.drop("h_num_norm"), ["summons_number"], *match_order()
    )


def join_source_rows(matches: DataFrame, tickets: DataFrame) -> DataFrame:
    """Join each ``best_per_ticket`` row back to its full silver source row, taking the first if several qualify.

    Rows stay packed during the shuffle and sort, and deduplication reuses the join's partitioning. Rows with
    a hot summons number are reduced before any shuffle.
    """
    join_keys = ["summons_number"]
    shared_cols = [*STREET_KEYS, "issuer_type"]
    matches = matches.withColumn("_alike", F.struct(*shared_cols)).drop(*shared_cols)
    distance = F.abs(house_integer("h_num_norm") - house_integer("h_num_addr"))
    is_house_match = (F.col("h_num_norm") == F.col("h_num_addr")) | (
        distance == F.col("house_dist")
    )
    is_source_row = (F.struct(*shared_cols) == F.col("_alike")) & (
        is_house_match | ~is_matched()
    )

    def deduplicate(joined: DataFrame) -> DataFrame:
        ranked = joined.withColumn("_rank", F.when(is_source_row, 0)).drop(
            "_alike", "h_num_norm"
        )
        return first_per_group(ranked, join_keys, "_rank").drop("_rank")

    def join_matches(df: DataFrame) -> DataFrame:
        packed = PackedRows(df, join_keys)
        return packed.unpack(packed.rows.join(matches.hint("merge"), join_keys))

    hot_keys = HotKeys(tickets, join_keys).values()
    if hot_keys.isEmpty():
        return deduplicate(join_matches(tickets))
    non_skewed = deduplicate(
        join_matches(tickets.join(hot_keys, join_keys, "left_anti"))
    )
    return non_skewed.unionByName(
        deduplicate(
            tickets.join(
                F.broadcast(checkpoint_frame(matches.join(hot_keys, join_keys))),
                join_keys,
            )
        )
    )


def match_order(*, break_ties: bool = True) -> list[ColumnOrName]:
    """Return the sort keys that rank a ticket's matched rows from best to worst, with nulls last.

    Without ``break_ties``, rows with the same distance, house number and coordinates rank equally.
    """
    tiebreakers = (
        ["st_name_norm", "boro_norm", "issuer_type", "h_num_addr"] if break_ties else []
    )
    return _address_sort_keys(*tiebreakers)


def match_cascade(
    tickets: DataFrame, addresses: DataFrame, reach: int = MAX_HOUSE_DISTANCE
) -> DataFrame:
    """Build the gold rows: all columns of the silver ``tickets``, plus ``MATCH_COLUMNS`` and ``match_type``.

    A ticket row produces one EXACT row per address with the same keys and a longitude. It produces one
    inexact row per such address without a longitude, or a single one if no address has its keys. Each
    summons number with an inexact row near an address gets one FUZZY row; null numbers form one group.
    Inexact rows of all other summons numbers, and those with a null number, become NONE rows.
    """
    joined = staged(join_with_addresses(tickets, addresses, reach))
    return joined.filter(is_exact()).unionByName(
        resolve_inexact_rows(joined.filter(~is_exact()))
    )


def join_with_addresses(
    tickets: DataFrame, addresses: DataFrame, reach: int = MAX_HOUSE_DISTANCE
) -> DataFrame:
    """Produce the final EXACT rows and the unresolved inexact rows in one join (step 1 of ``match_cascade``)."""
    addresses = checkpoint_frame(addresses)
    exact_lookup = _build_exact_lookup(addresses).withColumn("gold_rows", F.lit(1))
    return explode_counted_rows(
        _join_lookups(tickets, exact_lookup, _build_fallback_lookup(addresses, reach))
    )


def resolve_inexact_rows(inexact_rows: DataFrame) -> DataFrame:
    """Resolve each summons number to FUZZY or NONE (step 2 of ``match_cascade``). Materialize the input first.

    A summons number needs deduplication only if it has several inexact rows and one is a fuzzy candidate.
    Those numbers are identified from two columns, which avoids shuffling the full rows of all the others.
    """
    keys = ["summons_number"]
    is_fuzzy = F.col("match_type") == FUZZY
    needs_dedup = (F.count("*") > 1) & F.bool_or(is_fuzzy)
    flagged_keys = inexact_rows.groupBy(*keys).agg(needs_dedup.alias("_contested"))
    duplicate_keys = Lookup.of_keys(flagged_keys.filter("_contested"), keys)

    is_numbered_fuzzy = is_fuzzy & F.col("summons_number").isNotNull()
    candidates = inexact_rows.filter(is_fuzzy)
    passthrough = inexact_rows
    if duplicate_keys.is_broadcast:
        candidates = (
            duplicate_keys.flag(candidates, "_contested")
            .filter("_contested OR summons_number IS NULL")
            .drop("_contested")
        )
    else:
        # Flagging the duplicates would itself shuffle the fuzzy rows, so deduplicate all of them.
        passthrough = inexact_rows.filter(~is_numbered_fuzzy)
    best_matches = first_per_group(
        candidates, keys, *_address_sort_keys(*TICKET_KEYS, "issuer_type")
    )

    resolved_cols = {
        name: F.when(is_numbered_fuzzy, F.col(name)) for name in MATCH_COLUMNS
    }
    resolved_cols["match_type"] = F.when(is_numbered_fuzzy, FUZZY).otherwise(NONE)
    return (
        duplicate_keys.missing(passthrough)
        .withColumns(resolved_cols)
        .unionByName(best_matches)
    )


def count_cascade(
    tickets: DataFrame, addresses: DataFrame, reach: int = MAX_HOUSE_DISTANCE
) -> DataFrame:
    """Return each silver row once per ``match_type``, with its gold row count in ``gold_rows``.

    Totals equal those of ``match_cascade``, without the join fan-out to every address point.
    """
    addresses = checkpoint_frame(addresses)
    exact_lookup = (
        _build_exact_lookup(addresses)
        .groupBy(*TICKET_KEYS, "match_type")
        .agg(F.count("*").alias("gold_rows"))
    )
    joined = checkpoint_frame(
        _join_lookups(tickets, exact_lookup, _build_fallback_lookup(addresses, reach))
    )
    row_count = F.when(is_matched(), 1).otherwise(F.col("gold_rows"))
    resolved = resolve_inexact_rows(joined.filter(~is_exact())).withColumn(
        "gold_rows", row_count
    )
    return joined.filter(is_exact()).unionByName(resolved).drop(*MATCH_COLUMNS)


def explode_counted_rows(df: DataFrame) -> DataFrame:
    """Repeat each row ``gold_rows`` times and drop that column."""
    copies = F.explode(F.sequence(F.lit(1), "gold_rows"))
    return df.withColumn("gold_rows", copies).drop("gold_rows")


def _build_exact_lookup(addresses: DataFrame) -> DataFrame:
    return rename_to_ticket_keys(
        addresses.filter(F.col("longitude").isNotNull())
    ).withColumns(
        {
            "h_num_addr": F.col("h_num_norm"),
            "house_dist": F.lit(0),
            "match_type": F.lit(EXACT),
        }
    )


def _build_fallback_lookup(addresses: DataFrame, reach: int) -> DataFrame:
    """Return the inexact row count (``gold_rows``) and the best nearby address for each ticket key."""
    houses = _deduplicate_houses(
        addresses, gold_rows=F.count_if(F.col("longitude").isNull())
    )
    fallbacks = _find_nearest_house(houses, reach).withColumns(
        {
            "gold_rows": F.when(F.col("house_dist") == 0, F.col("gold_rows")).otherwise(
                1
            ),
            "match_type": F.when(house_integer("h_num_norm").isNull(), NONE).otherwise(
                FUZZY
            ),
        }
    )
    return fallbacks.filter(F.col("gold_rows") > 0).drop("stretch")


def _join_lookups(
    tickets: DataFrame, exact_lookup: DataFrame, fallback_lookup: DataFrame
) -> DataFrame:
    """Left join tickets to the union of both lookups. A FUZZY row with a summons number counts once."""
    lookup = Lookup(
        fallback_lookup.unionByName(exact_lookup, allowMissingColumns=True),
        TICKET_KEYS,
        has_hot_keys=True,
    )
    is_numbered_fuzzy = (F.col("match_type") == FUZZY) & F.col(
        "summons_number"
    ).isNotNull()
    return lookup.left(tickets).withColumns(
        {
            "match_type": F.coalesce("match_type", F.lit(NONE)),
            "gold_rows": F.when(
                is_numbered_fuzzy | F.col("gold_rows").isNull(), 1
            ).otherwise(F.col("gold_rows")),
        }
    )


def _address_sort_keys(*then: str) -> list[ColumnOrName]:
    """Return sort keys that rank addresses by distance, house number and coordinates, with ``then`` as tiebreakers."""
    return ["house_dist", house_integer("h_num_addr"), "longitude", "latitude", *then]


def is_exact() -> Column:
    """Return whether a row matched an address on its exact keys."""
    return F.col("match_type") == EXACT


def is_matched() -> Column:
    """Return whether a gold row matched an address."""
    return F.col("match_type") != NONE


def is_map_ready() -> Column:
    """Return whether a gold row qualifies for the map: officer-issued and matched."""
    return is_officer_issued() & is_matched()
