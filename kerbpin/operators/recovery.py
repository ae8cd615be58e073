"""Fallback geocoding for unmatched tickets, using boroughs and street repairs learned from other rows."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbpin.functions.boroughs import UNKNOWN, borough_key
from kerbpin.lineage import checkpoint_frame
from kerbpin.operators import cascade, places, rewrites, spelling
from kerbpin.operators.borough_model import FEATURES, predict_boroughs
from kerbpin.operators.joins import Lookup
from kerbpin.operators.selection import first_per_group
from kerbpin.operators.silver import MATCH_INPUT_COLUMNS, STREET_KEYS, TICKET_KEYS
from kerbpin.operators.typos import suggest_streets

_INFERENCE_COLUMNS = ["violation_county", *FEATURES]
_RESULT_COLUMNS = [
    "located_by",
    "borough_inferred",
    "street_repaired",
    *STREET_KEYS,
    "longitude",
    "latitude",
]


class UnmatchedTickets:
    """Silver tickets whose summons number matches no address. Build once and reuse.

    ``rows`` contains the columns required for recovery, plus ``extra_columns``.
    """

    def __init__(self, tickets: DataFrame, addresses: DataFrame, *extra_columns: str):
        self.all_tickets = tickets
        self.addresses = checkpoint_frame(addresses)
        self.matcher = cascade.AddressMatcher(self.addresses)
        numbered_tickets = cascade.select_numbered_tickets(
            tickets, *_INFERENCE_COLUMNS, *extra_columns
        )
        flagged = self.matcher.match_rows(numbered_tickets).select(
            *numbered_tickets.columns, cascade.is_matched().alias("_matched")
        )
        flagged = checkpoint_frame(flagged)
        match_status = flagged.groupBy("summons_number").agg(
            (F.bool_or("_matched") & ~F.bool_and("_matched")).alias("partly")
        )
        partly_matched = Lookup(
            match_status.filter("partly").drop("partly"), ["summons_number"]
        )
        self.rows = partly_matched.missing(
            flagged.filter(~F.col("_matched")).drop("_matched")
        )


def recover_locations(unmatched: UnmatchedTickets) -> DataFrame:
    """Return one location for each ``unmatched`` summons number that can be recovered.

    Among a ticket's candidates, prefer the most precise method, then the fewest inferred values.
    """
    rows = unmatched.rows.select(*MATCH_INPUT_COLUMNS, *_INFERENCE_COLUMNS)
    with_borough = checkpoint_frame(_infer_boroughs(rows, unmatched.all_tickets))
    repaired = checkpoint_frame(_repair_streets(with_borough, unmatched.addresses))
    return first_per_group(
        _candidate_locations(repaired, unmatched.addresses, unmatched.matcher),
        ["summons_number"],
        *_RESULT_COLUMNS
    )


def _infer_boroughs(rows: DataFrame, tickets: DataFrame) -> DataFrame:
    """Impute UNKNOWN boroughs from the extended alias list, falling back to the model's prediction."""
    predictions = predict_boroughs(tickets, held_out=F.lit(False)).select(
        *FEATURES, "predicted_borough"
    )
    borough_from_alias = F.nullif(
        borough_key("violation_county", "extended"), F.lit(UNKNOWN)
    )
    with_predictions = Lookup(predictions, FEATURES, match_nulls=True).left(rows)
    return with_predictions.withColumns(
        {
            "borough_inferred": F.col("boro_norm") == UNKNOWN,
            "boro_norm": F.coalesce(
                borough_from_alias, "predicted_borough", "boro_norm"
            ),
        }
    )


def _repair_streets(rows: DataFrame, addresses: DataFrame) -> DataFrame:
    """Repair unknown streets with the highest-support learned rule, falling back to typo correction."""
    official = checkpoint_frame(spelling.official_streets(addresses))
    unknown = checkpoint_frame(spelling.unknown_streets(rows, official))
    rule_repairs = rewrites.learn_repairs(unknown, official).select(
        *STREET_KEYS, "repaired", "streets"
    )
    typos = suggest_streets(unknown, official).filter(F.col("edit_distance") == 1)
    typo_repairs = typos.select(
        *STREET_KEYS, F.col("suggestion").alias("repaired"), F.lit(0).alias("streets")
    )
    best_repairs = first_per_group(
        rule_repairs.unionByName(typo_repairs),
        STREET_KEYS,
        -F.col("streets"),
        "repaired",
    )
    return (
        Lookup(best_repairs, STREET_KEYS)
        .left(rows)
        .withColumns(
            {
                "street_repaired": F.col("repaired").isNotNull(),
                "st_name_norm": F.coalesce("repaired", "st_name_norm"),
            }
        )
    )


def _candidate_locations(
    rows: DataFrame, addresses: DataFrame, matcher: cascade.AddressMatcher
) -> DataFrame:
    """Return each row once per method that geocodes it. Method names sort from most to least precise."""
    intersections = places.estimate_intersection_locations(
        rows, addresses
    ).withColumnRenamed("street_a", "st_name_norm")
    intersection_tickets = places.filter_intersection_tickets(rows).withColumn(
        "street_b", places.cross_street_key()
    )
    candidates_by_method = {
        "ADDRESS": matcher.match_rows(rows).filter(cascade.is_matched()),
        "CROSSING": Lookup(intersections, [*STREET_KEYS, "street_b"]).inner(
            intersection_tickets
        ),
        "INTERPOLATED": Lookup(
            places.interpolate_houses(rows, addresses), TICKET_KEYS
        ).inner(rows),
    }
    labelled = (
        candidates.withColumn("located_by", F.lit(method)).select(
            "summons_number", *_RESULT_COLUMNS, "issuer_type"
        )
        for method, candidates in candidates_by_method.items()
    )
    return reduce(DataFrame.unionByName, labelled)
