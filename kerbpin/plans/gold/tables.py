"""Jobs that build the gold tables: tickets enriched with their matched address point."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbpin.functions.common import percent
from kerbpin.lake import SCRATCH, Lake, StoredTable
from kerbpin.lineage import checkpoint_frame
from kerbpin.operators import cascade, diagnosis, plain_matching, versions
from kerbpin.operators.cascade import (
    MATCH_COLUMNS,
    AddressMatcher,
    select_numbered_tickets,
)
from kerbpin.operators.geocoding import locate_with_fallback
from kerbpin.operators.joins import Lookup
from kerbpin.operators.profiling import combine_summaries
from kerbpin.operators.recovery import UnmatchedTickets, recover_locations
from kerbpin.operators.shuffles import scaled_shuffle_partitions
from kerbpin.operators.silver import MATCH_INPUT_COLUMNS, to_silver_tickets
from kerbpin.plans.inputs import load_silver_addresses, keyed_tickets
from kerbpin.schemas import MATCHED_FIELDS, MESSAGE_ORDER
from kerbpin.sinks.reports import print_report
from kerbpin.sources.messages import decode_tickets, read_messages
from kerbpin.sources.tables import read_address_points, read_geo_cache, read_tickets


def gold_match_cascade(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build ``gold_tickets``: match each ticket exactly, fall back to a nearby house, or leave it unmatched.

    The table stores all ticket columns; the returned DataFrame has only the keys and match columns.
    """
    table = Lake(spark, output_dir).table("gold_tickets")
    stored = store_cascade(
        table, keyed_tickets(spark, input_dir), load_silver_addresses(spark, input_dir)
    )
    summary = diagnosis.gold_summary(stored)
    print_report(
        "Gold rows and map rows by match type", diagnosis.rows_by_match_type(summary)
    )
    print_report("Shares of officer rows", diagnosis.officer_shares(summary))
    print_report(
        "Streets with most unmatched officer rows", diagnosis.worst_streets(summary)
    )
    return stored.select(*MATCH_INPUT_COLUMNS, *MATCH_COLUMNS, "match_type")


def store_cascade(
    table: StoredTable,
    tickets: DataFrame,
    addresses: DataFrame,
    label: str | None = None,
) -> DataFrame:
    """Overwrite ``table`` with the rows ``match_cascade`` would return, scanning the silver ``tickets`` once.

    EXACT rows are written directly from the join to their final location; only the other rows are read back.
    """
    joined = cascade.join_with_addresses(tickets, addresses)
    with table.draft(label) as draft:
        draft.write_sections(
            joined, F.when(cascade.is_exact(), "exact").otherwise(SCRATCH)
        )
        draft.write(
            cascade.resolve_inexact_rows(draft.read(joined.schema, SCRATCH)), "settled"
        )
    return table.read(joined.schema)


def gold_best_per_ticket(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build ``gold_best``: one deterministic location per ticket, without the cascade's join fan-out."""
    best_matches = AddressMatcher(
        load_silver_addresses(spark, input_dir)
    ).best_per_ticket(keyed_tickets(spark, input_dir))
    return Lake(spark, output_dir).table("gold_best").overwrite(best_matches)


def gold_incremental_merge(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match only the new and corrected tickets from the topic and upsert them into ``gold_best``.

    A missing table is first initialized from the bronze tickets. ``refreshed`` flags the rows that came
    from a message. Only the affected summons number ranges are rewritten, and an interrupted
    run leaves the table unchanged.
    """
    matcher = AddressMatcher(load_silver_addresses(spark, input_dir))
    table = Lake(spark, output_dir).table("gold_best")
    table.start_from(lambda: matcher.best_per_ticket(keyed_tickets(spark, input_dir)))

    decoded = decode_tickets(
        read_messages(spark, input_dir), MATCHED_FIELDS, keep=MESSAGE_ORDER
    )
    changes = checkpoint_frame(versions.latest_corrections(decoded))
    rematched = checkpoint_frame(
        matcher.match_rows(select_numbered_tickets(to_silver_tickets(changes))).drop(
            "h_num_norm"
        )
    )
    table.patch(
        rematched,
        versions.summons_bucket(),
        lambda existing: versions.upsert(existing, rematched),
    )
    return Lookup(changes.select("summons_number"), ["summons_number"]).flag(
        table.read(), "refreshed"
    )


def gold_strict_v6(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build ``gold_strict``: exact v6 matches only, using the extended county alias list."""
    tickets = read_tickets(spark, input_dir)
    normalized = plain_matching.v6_tickets(tickets, alias_list="extended")
    matched = plain_matching.v6_lookup(read_address_points(spark, input_dir)).inner(
        normalized
    )
    stored = (
        Lake(spark, output_dir)
        .table("gold_strict")
        .overwrite(matched.drop("issuer_type"))
    )
    counts = combine_summaries(
        plain_matching.filter_with_house_digits(tickets).agg(
            F.count("*").alias("ticket_rows")
        ),
        stored.agg(F.count("*").alias("gold_rows")),
    )
    print_report(
        "Strict gold",
        counts.withColumn("percentage", percent("gold_rows", "ticket_rows")),
    )
    return stored


def gold_with_cache_fallback(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build ``gold_located``: locate each ticket by address match, falling back to the geocode cache.

    The table stores all columns of each ticket's best row, so it can be published on its own.
    """
    tickets = keyed_tickets(spark, input_dir)
    with scaled_shuffle_partitions(tickets):
        located = locate_with_fallback(
            tickets,
            load_silver_addresses(spark, input_dir),
            read_geo_cache(spark, input_dir),
        )
        stored = Lake(spark, output_dir).table("gold_located").overwrite(located)
    return stored.select("summons_number", "located_by", "longitude", "latitude")


def recover_unmatched_tickets(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build ``gold_recovered``: estimated locations for tickets that are unmatched in ``gold_best``.

    Unknown boroughs are inferred and unknown street names corrected. Each ticket is then located by house
    match, intersection or interpolation between known houses, and its row records the steps applied.
    """
    unmatched = UnmatchedTickets(
        keyed_tickets(spark, input_dir), load_silver_addresses(spark, input_dir)
    )
    return store_recovered(Lake(spark, output_dir), unmatched)


def store_recovered(lake: Lake, unmatched: UnmatchedTickets) -> DataFrame:
    """Overwrite ``gold_recovered`` with the output of ``recover_locations`` and print counts by recovery step."""
    stored = lake.table("gold_recovered").overwrite(recover_locations(unmatched))
    step_columns = ["located_by", "borough_inferred", "street_repaired"]
    print_report(
        "Recovered tickets",
        stored.groupBy(*step_columns).count().orderBy(*step_columns),
    )
    return stored.drop("issuer_type")
