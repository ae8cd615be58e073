"""Analysis of street spellings on tickets, used to improve the street normalization rules."""

from pyspark.sql import DataFrame, SparkSession

from kerbpin.lake import Lake
from kerbpin.lineage import checkpoint_frame
from kerbpin.operators import rewrites, spelling
from kerbpin.operators.cascade import AddressMatcher
from kerbpin.operators.silver import TICKET_KEYS, count_rows
from kerbpin.operators.typos import suggest_streets
from kerbpin.plans.inputs import load_silver_addresses, keyed_tickets
from kerbpin.sinks.reports import print_report
from kerbpin.sources.tables import read_tickets


def street_spelling_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group street spellings that are linked by a shared street code, directly or transitively."""
    return spelling.spelling_groups(read_tickets(spark, input_dir))


def street_typo_suggestions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Suggest an official street within edit distance 2 of each ticket street missing from the address data."""
    official = checkpoint_frame(
        spelling.official_streets(load_silver_addresses(spark, input_dir))
    )
    unknown = checkpoint_frame(
        spelling.unknown_streets(keyed_tickets(spark, input_dir), official)
    )
    return suggest_streets(unknown, official)


def learn_street_rewrites(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Learn rules that rewrite unknown streets to official names, ranked by the tickets they would recover.

    The rules are written to ``street_rewrites`` for manual review and inclusion in the next rule set.
    """
    addresses = checkpoint_frame(load_silver_addresses(spark, input_dir))
    ticket_counts = checkpoint_frame(
        count_rows(keyed_tickets(spark, input_dir), TICKET_KEYS)
    )
    official = checkpoint_frame(spelling.official_streets(addresses))
    unknown = checkpoint_frame(spelling.unknown_streets(ticket_counts, official))
    repairs = rewrites.learn_repairs(unknown, official)
    rules = rewrites.rank_rules(repairs, ticket_counts, AddressMatcher(addresses))
    stored = Lake(spark, output_dir).table("street_rewrites").overwrite(rules)
    ranked = stored.orderBy("place", *rewrites.RULE_KEYS)
    print_report("Street rewrites that recover most tickets", ranked)
    return ranked
