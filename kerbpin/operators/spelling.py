"""Street spelling analysis: normalization, variant grouping and unknown street detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbpin.functions.boroughs import UNKNOWN
from kerbpin.functions.common import has_text, evaluate_once
from kerbpin.functions.streets import normalise_until_stable, street_key
from kerbpin.lineage import checkpoint_frame
from kerbpin.operators.components import connected_components
from kerbpin.operators.joins import Lookup
from kerbpin.operators.shuffles import for_costly_work
from kerbpin.operators.silver import STREET_KEYS, count_rows, rename_to_ticket_keys


def spelling_keys(tickets: DataFrame, **rule_sets: str) -> DataFrame:
    """Return each distinct ``street_name`` with one key column per rule set."""
    keys = (
        street_key("street_name", rule_set).alias(name)
        for name, rule_set in rule_sets.items()
    )
    return tickets.select("street_name").distinct().select("street_name", *keys)


def converged_keys(tickets: DataFrame) -> DataFrame:
    """Return each distinct spelling with its v7 key and the fixed point reached by reapplying the rules."""
    spellings = for_costly_work(
        tickets.select("street_name").dropna().distinct(), ["street_name"]
    )
    first_pass = spellings.withColumn(
        "first_key", evaluate_once(street_key("street_name"))
    )
    return first_pass.withColumn(
        "settled", evaluate_once(normalise_until_stable("first_key"))
    ).select(
        "street_name",
        "first_key",
        F.col("settled.key").alias("stable_key"),
        F.col("settled.passes").alias("extra_passes"),
    )


def spelling_groups(tickets: DataFrame) -> DataFrame:
    """Group the spellings that share a street code, directly or transitively.

    Each group is named after its most frequent spelling. Edges link spellings to codes rather than to
    each other, which avoids a quadratic number of pairs for codes with many spellings.
    """
    spelling_codes = tickets.select(
        F.upper(F.trim("street_name")).alias("spelling"),
        F.when(~F.col("street_code1").isin("", "0"), F.col("street_code1")).alias(
            "code"
        ),
    )
    pair_counts = checkpoint_frame(
        count_rows(
            spelling_codes.filter(~F.col("spelling").isin("", "UNKNOWN")),
            spelling_codes.columns,
        )
    )
    # The lowercase prefix prevents codes from colliding with the uppercased spellings.
    code_or_self = F.coalesce(F.concat(F.lit("code "), "code"), "spelling")
    components = connected_components(
        pair_counts.select("spelling", code_or_self).toDF("node", "other")
    )

    spelling_counts = pair_counts.groupBy("spelling").agg(
        F.sum("ticket_rows").alias("ticket_rows")
    )
    members = checkpoint_frame(
        spelling_counts.join(components.toDF("spelling", "component"), "spelling")
    )
    groups = members.groupBy("component").agg(
        F.min_by("spelling", F.struct(-F.col("ticket_rows"), "spelling")).alias(
            "group_name"
        ),
        F.count("*").alias("group_size"),
    )
    return (
        Lookup(groups, ["component"])
        .inner(members)
        .select("spelling", "group_name", "group_size")
    )


def official_streets(addresses: DataFrame) -> DataFrame:
    """Return the distinct ``STREET_KEYS`` of silver addresses that have a street name and borough."""
    streets = rename_to_ticket_keys(addresses).select(*STREET_KEYS)
    return streets.filter(
        has_text("st_name_norm") & F.col("boro_norm").isNotNull()
    ).distinct()


def unknown_streets(tickets: DataFrame, official: DataFrame) -> DataFrame:
    """Count silver ``ticket_rows`` for each named street in a known borough that is not in ``official``."""
    street_counts = checkpoint_frame(
        count_rows(tickets.filter(F.col("boro_norm") != UNKNOWN), STREET_KEYS)
    )
    return street_counts.filter(has_text("st_name_norm")).join(
        official, STREET_KEYS, "left_anti"
    )
