"""Quality metrics and failure diagnostics for address matching."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbpin.functions.boroughs import UNKNOWN, borough_key, borough_of_code
from kerbpin.functions.common import has_text, nulls_last_key, percent, total
from kerbpin.functions.geometry import has_coordinates, point_coordinates
from kerbpin.functions.houses import has_house_digits, house_digits
from kerbpin.functions.streets import street_key
from kerbpin.functions.tickets import is_officer_issued
from kerbpin.lineage import checkpoint_frame
from kerbpin.operators import cascade
from kerbpin.operators.cascade import NONE, AddressMatcher
from kerbpin.operators.joins import Lookup, with_memoized_columns
from kerbpin.operators.selection import top_values
from kerbpin.operators.shuffles import join_null_safe
from kerbpin.operators.silver import ADDRESS_KEYS, TICKET_KEYS, count_rows


def totals_by_match_type(gold: DataFrame) -> DataFrame:
    """Count gold rows, map rows and distinct summons numbers per match type."""
    distinct_tickets = F.count_distinct("summons_number").alias("distinct_tickets")
    return (
        _with_row_counts(gold)
        .groupBy("match_type")
        .agg(*_row_count_aggregates(), distinct_tickets)
    )


def rows_by_match_type(gold: DataFrame) -> DataFrame:
    """Count gold rows and map rows per match type, followed by a grand total row labelled 'ALL'."""
    counts = _with_row_counts(gold).rollup("match_type").agg(*_row_count_aggregates())
    return counts.orderBy(F.asc_nulls_last("match_type")).fillna({"match_type": "ALL"})


def officer_shares(gold: DataFrame) -> DataFrame:
    """Return each match type's count and percentage of the officer-issued gold rows."""
    counts = (
        _with_row_counts(gold)
        .filter(is_officer_issued())
        .groupBy("match_type")
        .agg(F.sum("gold_rows").alias("officer_rows"))
    )
    grand_total = F.sum("officer_rows").over(Window.partitionBy())
    return counts.withColumn("percentage", percent("officer_rows", grand_total))


def worst_streets(gold: DataFrame, limit: int = 10) -> DataFrame:
    """The raw street spellings with the most unmatched officer rows."""
    unmatched = _with_row_counts(gold).filter(
        is_officer_issued() & ~cascade.is_matched()
    )
    return top_values(
        unmatched, "street_name", limit, F.sum("gold_rows").alias("failed_rows")
    )


def gold_summary(gold: DataFrame) -> DataFrame:
    """Pre-aggregate gold rows in a single scan for reuse by the row count, share and street reports."""
    failed_street = F.when(
        is_officer_issued() & ~cascade.is_matched(), F.col("street_name")
    ).alias("street_name")
    return checkpoint_frame(
        gold.groupBy("match_type", "issuer_type", failed_street).agg(
            F.count("*").alias("gold_rows")
        )
    )


def quality_report(gold: DataFrame) -> DataFrame:
    """Combine gold totals, match type counts, officer shares and top unmatched streets into one table."""
    summary = _with_row_counts(gold_summary(gold))
    totals = summary.agg(
        total("gold_rows").alias("gold"), total("map_rows").alias("map")
    )
    sections = {
        "total": totals.unpivot([], ["gold", "map"], "label", "row_count"),
        "match_type": summary.groupBy("match_type")
        .agg(F.sum("gold_rows"))
        .toDF("label", "row_count"),
        "officer": officer_shares(summary).toDF("label", "row_count", "percentage"),
        "failed_street": worst_streets(summary)
        .drop("place")
        .toDF("label", "row_count"),
    }
    labelled = (
        df.select(F.lit(name).alias("section"), "*") for name, df in sections.items()
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), labelled)


def _with_row_counts(gold: DataFrame) -> DataFrame:
    """Ensure ``match_cascade`` or ``count_cascade`` output has the ``gold_rows`` and ``map_rows`` weights."""
    if "gold_rows" not in gold.columns:
        gold = gold.withColumn("gold_rows", F.lit(1))
    return gold.withColumn(
        "map_rows", F.when(cascade.is_map_ready(), F.col("gold_rows"))
    )


def _row_count_aggregates() -> list[Column]:
    return [total(name).alias(name) for name in ("gold_rows", "map_rows")]


def find_ambiguous_keys(tickets: DataFrame, addresses: DataFrame) -> DataFrame:
    """Find address keys with multiple points and count the extra rows from their fan-out in an exact join."""
    duplicate_keys = (
        addresses.dropna(subset=ADDRESS_KEYS)
        .groupBy(*ADDRESS_KEYS)
        .agg(
            F.count("*").alias("point_rows"), F.count("longitude").alias("located_rows")
        )
        .filter(F.col("point_rows") > 1)
    )
    ticket_counts = count_rows(tickets, TICKET_KEYS).toDF(*ADDRESS_KEYS, "ticket_rows")
    counts = join_null_safe(duplicate_keys, ticket_counts, ADDRESS_KEYS, "left").fillna(
        {"ticket_rows": 0}
    )
    return counts.withColumn(
        "extra_rows", F.col("ticket_rows") * (F.col("point_rows") - 1)
    )


def failure_reasons(tickets: DataFrame, addresses: DataFrame) -> DataFrame:
    """Count unmatched silver rows and distinct street keys per issuer type and first applicable failure reason."""
    valid_addresses = checkpoint_frame(
        addresses.filter(has_coordinates() & F.col("boro_name").isNotNull())
    )
    boroughs_by_street = valid_addresses.groupBy(
        F.col("st_name").alias("st_name_norm")
    ).agg(F.collect_set("boro_name").alias("listed_in"))
    matched = AddressMatcher(valid_addresses).match_rows(
        tickets.select("issuer_type", *TICKET_KEYS)
    )
    unmatched = count_rows(
        matched.filter(~cascade.is_matched()).withColumn(
            "has_house", has_text("h_num_norm")
        ),
        ["st_name_norm", "boro_norm", "issuer_type", "has_house"],
    )
    reason = (
        F.when(~has_text("st_name_norm"), "no_street")
        .when(F.col("boro_norm") == UNKNOWN, "unknown_borough")
        .when(F.col("listed_in").isNull(), "street_not_listed")
        .when(
            ~F.array_contains("listed_in", F.col("boro_norm")),
            "street_in_other_borough",
        )
        .when(~F.col("has_house"), "no_house_number")
        .otherwise("no_near_house")
    )
    return (
        unmatched.join(boroughs_by_street, "st_name_norm", "left")
        .groupBy("issuer_type", reason.alias("reason"))
        .agg(
            F.sum("ticket_rows").alias("ticket_rows"),
            F.count_distinct("st_name_norm").alias("street_keys"),
        )
    )


def compare_rule_sets(
    tickets: DataFrame, address_points: DataFrame, rule_sets: Sequence[str]
) -> DataFrame:
    """Count total and exclusive matches per street rule set, over bronze rows with a house number."""
    house_key = house_digits("house_number").alias("h_num_norm")
    longitude, _ = point_coordinates("the_geom", strict=True)
    reference_addresses = address_points.filter(longitude.isNotNull()).select(
        F.col("full_street_name").alias("street_name"),
        house_key,
        borough_of_code("boroughcode").alias("boro_norm"),
    )
    ticket_addresses = tickets.filter(has_house_digits("house_number")).select(
        "street_name", house_key, borough_key("violation_county").alias("boro_norm")
    )

    def apply_rule_sets(df: DataFrame) -> DataFrame:
        street_keys = {name: street_key("street_name", name) for name in rule_sets}
        keyed = with_memoized_columns(
            checkpoint_frame(df), "street_name", **street_keys
        )
        return keyed.unpivot(df.columns, list(rule_sets), "rule_set", "st_name_norm")

    address_lookup = Lookup.of_keys(
        apply_rule_sets(reference_addresses), ["rule_set", *TICKET_KEYS]
    )
    match_results = address_lookup.flag(
        apply_rule_sets(count_rows(ticket_addresses, ticket_addresses.columns)), "found"
    )
    per_address = match_results.groupBy(*ticket_addresses.columns, "ticket_rows").agg(
        (F.count_if("found") == 1).alias("alone"),
        *(
            F.bool_or(F.col("found") & (F.col("rule_set") == name)).alias(name)
            for name in rule_sets
        ),
    )
    scores = [
        F.struct(
            F.lit(name).alias("rule_set"),
            total("ticket_rows").alias("ticket_rows"),
            total("ticket_rows", where=F.col(name)).alias("matched_rows"),
            total("ticket_rows", where=F.col(name) & F.col("alone")).alias("only_rows"),
        )
        for name in rule_sets
    ]
    comparison = per_address.agg(F.array(*scores).alias("scores")).select(
        F.inline("scores")
    )
    return comparison.withColumn(
        "match_percent", percent("matched_rows", "ticket_rows")
    )


def find_location_changes(
    tickets: DataFrame, old: DataFrame, new: DataFrame
) -> DataFrame:
    """Find tickets whose best location differs between two silver address tables.

    Both tables are combined into one lookup first, so the tickets need only one join and one aggregation.
    A row that matches neither table cannot change its ticket's location, so the inner join drops it.
    """
    versions = {"old": old, "new": new}
    old_best, new_best = (
        cascade.best_addresses(addresses).select(
            *TICKET_KEYS, "stretch", F.struct(*cascade.MATCH_COLUMNS).alias(version)
        )
        for version, addresses in versions.items()
    )
    # The inputs are co-partitioned, which a groupBy can reuse. A join would shuffle them again.
    per_key = old_best.unionByName(new_best, allowMissingColumns=True).groupBy(
        *TICKET_KEYS, "stretch"
    )
    address_lookup = Lookup(
        per_key.agg(*(F.min(version).alias(version) for version in versions)).drop(
            "stretch"
        ),
        TICKET_KEYS,
    )
    matched = address_lookup.inner(cascade.select_numbered_tickets(tickets))

    def to_location(match: Column) -> Column:
        coordinates = (match[name].alias(name) for name in ("longitude", "latitude"))
        return F.struct(
            cascade.match_type_of(match["house_dist"]).alias("match_type"), *coordinates
        )

    sort_key = nulls_last_key(*cascade.match_order(break_ties=False))
    for version in versions:
        matched = (
            matched.select("*", f"{version}.*")
            .withColumn(version, sort_key)
            .drop(*cascade.MATCH_COLUMNS)
        )
    best_matches = matched.groupBy("summons_number").agg(
        *(to_location(F.min(version)).alias(version) for version in versions)
    )
    change_type = (
        F.when(F.col("old.match_type") == NONE, "gained")
        .when(F.col("new.match_type") == NONE, "lost")
        .otherwise("changed")
    )
    return best_matches.filter(F.col("old") != F.col("new")).select(
        "summons_number",
        change_type.alias("effect"),
        F.col("old.match_type").alias("old_match_type"),
        F.col("new.match_type").alias("new_match_type"),
        F.col("old.longitude").alias("old_longitude"),
        F.col("old.latitude").alias("old_latitude"),
        F.col("new.longitude").alias("new_longitude"),
        F.col("new.latitude").alias("new_latitude"),
    )
