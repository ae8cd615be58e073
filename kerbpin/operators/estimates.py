"""Sketch- and sample-based estimates of metrics that need a large shuffle to compute exactly."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbpin.functions.boroughs import borough_key
from kerbpin.functions.common import has_text, percent, total
from kerbpin.functions.tickets import OFFICER, issuer_type, minutes_since_issue
from kerbpin.lineage import checkpoint_frame, checkpoint_with_metrics
from kerbpin.operators.joins import Lookup
from kerbpin.operators.silver import (
    TICKET_KEYS,
    count_rows,
    rename_to_ticket_keys,
    with_match_keys,
)

# Theta sketches retain 2^14 hashes: exact up to that cardinality, with a standard error of 0.8% above it.
_SKETCH_BITS = 14
# Sketches are pre-aggregated into this many groups, so no task merges a sketch from every partition.
_MERGE_GROUPS = 512
# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 1000


def distinct_coverage(tickets: DataFrame) -> DataFrame:
    """Return the row count and approximate distinct ticket and address counts per raw county value.

    A theta sketch retains the smallest hashes, so the result is independent of merge order.
    """
    has_full_address = has_text("house_number") & has_text("street_name")
    sketch_inputs = {
        "approx_tickets": F.when(
            F.col("summons_number").isNotNull(), F.xxhash64("summons_number")
        ),
        "approx_addresses": F.when(
            has_full_address, F.xxhash64("house_number", "street_name")
        ),
    }
    salted = tickets.withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
    sketches = salted.groupBy("violation_county", "merge_group").agg(
        F.count("*").alias("ticket_rows"),
        *(
            F.theta_sketch_agg(value, _SKETCH_BITS).alias(name)
            for name, value in sketch_inputs.items()
        ),
    )
    return sketches.groupBy("violation_county").agg(
        F.sum("ticket_rows").alias("ticket_rows"),
        *(
            F.theta_sketch_estimate(F.theta_union_agg(name, _SKETCH_BITS)).alias(name)
            for name in sketch_inputs
        ),
    )


def frequent_streets(tickets: DataFrame, min_support: float = 0.0015) -> DataFrame:
    """Return the raw street names that make up at least ``min_support`` of the rows with a non-null street.

    All rows are counted, with one partial count per street name and task, so ``approx_rows`` is exact.
    """
    counts = (
        tickets.dropna(subset="street_name")
        .groupBy("street_name")
        .agg(F.count("*").alias("approx_rows"))
    )
    counts, metrics = checkpoint_with_metrics(counts, rows=total("approx_rows"))
    frequent = counts.filter(F.col("approx_rows") >= min_support * metrics["rows"])
    return frequent.withColumn("total_rows", F.lit(metrics["rows"]).cast("bigint"))


def sampled_match_rate(
    tickets: DataFrame, addresses: DataFrame, row_id: Column, sample_size: int = 19_000
) -> DataFrame:
    """Estimate the exact-match rate of officer-issued bronze rows per borough, from about ``sample_size`` rows each.

    Sampling is deterministic: it uses a hash of ``row_id``, which must be unique even across duplicate rows.
    The default gives a standard error of at most 0.37 percentage points. Only sampled streets are normalized.
    """
    officer_tickets = tickets.filter(issuer_type("violation_code") == OFFICER).select(
        "house_number",
        "street_name",
        "violation_county",
        borough_key("violation_county").alias("borough"),
        (F.pmod(F.xxhash64(row_id), F.lit(2**53)) / 2**53).alias("draw"),
    )
    with_borough_counts = Lookup(
        count_rows(officer_tickets, ["borough"]), ["borough"]
    ).inner(officer_tickets)
    sample = checkpoint_frame(
        with_borough_counts.filter(F.col("draw") * F.col("ticket_rows") < sample_size)
    )
    address_lookup = Lookup.of_keys(
        rename_to_ticket_keys(addresses.dropna(subset="longitude")), TICKET_KEYS
    )
    return (
        address_lookup.flag(with_match_keys(sample), "matched")
        .groupBy("boro_norm", "ticket_rows")
        .agg(
            F.count("*").alias("sample_rows"),
            percent(F.count_if("matched"), F.count("*")).alias("match_percent"),
        )
    )


def arrival_delay_percentiles(messages: DataFrame) -> DataFrame:
    """Return the approximate p50, p90 and p99 delay from issue time to message time per agency, in minutes."""
    delay = minutes_since_issue("msg_time", "issue_date", "violation_time")
    quantiles = {"p50_minutes": 0.5, "p90_minutes": 0.9, "p99_minutes": 0.99}
    per_agency = (
        messages.select("issuing_agency", delay.alias("delay"))
        .groupBy("issuing_agency")
        .agg(
            F.count("delay").alias("message_count"),
            F.percentile_approx(
                "delay", list(quantiles.values()), _QUANTILE_ACCURACY
            ).alias("levels"),
        )
    )
    return per_agency.filter(F.col("message_count") > 0).select(
        "issuing_agency",
        "message_count",
        *(F.col("levels")[index].alias(name) for index, name in enumerate(quantiles)),
    )
