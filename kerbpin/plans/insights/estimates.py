"""Approximate statistics for sizing jobs and tuning rules."""

from pyspark.sql import DataFrame, SparkSession

from kerbpin.operators import estimates
from kerbpin.plans.inputs import load_silver_addresses
from kerbpin.sources.messages import decode_tickets, read_messages
from kerbpin.sources.tables import read_tickets, source_row_id


def approx_distinct_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate distinct ticket and address counts per county, to size deduplication and geocoding jobs."""
    return estimates.distinct_coverage(read_tickets(spark, input_dir))


def approx_frequent_streets(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the most frequent street spellings (heavy hitters), to prioritize normalization rules."""
    return estimates.frequent_streets(read_tickets(spark, input_dir))


def approx_match_rate(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate each borough's exact-match rate from a sample, for feedback while tuning rules."""
    return estimates.sampled_match_rate(
        read_tickets(spark, input_dir),
        load_silver_addresses(spark, input_dir),
        row_id=source_row_id(spark, input_dir),
    )


def approx_arrival_delay(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate arrival delay percentiles per agency, to show how long late-arriving data can change a load."""
    fields = ["issue_date", "violation_time", "issuing_agency"]
    return estimates.arrival_delay_percentiles(
        decode_tickets(read_messages(spark, input_dir), fields, keep=["msg_time"])
    )
