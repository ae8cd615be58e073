"""Post-load data quality checks and pre-join profiling for the bronze tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbpin.functions.boroughs import borough_display_name
from kerbpin.lineage import checkpoint_frame
from kerbpin.operators.profiling import profile_columns, summarize_load
from kerbpin.operators.selection import sample_rows
from kerbpin.operators.silver import count_rows
from kerbpin.operators.versions import find_duplicate_messages
from kerbpin.sinks.reports import print_report, print_full_report
from kerbpin.sources.messages import decode_tickets, read_messages
from kerbpin.sources.tables import read_address_points, read_table, read_tickets


def ingest_sanity_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sum up the bronze tickets: date range, size, and missing or repeated summons numbers."""
    return summarize_load(read_tickets(spark, input_dir))


def duplicate_summons_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """List duplicate summons numbers in the topic, distinguishing resends from corrections."""
    messages = read_messages(spark, input_dir)
    return find_duplicate_messages(
        decode_tickets(messages, ["summons_number"], keep=["msg_time", "msg_value"])
    )


def bronze_schema_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile every stored column of the two bronze tables, including null and blank counts."""
    ticket_profile, address_profile = (
        profile_columns(read_table(spark, input_dir, name)).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in ("tickets", "address_points")
    )
    return ticket_profile.unionByName(address_profile)


def borough_ticket_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count bronze ticket rows per borough, sorted by descending count."""
    borough = borough_display_name("violation_county").alias("borough_name")
    counts = checkpoint_frame(
        count_rows(read_tickets(spark, input_dir).select(borough), ["borough_name"])
    )
    sorted_counts = counts.orderBy(F.desc("ticket_rows"), "borough_name")
    print_report("Tickets per borough", sorted_counts)
    return sorted_counts


def join_code_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the borough codes of addresses and the county spellings of tickets, to compare them."""
    address_codes = (
        read_address_points(spark, input_dir).select("boroughcode").distinct()
    )
    print_full_report(
        "Borough codes of addresses", address_codes.orderBy("boroughcode")
    )
    counties = read_tickets(spark, input_dir).select("violation_county").distinct()
    return _union_join_inputs(address_codes, counties, "code")


def join_input_samples(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sample 200 raw addresses and 100 raw ticket addresses for manual comparison."""
    addresses = read_address_points(spark, input_dir).select(
        "full_street_name", "house_number", "boroughcode"
    )
    tickets = read_tickets(spark, input_dir).select(
        "street_name", "house_number", "violation_county"
    )
    return _union_join_inputs(
        sample_rows(addresses, 200),
        sample_rows(tickets, 100),
        "street",
        "house",
        "area",
    )


def _union_join_inputs(
    addresses: DataFrame, tickets: DataFrame, *column_names: str
) -> DataFrame:
    """Union both join inputs, tagged by ``side``, with columns cast to string and renamed to ``column_names``."""

    def tag_with_side(side: str, df: DataFrame) -> DataFrame:
        string_columns = (F.col(name).cast("string") for name in df.columns)
        return df.select(F.lit(side), *string_columns).toDF("side", *column_names)

    return tag_with_side("address", addresses).unionByName(
        tag_with_side("ticket", tickets)
    )
