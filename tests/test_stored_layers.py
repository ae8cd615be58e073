"""Tests that jobs return the same rows from stored silver and gold tables as from bronze."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kerbpin.catalog import jobs
from kerbpin.lake import Lake
from kerbpin.plans.gold.tables import store_cascade
from kerbpin.settings import configured
from kerbpin.sources.tables import MissingTableError, read_table
from tests.support import LARGE_DATA_CONF, assert_same_rows

GOLD_CONSUMER_JOBS = """
    report_stored_gold publish_stored_gold gold_totals officer_match_shares top_unmatched_streets
    match_remainder map_ready_tickets map_grid_counts top_ticketed_addresses
""".split()


@pytest.fixture(scope="module")
def lake_dir(spark, awkward_dir, tmp_path_factory) -> str:
    """Return a directory containing silver and gold tables but no bronze tables."""
    lake_path = str(tmp_path_factory.mktemp("layers"))
    for name in (
        "report_stored_gold",
        "gold_best_per_ticket",
        "gold_with_cache_fallback",
    ):
        jobs()[name](spark, awkward_dir, lake_path)
    return lake_path


def test_missing_layer_raises_missing_table_error(spark, awkward_dir):
    gold_input_conf = configured(spark, {"spark.kerbpin.input.layer": "gold"})
    with gold_input_conf, pytest.raises(MissingTableError, match="gold_tickets"):
        jobs()["report_stored_gold"](spark, awkward_dir)


@pytest.mark.parametrize("settings", [{}, LARGE_DATA_CONF])
def test_store_cascade_reads_full_rows_once_and_writes_exact_matches_once(
    spark, lake_dir, output_dir, settings
):
    rows_read = spark.sparkContext.accumulator(0)

    @F.arrow_udf("string")
    def count_reads(plates: pa.Array) -> pa.Array:
        rows_read.add(len(plates))
        return plates

    tickets, addresses = (
        read_table(spark, lake_dir, name)
        for name in ("silver_tickets", "silver_addresses")
    )
    table = Lake(spark, output_dir).table("gold_tickets")
    with configured(spark, settings):
        gold = store_cascade(
            table, tickets.withColumn("plate_id", count_reads("plate_id")), addresses
        )
    assert_same_rows(
        gold, read_table(spark, lake_dir, "gold_tickets").select(*gold.columns)
    )
    assert rows_read.value == tickets.count()
    all_written_rows = spark.read.option("recursiveFileLookup", "true").parquet(
        table.path
    )
    assert (
        all_written_rows.filter("match_type = 'EXACT'").count()
        == gold.filter("match_type = 'EXACT'").count()
        > 0
    )
