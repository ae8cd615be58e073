"""Tests that the located gold table holds each ticket's best full row and shuffles full rows only once."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from kerbpin.operators import cascade
from kerbpin.operators.shuffles import shuffle_partitions
from kerbpin.plans.gold.stored import publish_stored_gold
from kerbpin.plans.gold.tables import gold_with_cache_fallback
from kerbpin.plans.inputs import load_silver_addresses, keyed_tickets
from kerbpin.schemas import TICKET
from kerbpin.settings import configured
from kerbpin.sources.tables import read_table, read_tickets
from tests.made_up import make_large_tickets, cache_entry, point, ticket, write_tables
from tests.support import assert_same_rows, measure_shuffle_bytes

TICKETS, TICKET_BYTES = 400, 4000
LOW_BROADCAST_THRESHOLD_CONF = {"spark.kerbpin.join.broadcastBytes": "2000"}


@pytest.fixture
def bulky_dir(tmp_path) -> str:
    return write_tables(
        tmp_path,
        tickets=make_large_tickets(TICKETS, TICKET_BYTES),
        address_points=[point(str(house)) for house in range(1, 201)],
        geo_cache=[cache_entry(str(house), 40.5) for house in range(1, 301)],
    )


@pytest.mark.parametrize("settings", [{}, {"spark.kerbpin.join.hotKeyRows": "3"}])
def test_join_source_rows_returns_best_full_row_per_ticket(
    spark, awkward_dir, settings
):
    tickets = keyed_tickets(spark, awkward_dir).dropna(subset="summons_number")
    matcher = cascade.AddressMatcher(load_silver_addresses(spark, awkward_dir))
    expected = cascade.best_match_per_ticket(matcher.match_rows(tickets))
    with configured(spark, settings):
        actual = cascade.join_source_rows(matcher.best_per_ticket(tickets), tickets)
        assert actual.columns == expected.columns
        assert_same_rows(actual, expected)


def test_publishing_shuffles_full_rows_once(spark, bulky_dir):
    rows = []
    with configured(spark, LOW_BROADCAST_THRESHOLD_CONF):
        shuffle_bytes = measure_shuffle_bytes(
            spark, lambda: rows.extend(publish_stored_gold(spark, bulky_dir).collect())
        )
    assert shuffle_bytes < 1.5 * TICKETS * TICKET_BYTES
    assert Counter(row.located_by for row in rows) == {
        "EXACT": 200,
        "FUZZY": 4,
        "CACHE": 96,
    }


def test_large_cache_fallback_shuffles_full_rows_once(spark, bulky_dir):
    rows = []
    with configured(spark, LOW_BROADCAST_THRESHOLD_CONF):
        shuffle_bytes = measure_shuffle_bytes(
            spark,
            lambda: rows.extend(gold_with_cache_fallback(spark, bulky_dir).collect()),
        )
    assert shuffle_bytes < 1.5 * TICKETS * TICKET_BYTES
    assert Counter((row.located_by, row.latitude) for row in rows) == {
        ("EXACT", 40.7): 200,
        ("FUZZY", 40.7): 4,
        ("CACHE", 40.5): 96,
        ("NONE", None): 100,
    }


def test_geocoding_shuffles_fewer_bytes_than_repartitioning_unpacked_rows(
    spark, tmp_path
):
    rng = random.Random(0)
    string_columns = [
        field.name for field in TICKET if field.dataType.typeName() == "string"
    ]
    # Synthetic tickets with a short value in every string column.
    tickets = [
        {name: str(rng.randrange(200)) for name in string_columns}
        | ticket(str(number), "2")
        for number in range(5000)
    ]
    input_dir = write_tables(tmp_path, tickets=tickets, address_points=[point("2")])
    unpacked_bytes = measure_shuffle_bytes(
        spark, read_tickets(spark, input_dir).repartition("summons_number").collect
    )
    assert (
        measure_shuffle_bytes(spark, lambda: gold_with_cache_fallback(spark, input_dir))
        < 0.75 * unpacked_bytes
    )


def test_sort_partition_count_scales_with_row_count(spark, bulky_dir, output_dir):
    settings = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.kerbpin.shuffle.partitionRows": "40",
    }
    with configured(spark, settings):
        assert gold_with_cache_fallback(spark, bulky_dir, output_dir).count() == TICKETS
        assert shuffle_partitions(spark) == 2
    rows_per_task = (
        read_table(spark, output_dir, "gold_located")
        .groupBy("_metadata.file_path")
        .count()
    )
    assert rows_per_task.agg(F.max("count")).first()[0] < 2 * 40
