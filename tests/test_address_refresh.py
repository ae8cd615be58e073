"""Test detection of ticket location changes between two address tables, including its shuffle cost."""

import pytest
from pyspark.sql import functions as F

from kerbpin import schemas
from kerbpin.operators.diagnosis import find_location_changes
from kerbpin.operators.silver import (
    ADDRESS_KEYS,
    MATCH_INPUT_COLUMNS,
    to_silver_addresses,
    to_silver_tickets,
)
from kerbpin.settings import configured
from tests.made_up import make_street_addresses, point, ticket
from tests.support import LARGE_DATA_CONF, assert_same_rows, measure_shuffle_bytes

# Longitude by house number, before and after the refresh.
OLD = {"10": 1, "20": 2, "30": 3, "52": 5, "62": 6}
NEW = {"10": 1, "20": 9, "40": 4, "50": 5, "64": 6}

# Summons number -> (input house numbers, expected change: effect, old and new match types, old and new longitudes).
TICKETS = {
    "stays": (["10"], None),
    "moves": (["20", "20"], ("changed", "EXACT", "EXACT", 2.0, 9.0)),
    "lost": (["30", None], ("lost", "EXACT", "NONE", 3.0, None)),
    "gained": (["99", "42"], ("gained", "NONE", "FUZZY", None, 4.0)),
    "nearer at the same place": (["50"], ("changed", "FUZZY", "EXACT", 5.0, 5.0)),
    "farther at the same place": (["60"], None),
    "best row stays": (["10", "20"], None),
    "another row takes over": (["30", "12"], ("changed", "EXACT", "FUZZY", 3.0, 1.0)),
    "one row lost and one gained": (
        ["30", "40"],
        ("changed", "EXACT", "EXACT", 3.0, 4.0),
    ),
    "never placed": (["99", None, ""], None),
    None: (["20"], None),
}


def create_addresses_df(spark, longitudes: dict):
    points = [
        point(house, f"POINT ({longitude} 1)")
        for house, longitude in longitudes.items()
    ]
    return to_silver_addresses(
        spark.createDataFrame([*points, point(None), {}], schemas.ADDRESS_POINT)
    )


def create_silver_tickets_df(spark, count: int, number: str, street: str, house: str):
    """Build silver tickets whose summons number, street and house number are SQL expressions over ``id``."""
    return (
        spark.range(1, count + 1)
        .selectExpr(number, street, house, "'BRONX'", "'OFFICER'")
        .toDF(*MATCH_INPUT_COLUMNS)
    )


def measure_location_changes_shuffle_bytes(tickets_df, old_df) -> int:
    new_df = old_df.withColumn("latitude", F.col("latitude") / 2)
    return measure_shuffle_bytes(
        old_df.sparkSession,
        lambda: find_location_changes(tickets_df, old_df, new_df).collect(),
    )


@pytest.mark.parametrize("settings", [{}, LARGE_DATA_CONF])
def test_ticket_is_reported_only_when_best_match_changes(spark, settings):
    rows = [
        ticket(number, house)
        for number, (houses, _) in TICKETS.items()
        for house in houses
    ]
    with configured(spark, settings):
        tickets_df = to_silver_tickets(
            spark.createDataFrame([*rows, {}], schemas.TICKET)
        )
        changes_df = find_location_changes(
            tickets_df, create_addresses_df(spark, OLD), create_addresses_df(spark, NEW)
        )
        expected = [
            (number, *change) for number, (_, change) in TICKETS.items() if change
        ]
        assert_same_rows(changes_df.drop("old_latitude", "new_latitude"), expected)


def test_empty_address_table_matches_no_tickets(spark):
    tickets_df = create_silver_tickets_df(
        spark, 3, "string(id)", "'ELM ST'", "string(10 * id)"
    )
    addresses_df = make_street_addresses(spark, 2)
    empty_df = addresses_df.filter("latitude > 1")
    assert_same_rows(
        find_location_changes(tickets_df, addresses_df, empty_df).select("effect"),
        [("lost",)] * 2,
    )
    assert_same_rows(
        find_location_changes(tickets_df, empty_df, addresses_df).select("effect"),
        [("gained",)] * 2,
    )
    assert find_location_changes(tickets_df, empty_df, empty_df).isEmpty()


def test_tickets_unmatched_in_both_tables_are_not_shuffled(spark):
    tickets_df = create_silver_tickets_df(
        spark, 20_000, "md5(string(id))", "'ELM ST'", "string(id)"
    )
    baseline_bytes = measure_shuffle_bytes(
        spark, tickets_df.repartition("summons_number").collect
    )
    assert (
        measure_location_changes_shuffle_bytes(
            tickets_df, make_street_addresses(spark, 10)
        )
        < baseline_bytes / 10
    )


def test_old_and_new_matches_are_combined_without_extra_shuffle(spark):
    addresses_df = make_street_addresses(spark, 20_000)
    baseline_bytes = 2 * measure_shuffle_bytes(
        spark, addresses_df.repartition(*ADDRESS_KEYS).collect
    )
    assert (
        measure_location_changes_shuffle_bytes(
            create_silver_tickets_df(spark, 1, "'1'", "'ELM ST'", "'10'"), addresses_df
        )
        < 3 * baseline_bytes
    )
