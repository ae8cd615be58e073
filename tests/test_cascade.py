"""Test address matching edge cases, using a separate street to isolate each case."""

import random

import pytest

from kerbpin import schemas
from kerbpin.functions.houses import MAX_HOUSE_NUMBER
from kerbpin.operators.cascade import (
    AddressMatcher,
    best_addresses,
    count_cascade,
    match_cascade,
    find_nearby_houses,
    explode_counted_rows,
)
from kerbpin.operators.diagnosis import totals_by_match_type
from kerbpin.operators.silver import (
    ADDRESS_KEYS,
    to_silver_addresses,
    to_silver_tickets,
)
from kerbpin.settings import configured
from tests.made_up import make_large_tickets, make_street_addresses, point, ticket
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    measure_shuffle_bytes,
    get_max_partition_rows,
)

WEST = "POINT (-2 1)"
EAST = "POINT (-1 1)"
BAD = "POINT EMPTY"
UNMATCHED = ("NONE", None, None, None)

# Maps each street to its tickets (summons number, house number), address points (house number, geometry)
# and expected gold rows (match type, matched house number, distance, longitude).
CASES = {
    "EXACT": ([("1", "012")], [("12", WEST)], [("EXACT", "12", 0, -2.0)]),
    "TWO POINTS": (
        [("2", "12")],
        [("12", EAST), ("12", WEST), ("12", WEST)],
        [("EXACT", "12", 0, -2.0), ("EXACT", "12", 0, -1.0)],
    ),
    "OTHER SIDE": ([("3", "12")], [("13", WEST)], [UNMATCHED]),
    "NEAR": ([("4", "12")], [("16", WEST)], [("FUZZY", "16", 4, -2.0)]),
    "TOO FAR": ([("5", "12")], [("18", WEST)], [UNMATCHED]),
    "TIE": ([("6", "10")], [("12", WEST), ("8", EAST)], [("FUZZY", "8", 2, -1.0)]),
    "EMPTY HOUSE": ([("7", "N/A")], [("0", WEST)], [("EXACT", "", 0, -2.0)]),
    "ZERO IS NOT NEAR": ([("8", "0")], [("2", WEST)], [UNMATCHED]),
    "NULL HOUSE": ([("9", None)], [(None, WEST)], [UNMATCHED]),
    "NO GEOMETRY": (
        [("10", "12")],
        [("12", BAD), ("14", WEST)],
        [("FUZZY", "12", 0, None)],
    ),
    "MIXED GEOMETRY": (
        [("11", "12")],
        [("12", BAD), ("12", WEST)],
        [("EXACT", "12", 0, -2.0), ("FUZZY", "12", 0, -2.0)],
    ),
    "HUGE HOUSE": ([("12", "2147483649")], [("2147483647", WEST)], [UNMATCHED]),
    "REPEATED NUMBER": (
        [("13", "12"), ("13", "12"), ("13", "90")],
        [("14", WEST)],
        [("FUZZY", "14", 2, -2.0)],
    ),
    "NULL NUMBERS": (
        [(None, "12"), (None, "12")],
        [("14", WEST)],
        [("FUZZY", "14", 2, -2.0), UNMATCHED, UNMATCHED],
    ),
    "LEFT OVER TWICE": (
        [("14", "")],
        [("", "POINT (- 1)"), ("", "POINT (- 2)")],
        [UNMATCHED, UNMATCHED],
    ),
}


@pytest.fixture(scope="module")
def silver(spark):
    tickets = [
        ticket(*row, street) for street, (rows, _, _) in CASES.items() for row in rows
    ]
    points = [
        point(*row, street) for street, (_, rows, _) in CASES.items() for row in rows
    ]
    return (
        to_silver_tickets(spark.createDataFrame(tickets, schemas.TICKET)),
        to_silver_addresses(spark.createDataFrame(points, schemas.ADDRESS_POINT)),
    )


@pytest.fixture(scope="module")
def gold(silver):
    return match_cascade(*silver).collect()


def outcome(row) -> tuple:
    return row.match_type, row.h_num_addr, row.house_dist, row.longitude


@pytest.mark.parametrize("street", CASES)
def test_cascade(gold, street):
    assert_same_rows(
        [outcome(row) for row in gold if row.street_name == street], CASES[street][2]
    )


def test_gold_rows_keep_all_ticket_columns(gold):
    assert set(schemas.TICKET_COLUMNS) < set(gold[0].asDict())


def test_best_per_ticket_returns_one_row_per_summons_and_skips_null_coordinates(silver):
    tickets_df, addresses_df = silver
    best_matches = AddressMatcher(addresses_df).best_per_ticket(tickets_df).collect()
    outcome_by_street = {row.st_name_norm: outcome(row) for row in best_matches}
    assert sorted(int(row.summons_number) for row in best_matches) == list(range(1, 15))
    assert (
        outcome_by_street["TWO POINTS"]
        == outcome_by_street["MIXED GEOMETRY"]
        == ("EXACT", "12", 0, -2.0)
    )
    assert outcome_by_street["NO GEOMETRY"] == ("FUZZY", "14", 2, -2.0)
    assert outcome_by_street["LEFT OVER TWICE"] == UNMATCHED


def test_wider_search_range_preserves_house_number_parity(silver):
    streets = {
        row.st_name_norm for row in find_nearby_houses(*silver, reach=7).collect()
    }
    assert "TOO FAR" in streets
    assert "OTHER SIDE" not in streets


def test_cascade_counts_match_gold_rows(silver, gold):
    exploded_df = explode_counted_rows(count_cascade(*silver)).select(
        "street_name", "match_type"
    )
    assert_same_rows(exploded_df, [(row.street_name, row.match_type) for row in gold])


def test_totals_avoid_join_explosion_on_hot_key(spark):
    key_exprs = [
        "'ELM ST' AS st_name_norm",
        "'1' AS h_num_norm",
        "'BRONX' AS boro_norm",
    ]
    tickets_df = spark.range(100_000).selectExpr(
        "string(id) AS summons_number", *key_exprs, "'OFFICER' AS issuer_type"
    )
    addresses_df = (
        spark.range(100_000)
        .selectExpr(*key_exprs, "id / 1e6", "1e0")
        .toDF(*ADDRESS_KEYS, "longitude", "latitude")
    )
    assert_same_rows(
        totals_by_match_type(count_cascade(tickets_df, addresses_df)),
        [("EXACT", 10**10, 10**10, 100_000)],
    )


@pytest.mark.parametrize("reach", [0, 4, 7, 600])
def test_best_addresses_match_brute_force(spark, reach):
    house_numbers = [
        *random.Random(0).sample(range(1, 2100), 500),
        MAX_HOUSE_NUMBER - 2,
        MAX_HOUSE_NUMBER,
    ]
    invalid_numbers = [None, "", str(MAX_HOUSE_NUMBER + 2)]
    streets = ["ELM ST", None]
    rows = [
        (street, house, "BRONX", -1.0, 1.0)
        for street in streets
        for house in (*map(str, house_numbers), *invalid_numbers)
    ]
    addresses_df = spark.createDataFrame(
        rows * 2, [*ADDRESS_KEYS, "longitude", "latitude"]
    )

    candidates_by_key = {}
    for house in house_numbers:
        for key in range(
            max(house - reach, 1), min(house + reach, MAX_HOUSE_NUMBER) + 1
        ):
            if key % 2 == house % 2:
                candidates_by_key.setdefault(key, []).append((abs(key - house), house))
    expected = [
        (str(key), min(candidates)[0], str(min(candidates)[1]))
        for key, candidates in candidates_by_key.items()
    ]
    expected += [(key, 0, key) for key in invalid_numbers]
    best_df = best_addresses(addresses_df, reach).select(
        "st_name_norm", "h_num_norm", "house_dist", "h_num_addr"
    )
    assert_same_rows(
        best_df, [(street, *row) for street in streets for row in expected]
    )


def test_address_is_not_shuffled_once_per_matching_key(spark):
    addresses_df = make_street_addresses(spark, 20_000)
    baseline_bytes = measure_shuffle_bytes(
        spark, addresses_df.repartition(*ADDRESS_KEYS).collect
    )
    assert (
        measure_shuffle_bytes(spark, best_addresses(addresses_df).collect)
        < 3 * baseline_bytes
    )


@pytest.mark.parametrize("merge_small_partitions", ["false", "true"])
def test_long_street_is_split_across_partitions(spark, merge_small_partitions):
    with configured(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": merge_small_partitions}
    ):
        best_df = best_addresses(make_street_addresses(spark, 20_000))
        assert get_max_partition_rows(best_df) < best_df.count() / 4


@pytest.mark.parametrize("settings", [{}, LARGE_DATA_CONF])
def test_fuzzy_matches_are_deduplicated_per_summons_number(spark, settings):
    houses_by_summons = {
        "alone": ["12"],
        "twice": ["12", "12"],
        "near and nearer": ["10", "12"],
        "near and far": ["12", "90", None],
        "exact and near": ["14", "12"],
        "far twice": ["90", "90"],
        None: ["12"],
    }
    tickets = [
        ticket(summons, house)
        for summons, houses in houses_by_summons.items()
        for house in houses
    ]
    fuzzy_match = ("FUZZY", "14", 2, -2.0)
    exact_match = ("EXACT", "14", 0, -2.0)
    expected = [
        (summons, *fuzzy_match)
        for summons in houses_by_summons
        if summons != "far twice"
    ]
    expected += [
        ("exact and near", *exact_match),
        ("far twice", *UNMATCHED),
        ("far twice", *UNMATCHED),
        (None, *UNMATCHED),
    ]
    with configured(spark, settings):
        addresses_df = to_silver_addresses(
            spark.createDataFrame([point("14", WEST)], schemas.ADDRESS_POINT)
        )
        gold_df = match_cascade(
            to_silver_tickets(spark.createDataFrame(tickets, schemas.TICKET)),
            addresses_df,
        )
        assert_same_rows(
            [(row.summons_number, *outcome(row)) for row in gold_df.collect()], expected
        )


def test_tickets_with_unique_summons_numbers_avoid_full_row_shuffle(spark):
    ticket_count, ticket_bytes = 400, 4000
    tickets_df = to_silver_tickets(
        spark.createDataFrame(
            make_large_tickets(ticket_count, ticket_bytes), schemas.TICKET
        )
    )
    points = [point(str(house)) for house in range(1, ticket_count + 6, 5)]
    addresses_df = to_silver_addresses(
        spark.createDataFrame(points, schemas.ADDRESS_POINT)
    )
    gold_rows = []
    assert (
        measure_shuffle_bytes(
            spark,
            lambda: gold_rows.extend(match_cascade(tickets_df, addresses_df).collect()),
        )
        < ticket_count * ticket_bytes / 10
    )
    assert [row.match_type for row in gold_rows].count("FUZZY") == ticket_count * 4 / 5
