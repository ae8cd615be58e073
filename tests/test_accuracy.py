"""Test geocoding accuracy metrics, in metres, on hand-computed cases and the sample data."""

import math
import random
from unittest.mock import Mock

import pytest

from kerbpin.operators import cascade
from kerbpin.operators.selection import exact_percentiles
from kerbpin.plans.gold.accuracy import (
    placement_error_backtest,
    recovery_accuracy_check,
    street_code_directory,
)
from tests.made_up import point, ticket, write_tables
from tests.support import assert_same_rows, parse_console_reports

METRES_PER_STEP = 6_371_000 * math.radians(0.001)


def make_address_point(
    house_number: int, steps_north: int, street: str = "QUELLMORE AVE"
) -> dict:
    return point(str(house_number), f"POINT (-73.9 {40 + steps_north / 1000})", street)


def test_street_code_mapping_requires_25_percent_support(spark, tmp_path):
    streets = {
        "1": ["elm street", "OAK ST", "NO ST", None],
        "2": ["ELM ST", *["NO ST"] * 4],
    }
    streets |= {"3": ["NO ST"], "0": ["ELM ST"]}
    tickets = [
        ticket(None, "1", street, street_code1=code)
        for code, names in streets.items()
        for street in names
    ]
    points = [make_address_point(1, 0, "ELM ST"), make_address_point(1, 0, "OAK ST")]
    input_dir = write_tables(tmp_path, tickets=tickets, address_points=points)
    expected = [
        ("1", "BROOKLYN", "ELM ST", 1, 4),
        ("2", None, None, 1, 5),
        ("3", None, None, 0, 1),
    ]
    assert_same_rows(street_code_directory(spark, input_dir), expected)


def test_held_out_addresses_are_geocoded_from_remaining_addresses(spark, tmp_path):
    points = [
        make_address_point(2, 0),
        make_address_point(4, 1),
        make_address_point(6, 2),
        make_address_point(12, 5),
    ]
    input_dir = write_tables(tmp_path, address_points=points * 2)
    metrics = {
        row.method: row[2:]
        for row in placement_error_backtest(spark, input_dir).collect()
    }
    assert metrics["near_house"] == pytest.approx((4, 3, *[METRES_PER_STEP] * 3))
    assert metrics["street_line"] == pytest.approx((4, 2, 0, 0, 0), abs=1e-6)


def test_recovered_locations_are_validated_against_coded_house_or_street(
    spark, tmp_path, capsys
):
    raw_addresses = {"matched": ("2", "QUELLMORE AVE"), "gap": ("20", "QUELLMORE AVE")}
    raw_addresses |= {"typo": ("2", "QUELMORE AVE"), "lost": ("2", "?")}
    tickets = [
        ticket(number, *address, street_code1="7")
        for number, address in raw_addresses.items()
    ]
    points = [make_address_point(number, number) for number in (2, 30, 60)]
    input_dir = write_tables(
        tmp_path, tickets=[*tickets, ticket("uncoded", "1")], address_points=points
    )
    errors_df = recovery_accuracy_check(spark, input_dir)
    totals = parse_console_reports(capsys.readouterr().out)[
        "Accuracy of recovered places"
    ]
    assert sorted(totals) == [["house", "2", "1", "1"], ["street", "1", "1", "0"]]
    assert {
        row.summons_number: (row.basis, row.distance_m) for row in errors_df.collect()
    } == {
        "typo": ("house", 0),
        "gap": ("street", pytest.approx(10 * METRES_PER_STEP)),
        "lost": ("house", None),
    }


def test_accuracy_check_runs_matching_once_and_skips_partially_matched_tickets(
    spark, tmp_path, monkeypatch
):
    raw_streets = [
        ("partly", "QUELLMORE AVE"),
        ("partly", "QUELMORE AVE"),
        ("typo", "QUELMORE AVE"),
    ]
    tickets = [
        ticket(number, "2", street, street_code1="7") for number, street in raw_streets
    ]
    input_dir = write_tables(
        tmp_path, tickets=tickets, address_points=[make_address_point(2, 0)]
    )
    monkeypatch.setattr(cascade, "best_addresses", Mock(wraps=cascade.best_addresses))
    assert_same_rows(
        recovery_accuracy_check(spark, input_dir), [("typo", "house", -73.9, 40.0, 0.0)]
    )
    assert cascade.best_addresses.call_count == 1


def test_recovery_is_accurate_on_sample_data(spark, sample_dir):
    distances = [
        row.distance_m for row in recovery_accuracy_check(spark, sample_dir).collect()
    ]
    geocoded_distances = [distance for distance in distances if distance is not None]
    n_accurate = sum(distance <= 100 for distance in geocoded_distances)
    assert n_accurate >= 0.5 * len(distances) > 0
    assert n_accurate >= 0.97 * len(geocoded_distances)


def test_percentiles_are_exact_with_ties_zeros_and_dense_bins(spark):
    rng = random.Random(0)
    values = sorted(
        [0.0] * 30 + [7.0] * 40 + [9 + rng.random() / 1e4 for _ in range(131)]
    )
    df = spark.createDataFrame(
        [("many", value) for value in values] + [("one", 3.0)],
        "name string, size double",
    )
    percentiles_df = exact_percentiles(df, ["name"], "size", low=10, tied=25, high=90)
    assert_same_rows(
        percentiles_df,
        [("many", values[20], values[50], values[180]), ("one", 3.0, 3.0, 3.0)],
    )
