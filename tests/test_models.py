"""Tests that evaluate models on held-out data and on synthetic data with known ground truth."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from kerbpin import schemas
from kerbpin.catalog import load_sql
from kerbpin.functions.geometry import great_circle_metres
from kerbpin.operators.borough_model import predict_boroughs
from kerbpin.operators.places import interpolate_houses, numbered_points
from kerbpin.operators.silver import TICKET_KEYS
from kerbpin.operators.zones import cluster_zones
from kerbpin.plans.gold.tables import recover_unmatched_tickets
from kerbpin.plans.inputs import load_silver_addresses
from kerbpin.plans.insights.models import learn_map_zones, learn_missing_borough
from kerbpin.plans.silver.streets import learn_street_rewrites
from tests.made_up import point, ticket, write_tables
from tests.support import assert_same_rows, create_duckdb_connection


def test_borough_accuracy_meets_street_mode_baseline(spark, sample_dir):
    labelled = create_duckdb_connection(sample_dir).sql(f"""
        WITH labelled AS (
            SELECT *, coalesce(summons_number LIKE '%0', false) AS held_out
            FROM ({load_sql("keyed_tickets")}) WHERE boro_norm <> 'UNKNOWN'
        )
        SELECT street_name, violation_precinct, boro_norm, coalesce(
            mode(boro_norm) FILTER (NOT held_out) OVER (PARTITION BY street_name),
            mode(boro_norm) FILTER (NOT held_out) OVER (PARTITION BY violation_precinct)
        )
        FROM labelled QUALIFY held_out
    """).fetchall()
    predicted = {
        row[:2]: row.predicted_borough
        for row in learn_missing_borough(spark, sample_dir).collect()
    }
    accuracy = np.mean(
        [
            predicted[street, precinct] == label
            for street, precinct, label, _ in labelled
        ]
    )
    assert accuracy >= max(
        0.95, np.mean([baseline == label for _, _, label, baseline in labelled])
    )


def test_predicts_borough_for_every_unlabelled_or_held_out_pair(spark, awkward_dir):
    pairs = create_duckdb_connection(awkward_dir).sql(f"""
        SELECT street_name, violation_precinct, count(*) FROM ({load_sql("keyed_tickets")})
        WHERE boro_norm = 'UNKNOWN' OR summons_number LIKE '%0' GROUP BY ALL
    """).fetchall()
    predictions = learn_missing_borough(spark, awkward_dir).dropna(
        subset="predicted_borough"
    )
    assert_same_rows(predictions.drop("predicted_borough"), pairs)


def test_held_out_labels_do_not_leak_into_training(spark):
    def predict(rows: list[dict]) -> list:
        tickets = spark.createDataFrame(rows, schemas.TICKET)
        predictions = predict_boroughs(tickets, F.col("summons_number").endswith("0"))
        return [row.predicted_borough for row in predictions.collect()]

    held_out = [ticket("10", "1", "Elm Street", "Q")] * 9
    training = [
        ticket("1", "1", "ELM ST", "BX"),
        *[ticket("2", "1", "OAK AVE", "K")] * 2,
    ]
    assert predict(training + held_out) == ["BRONX"]


def test_held_out_houses_are_interpolated_near_true_coordinates(spark, sample_dir):
    addresses = load_silver_addresses(spark, sample_dir)
    is_held_out = F.pmod(F.xxhash64("st_name", "h_num_addr"), F.lit(5)) == 0
    ground_truth = numbered_points(addresses.filter(is_held_out)).withColumnsRenamed(
        {"latitude": "lat", "longitude": "lon"}
    )
    interpolated = interpolate_houses(
        ground_truth, addresses.filter(~is_held_out)
    ).join(ground_truth, TICKET_KEYS)
    error_metres = great_circle_metres("lat", "lon", "latitude", "longitude")
    house_count, median_error = interpolated.agg(
        F.count("*"), F.median(error_metres)
    ).first()
    assert house_count > 100
    assert median_error < 25


def assert_valid_zones(zones: list, locations: list[tuple]) -> None:
    zones = sorted(zones)
    coords = np.array(locations)[:, :2]
    weights = np.array(locations)[:, 2]
    centroids = [(zone.centre_lat, zone.centre_lon) for zone in zones]
    assert [zone.zone_no for zone in zones] == list(
        range(1, min(20, len(locations)) + 1)
    )
    assert centroids == sorted(centroids)

    squared_distances = ((coords[:, None] - np.array(centroids)) ** 2).sum(axis=2)
    for index, zone in enumerate(zones):
        mask = squared_distances.argmin(axis=1) == index
        mean = np.average(coords[mask], axis=0, weights=weights[mask])
        assert zone.ticket_rows == weights[mask].sum()
        assert zone.squared_error == pytest.approx(
            weights[mask] @ squared_distances[mask, index]
        )
        assert np.hypot(*(mean - centroids[index])) <= 0.002

    scaled_coords = (coords - coords.min(axis=0)) / np.maximum(
        np.ptp(coords, axis=0), 1e-300
    )
    cells = np.minimum((scaled_coords * [5, 4]).astype(int), [4, 3]) @ [4, 1]
    grid_error = 0.0
    for mask in (cells == cell for cell in set(cells)):
        mean = np.average(coords[mask], axis=0, weights=weights[mask])
        grid_error += weights[mask] @ ((coords[mask] - mean) ** 2).sum(axis=1)
    assert sum(zone.squared_error for zone in zones) <= grid_error


@pytest.mark.parametrize("fixture", ["sample_dir", "awkward_dir"])
def test_clusters_tickets_into_valid_zones(spark, request, fixture):
    input_dir = request.getfixturevalue(fixture)
    locations = (
        create_duckdb_connection(input_dir)
        .sql(load_sql("rows_per_location"))
        .fetchall()
    )
    assert_valid_zones(learn_map_zones(spark, input_dir).collect(), locations)


@pytest.mark.parametrize(
    ("count", "lon_spread"), [(1, 0.1), (20, 0.1), (21, 0.1), (300, 0.0)]
)
def test_clustering_few_or_collinear_points_is_independent_of_partitioning(
    spark, count, lon_spread
):
    rng = random.Random(count)
    locations = [
        (rng.gauss(40.7, 0.1), rng.gauss(-73.9, lon_spread), rng.choice([1, 500]))
        for _ in range(count)
    ]
    df = spark.createDataFrame(locations, "lat double, lon double, ticket_rows long")
    zones = cluster_zones(df).collect()
    assert_valid_zones(zones, locations)
    assert sorted(cluster_zones(df.repartition(3)).collect()) == sorted(zones)


@pytest.mark.parametrize(
    "job", [learn_map_zones, learn_missing_borough, learn_street_rewrites]
)
def test_models_return_no_rows_for_empty_input(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


def test_predicted_borough_is_null_without_labels(spark, blank_dir):
    assert_same_rows(learn_missing_borough(spark, blank_dir), [(None, None, 2, None)])


def test_learns_and_ranks_rewrite_rules_for_injected_misspellings(spark, tmp_path):
    # Deliberate misspellings, mapped to their ticket counts.
    misspellings = {
        "ELM SREET": 5,
        "ASH SREET": 4,
        "ÉLM ST": 3,
        "OAK AVÉ": 3,
        "ELM ST NEAR PARK": 1,
        "ASH ST NEAR X": 1,
    }
    noise = {"ELN ST": 30, "ELM AVE": 30, "ASH AVE": 30, "": 2, None: 2}
    tickets = [
        ticket("1", "12", street)
        for street, count in {**misspellings, **noise}.items()
        for _ in range(count)
    ]
    input_dir = write_tables(
        tmp_path,
        tickets=[*tickets, ticket("2", "999", "ELM SREET")],
        address_points=[
            point("12", street=street) for street in ("ELM ST", "ASH ST", "OAK AVE")
        ],
    )
    rules = learn_street_rewrites(spark, input_dir).drop(
        "example_street", "example_repair"
    )
    assert [tuple(rule) for rule in rules.collect()] == [
        (1, "word", "SREET", "ST", 2, 10, 9),
        (2, "character", "É", "E", 2, 6, 6),
        (3, "cut", "NEAR", "", 2, 2, 2),
    ]


def test_each_recovery_step_geocodes_an_unmatched_ticket(spark, tmp_path):
    points = [
        point(str(house), f"POINT ({house / 1e5:.5f} 1)", "LINDEN ST")
        for house in (10, 50, 90)
    ]
    tickets = [
        ticket("matched", "10", "LINDEN ST"),
        ticket("matched", "50", "LINDN ST"),
        ticket("typo", "50", "LINDN ST"),
        ticket("no county", "90", "Linden Street", None),
        ticket("camera", None, "NB LINDEN ST @ OAK AVE"),
        ticket("gap", "30", "LINDEN ST"),
        ticket("hopeless", "10", "NOWHERE LN"),
        ticket(None, "50", "LINDN ST"),
    ]
    intersection_point = point("1", "POINT (0.0011 1)", "OAK AVE")
    input_dir = write_tables(
        tmp_path, tickets=tickets, address_points=[*points, intersection_point]
    )
    recovered = recover_unmatched_tickets(spark, input_dir).drop(
        "boro_norm", "st_name_norm", "latitude"
    )
    expected = [
        ("typo", "ADDRESS", False, True, 0.0005),
        ("no county", "ADDRESS", True, False, 0.0009),
        ("camera", "CROSSING", False, False, 0.001),
        ("gap", "INTERPOLATED", False, False, 0.0003),
    ]
    assert_same_rows(recovered, expected)


def test_recovered_streets_match_held_out_street_codes(spark, sample_dir):
    connection = create_duckdb_connection(sample_dir)
    code_by_summons = dict(
        connection.sql("SELECT summons_number, street_code1 FROM tickets").fetchall()
    )
    street_by_code = dict(connection.sql(f"""
        SELECT street_code1, mode([boro_norm, st_name_norm]) FROM ({load_sql("ticket_address_pairs")})
        WHERE match_type = 'EXACT' AND street_code1 <> '0' GROUP BY ALL
    """).fetchall())
    inferred = (
        recover_unmatched_tickets(spark, sample_dir)
        .filter("borough_inferred OR street_repaired")
        .collect()
    )
    labelled = [
        (street_by_code.get(code_by_summons[row.summons_number]), row)
        for row in inferred
    ]
    is_correct = [
        label == [row.boro_norm, row.st_name_norm] for label, row in labelled if label
    ]
    assert len(is_correct) > 500
    assert np.mean(is_correct) > 0.97
