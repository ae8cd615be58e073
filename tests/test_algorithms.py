"""Compare nearest-neighbour search, connected components and typo search with brute-force results."""

import math
import random
from collections import defaultdict

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kerbpin.operators.components import connected_components, partition_edges_by_node
from kerbpin.operators.nearest import nearest_points
from kerbpin.operators.typos import candidate_pairs, suggest_streets
from kerbpin.settings import configured
from tests.support import (
    assert_same_rows,
    measure_shuffle_bytes,
    get_max_partition_rows,
)


def haversine_metres(a: tuple, b: tuple) -> float:
    (lat_a, lon_a), (lat_b, lon_b) = (map(math.radians, coords) for coords in (a, b))
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return (
        2
        * 6_371_000
        * math.asin(math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lon_term))
    )


def generate_coordinates(rng: random.Random, count: int) -> list[tuple[float, float]]:
    """Generate coordinates in a dense cluster, in nearby streets, across the date line and near a pole."""
    cluster = [
        (rng.gauss(40.7, 0.00002), rng.gauss(-73.9, 0.00002)) for _ in range(count)
    ]
    streets = [(rng.gauss(40.7, 0.003), rng.gauss(-73.9, 0.003)) for _ in range(count)]
    date_line = [
        (rng.gauss(5, 0.001), rng.choice([-1, 1]) * rng.uniform(179.9995, 180))
        for _ in range(6)
    ]
    pole = [(rng.uniform(89.9993, 90), rng.uniform(-180, 180)) for _ in range(6)]
    return cluster + streets + date_line + pole


@pytest.mark.parametrize(
    ("max_metres", "points_per_cell"), [(100, 1000), (100, 12), (None, 60)]
)
def test_nearest_points(spark, max_metres, points_per_cell):
    rng = random.Random(5)
    probes = generate_coordinates(rng, 60)
    points = generate_coordinates(rng, 200)
    nearest_pairs = [
        (probe, min(points, key=lambda point: haversine_metres(probe, point)))
        for probe in probes
    ]
    expected = [
        (*probe, *point)
        for probe, point in nearest_pairs
        if haversine_metres(probe, point) <= (max_metres or math.inf)
    ]

    result_df = nearest_points(
        spark.createDataFrame(probes, "lat double, lon double"),
        spark.createDataFrame(points * 2, "latitude double, longitude double"),
        max_metres=max_metres,
        points_per_cell=points_per_cell,
    )
    assert_same_rows(result_df.drop("distance_m"), expected)


def test_equidistant_points_use_tie_break_within_group(spark):
    probes_df = spark.createDataFrame(
        [("a", 0.0, 0.0), ("c", 0.0, 0.0)], "street string, lat double, lon double"
    )
    points_df = spark.createDataFrame(
        [
            ("a", 0.0, 0.0001, 7),
            ("a", 0.0, -0.0001, None),
            ("a", 0.0, -0.0001, 9),
            ("b", 0.0, 0.0, 1),
        ],
        "street string, latitude double, longitude double, id int",
    )
    result_df = nearest_points(
        probes_df, points_df, same=["street"], max_metres=100, tie_break=["id"]
    )
    assert_same_rows(result_df.select("street", "id"), [("a", 7)])


def test_dense_point_search_bounds_shuffle_and_matches_distant_probes(spark):
    rng = random.Random(7)
    coords = [
        (40.7 + rng.uniform(0, 0.003), -73.9 + rng.uniform(0, 0.004))
        for _ in range(8000)
    ]
    distant_probes = [(40.7 - step / 10_000, -73.898) for step in range(1, 13)]
    probes = distant_probes + coords[:4000]
    points = coords[4000:]
    probes_df = spark.createDataFrame(probes, "lat double, lon double")
    points_df = spark.createDataFrame(points, "latitude double, longitude double")
    nearest_by_probe = {}

    def run_search():
        nearest_by_probe.update(
            {
                row[:2]: row[2:4]
                for row in nearest_points(
                    probes_df, points_df, max_metres=100
                ).collect()
            }
        )

    assert measure_shuffle_bytes(spark, run_search) < 800 * len(probes)
    for probe in probes[:100]:
        distance, point = min(
            (haversine_metres(probe, point), point) for point in points
        )
        assert nearest_by_probe.get(probe) == (point if distance <= 100 else None)


def get_component_members(components_df) -> list[list]:
    members = defaultdict(list)
    for node, component in components_df.collect():
        members[component].append(node)
    assert all(component in nodes for component, nodes in members.items())
    return sorted(map(sorted, members.values()))


@pytest.mark.parametrize(
    "settings",
    [
        {},
        {"spark.sql.adaptive.coalescePartitions.enabled": "false"},
        {"spark.sql.adaptive.enabled": "false"},
    ],
)
def test_components_of_chain_star_isolated_edge_and_self_loop(spark, settings):
    chain = [(n, n + 1) for n in range(599)]
    star = [(1000, n) for n in range(1001, 1300)]
    edges_df = spark.createDataFrame(
        [*chain, *star, *star, (2000, 2001), (3000, 3000)], "node long, other long"
    )
    with configured(spark, settings):
        components = get_component_members(connected_components(edges_df))
    assert components == [
        list(range(600)),
        list(range(1000, 1300)),
        [2000, 2001],
        [3000],
    ]


def test_components_compare_string_ids_exactly(spark):
    edges_df = spark.createDataFrame(
        [("a\0b", "x"), ("a\0c", "y"), ("", "y")], "node string, other string"
    )
    assert get_component_members(connected_components(edges_df)) == [
        ["", "a\0c", "y"],
        ["a\0b", "x"],
    ]


def test_components_are_merged_in_bounded_batches(spark):
    chain_df = spark.range(600).select(
        F.col("id").alias("node"), (F.col("id") + 2).alias("other")
    )
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        assert get_component_members(
            connected_components(chain_df, links_at_once=100)
        ) == [[*range(0, 602, 2)], [*range(1, 602, 2)]]


def test_high_degree_node_is_split_without_adaptive_execution(spark):
    star_df = spark.range(1, 8001, 1, 8).select(
        F.lit(0).cast("long").alias("node"), F.col("id").alias("other")
    )
    with configured(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.kerbpin.join.hotKeyRows": "500"},
    ):
        assert get_max_partition_rows(partition_edges_by_node(star_df)) < 6000


def edit_distance(source: str, target: str) -> int:
    costs = list(range(len(target) + 1))
    for i, a in enumerate(source, 1):
        prev_costs, costs = costs, [i]
        for j, b in enumerate(target, 1):
            costs.append(
                min(prev_costs[j] + 1, costs[-1] + 1, prev_costs[j - 1] + (a != b))
            )
    return costs[-1]


def test_typo_search_has_full_recall_at_any_name_length(spark):
    rng = random.Random(3)

    def add_typos(name: str) -> str:
        for _ in range(rng.randint(1, 3)):
            pos = rng.choice([0, len(name), rng.randint(0, len(name))])
            name = (
                name[:pos]
                + rng.choice(["", "A", "É", "7"])
                + name[pos + rng.randint(0, 1) :]
            )
        return name

    def find_best_match(name: str) -> tuple[int, str]:
        same_digit_names = (
            candidate
            for candidate in official
            if candidate.count("7") == name.count("7")
        )
        candidates = (
            candidate
            for candidate in same_digit_names
            if abs(len(candidate) - len(name)) <= 2
        )
        return min(
            ((edit_distance(name, candidate), candidate) for candidate in candidates),
            default=(3, ""),
        )

    lengths = [*range(1, 40), *range(26, 36), 200]
    official = sorted(
        {"".join(rng.choices("AABBÉ ", k=length)) for length in lengths * 2}
    )
    unknown = sorted({add_typos(name) for name in official * 6} - {"", *official})
    expected = [
        (name, *best_match)
        for name in unknown
        if (best_match := find_best_match(name))[0] <= 2
    ]

    def make_streets_df(names: list[str]):
        return spark.createDataFrame(
            [("QUEENS", name) for name in names],
            "boro_norm string, st_name_norm string",
        )

    suggestions_df = suggest_streets(
        make_streets_df(unknown).withColumn("ticket_rows", F.lit(1)),
        make_streets_df(official),
    )
    assert len(expected) > 200
    assert_same_rows(
        suggestions_df.select("st_name_norm", "edit_distance", "suggestion"), expected
    )


def test_candidate_pairs_scale_linearly_for_long_names_with_common_prefix(spark):
    rng = random.Random(4)

    def make_streets_table(count: int) -> pa.Table:
        names = {
            "THE GRAND OLD QUELLMORE " + "".join(rng.choices("ABCDEFG", k=9))
            for _ in range(count)
        }
        return pa.Table.from_pylist(
            [
                {"boro_norm": "QUEENS", "st_name_norm": name, "ticket_rows": 1}
                for name in names
            ]
        )

    unknown = make_streets_table(1600)
    official = make_streets_table(1600)
    half_inputs, full_inputs = (
        [spark.createDataFrame(table[:size]) for table in (unknown, official)]
        for size in (800, 1600)
    )
    pair_counts = [
        candidate_pairs(*inputs).count() for inputs in (half_inputs, full_inputs)
    ]
    assert max(pair_counts) < 10 * len(unknown)

    expected_sql = """
        SELECT u.st_name_norm, o.st_name_norm, levenshtein(u.st_name_norm[25:], o.st_name_norm[25:]) AS edits
        FROM unknown AS u, official AS o WHERE edits <= 2
        QUALIFY row_number() OVER (PARTITION BY u.st_name_norm ORDER BY edits, o.st_name_norm) = 1
    """
    suggestions_df = suggest_streets(*full_inputs).select(
        "st_name_norm", "suggestion", "edit_distance"
    )
    assert_same_rows(suggestions_df, duckdb.sql(expected_sql).fetchall())
