"""Test that sketch- and sample-based estimates stay within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F

from kerbpin.catalog import load_sql
from kerbpin.operators.estimates import (
    distinct_coverage,
    frequent_streets,
    sampled_match_rate,
)
from kerbpin.plans.bronze.checks import join_input_samples
from kerbpin.plans.insights import estimates
from kerbpin.sources.tables import read_tickets, source_row_id
from tests.made_up import point, write_tables
from tests.support import assert_same_rows, create_duckdb_connection


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_small_distinct_counts_are_exact(spark, folder):
    exact_sql = """
        SELECT violation_county, count(*), count(DISTINCT summons_number),
            count(DISTINCT (house_number, street_name)) FILTER (house_number <> '' AND street_name <> '')
        FROM tickets GROUP BY ALL
    """
    assert_same_rows(
        estimates.approx_distinct_coverage(spark, folder),
        create_duckdb_connection(folder).sql(exact_sql).fetchall(),
    )


def test_large_distinct_counts_are_within_tolerance_and_independent_of_partitioning(
    spark,
):
    def estimate_counts(num_partitions: int):
        tickets_df = spark.range(0, 300_000, 1, num_partitions).selectExpr(
            "'K' AS violation_county",
            "string(id) AS summons_number",
            "string(id % 100000) AS house_number",
            "'ELM ST' AS street_name",
        )
        return distinct_coverage(tickets_df).first()

    assert estimate_counts(1) == estimate_counts(7)
    assert estimate_counts(3)[2:] == pytest.approx((300_000, 100_000), rel=0.03)


def test_frequent_streets(spark, folder):
    streets = (
        create_duckdb_connection(folder)
        .sql("SELECT street_name FROM tickets WHERE street_name IS NOT NULL")
        .fetchall()
    )
    counts = Counter(street for (street,) in streets)
    expected = [
        (street, n, len(streets))
        for street, n in counts.items()
        if n >= 0.0015 * len(streets)
    ]
    assert_same_rows(estimates.approx_frequent_streets(spark, folder), expected)


def test_frequent_streets_respect_frequency_thresholds(spark):
    street_expr = "if(id < 100000, 'HOT', if(id < 100600, 'BUSY', if(id < 100899, 'CALM', string(id))))"
    tickets_df = spark.range(0, 300_000, 1, 5).selectExpr(
        f"{street_expr} AS street_name"
    )
    assert_same_rows(
        frequent_streets(tickets_df),
        [("HOT", 100_000, 300_000), ("BUSY", 600, 300_000)],
    )


def test_large_borough_is_sampled_uniformly_despite_duplicate_rows(spark):
    tickets_df = spark.range(300_000).selectExpr(
        "id",
        "if(id < 100000, '12', string(id)) AS house_number",
        "'ELM ST' AS street_name",
        "'K' AS violation_county",
        "'21' AS violation_code",
    )
    addresses_df = spark.createDataFrame(
        [("ELM ST", "12", "BROOKLYN", -73.9)],
        "st_name string, h_num_addr string, boro_name string, longitude double",
    )
    estimate = sampled_match_rate(tickets_df, addresses_df, F.col("id")).first()
    assert estimate.ticket_rows == 300_000
    assert 18_000 < estimate.sample_rows <= 20_000
    assert estimate.match_percent == pytest.approx(100 / 3, abs=2)
    assert (
        sampled_match_rate(tickets_df.repartition(3), addresses_df, F.col("id")).first()
        == estimate
    )


def test_partitions_with_identical_file_names_are_sampled_uniformly(spark, tmp_path):
    daily_tickets_df = spark.range(0, 60_000, 1, 1).selectExpr(
        "id DIV 300 AS day",
        "if(id % 300 < 100, '12', '99') AS house_number",
        "'E 10 ST' AS street_name",
        "'K' AS violation_county",
    )
    daily_tickets_df.write.partitionBy("day").parquet(str(tmp_path / "tickets.parquet"))
    input_dir = write_tables(tmp_path, address_points=[point("12")])
    assert (
        read_tickets(spark, input_dir)
        .select(source_row_id(spark, input_dir))
        .distinct()
        .count()
        == 60_000
    )
    estimate = estimates.approx_match_rate(spark, input_dir).first()
    assert estimate.ticket_rows == 60_000 and estimate.sample_rows <= 20_000
    assert estimate.match_percent == pytest.approx(100 / 3, abs=2)


def test_arrival_delay_quantiles(spark, folder):
    exact_sql = rf"""
        SELECT issuing_agency, list(delay ORDER BY delay)
        FROM (
            SELECT issuing_agency,
                try_strptime(issue_date[:10] || violation_time || 'M', '%Y-%m-%d%I%M%p') AS issued,
                date_diff('minute', issued, msg_time) AS delay
            FROM ({load_sql("decoded_messages")})
            WHERE regexp_matches(issue_date, '^\d{{4}}-\d\d-\d\d') AND issue_date >= '0001'
                AND regexp_full_match(violation_time, '(0[1-9]|1[0-2])[0-5]\d[AP]')
        )
        WHERE delay IS NOT NULL GROUP BY ALL
    """
    delays = dict(create_duckdb_connection(folder).sql(exact_sql).fetchall())
    rows = estimates.approx_arrival_delay(spark, folder).collect()
    assert {row.issuing_agency: row.message_count for row in rows} == {
        a: len(d) for a, d in delays.items()
    }
    for agency, count, *quantiles in rows:
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert value in delays[agency]
            assert bisect_left(delays[agency], value) <= (probability + 0.005) * count
            assert bisect_right(delays[agency], value) >= (probability - 0.005) * count


def test_input_samples_are_subsets_of_source_tables(spark, folder):
    samples = join_input_samples(spark, folder).collect()
    join_sides = {
        "address": (
            200,
            "SELECT full_street_name, house_number, boroughcode::VARCHAR FROM address_points",
        ),
        "ticket": (
            100,
            "SELECT street_name, house_number, violation_county FROM tickets",
        ),
    }
    for side, (sample_size, query) in join_sides.items():
        source_counts = Counter(create_duckdb_connection(folder).sql(query).fetchall())
        sample_counts = Counter(sample[1:] for sample in samples if sample.side == side)
        assert sample_counts.total() == min(sample_size, source_counts.total())
        assert sample_counts <= source_counts
