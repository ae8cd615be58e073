"""Test the geocoder request log jobs. All responses are synthetic, and some are deliberately malformed."""

import pytest

from kerbpin.operators.geocoder_log import classify_requests
from kerbpin.operators.geocoding_service import RateLimitedClient, ServicePolicy
from kerbpin.plans.geocoding.request_log import (
    geocode_cache_backfill,
    geocoder_attempts_needed,
    geocoder_outcomes,
)
from kerbpin.settings import configured
from kerbpin.sources.tables import read_geo_cache, read_geocoder_log
from tests.made_up import BODIES_BY_OUTCOME, make_request_log, ticket, write_tables
from tests.support import LARGE_DATA_CONF, assert_same_rows, list_files_recursively

HERE = '[{"lat":"40.7","lon":"-73.9"}]'
THERE = '[{"lat":"40.8","lon":"-73.8"}]'


def text(house_number: int) -> str:
    return f"{house_number} E 10 ST, Brooklyn"


@pytest.fixture(scope="module")
def logged_dir(tmp_path_factory) -> str:
    log_rows = make_request_log(
        *(
            (text(1), 429, 10, "{}"),
            (text(1), 200, 100, HERE),
            (text(1), 200, 9000, THERE),
            (text(1), 503, 20, ""),
        ),
        (text(2), 200, 5000, "[]"),
        *((text(3), 500, 40, "[]"), (text(3), None, None, None)),
        *((text(4).upper(), 200, 0, HERE), (None, 200, 300, HERE)),
    )
    tickets = [ticket(None, house) for house in ("1", "1", "2", "3", "4", None)]
    return write_tables(
        tmp_path_factory.mktemp("logged"), tickets=tickets, geocoder_responses=log_rows
    )


def test_log_classifier_and_live_client_parse_responses_consistently(spark, tmp_path):
    cases = [
        (outcome, body)
        for outcome, bodies in BODIES_BY_OUTCOME.items()
        for body in bodies
    ]
    input_dir = write_tables(
        tmp_path,
        geocoder_responses=make_request_log(
            *((body, 200, 1, body) for _, body in cases)
        ),
    )
    classified_df = classify_requests(read_geocoder_log(spark, input_dir)).select(
        "address_text", "outcome", "coords.*"
    )
    coords_by_outcome = {
        "hit": (40.7, -73.9),
        "miss": (None, None),
        "unreadable": (None, None),
    }
    assert_same_rows(
        classified_df,
        [(body, outcome, *coords_by_outcome[outcome]) for outcome, body in cases],
    )

    policy = ServicePolicy(requests_per_second=1000, workers=1, attempts=1)
    for outcome, body in cases:
        result = RateLimitedClient(policy, 0, lambda url, timeout: url.encode()).ask(
            body
        )
        assert result == (
            outcome.replace("unreadable", "failed"),
            *coords_by_outcome[outcome],
            1,
        ), body


@pytest.mark.parametrize("settings", [{}, LARGE_DATA_CONF])
def test_backfill_caches_latest_results_and_leaves_failures_pending(
    spark, logged_dir, output_dir, settings
):
    def run_backfill() -> list:
        with configured(spark, settings):
            outcomes_df = geocode_cache_backfill(spark, logged_dir, output_dir)
            return outcomes_df.select(
                "house_number", "ticket_rows", "status", "lat", "requests"
            ).collect()

    pending_rows = [
        ("3", 1, "failed", None, 2),
        ("4", 1, "unasked", None, 0),
        (None, 1, "unasked", None, 0),
    ]
    assert_same_rows(
        run_backfill(),
        [("1", 2, "hit", 40.8, 4), ("2", 1, "miss", None, 1), *pending_rows],
    )
    assert_same_rows(
        read_geo_cache(spark, output_dir).select("house_number", "coords.lat"),
        [("1", 40.8), ("2", None)],
    )

    files_before_rerun = list_files_recursively(output_dir)
    assert_same_rows(run_backfill(), pending_rows)
    assert list_files_recursively(output_dir) == files_before_rerun


def test_outcomes_report_percentages_and_latencies(spark, logged_dir):
    expected = [
        ("hit", 4, 400 / 9, 1, 100, 9000),
        ("miss", 1, 100 / 9, 0, 5000, 5000),
        ("rate_limited", 1, 100 / 9, 0, 10, 10),
        ("server_error", 2, 200 / 9, 0, 20, 40),
        ("no_reply", 1, 100 / 9, 0, None, None),
    ]
    assert_same_rows(geocoder_outcomes(spark, logged_dir), expected)


def test_attempt_count_stops_at_first_successful_response(spark, logged_dir):
    assert_same_rows(
        geocoder_attempts_needed(spark, logged_dir), [(1, 2, 0), (2, 1, 1)]
    )


@pytest.mark.parametrize(
    "job", [geocode_cache_backfill, geocoder_outcomes, geocoder_attempts_needed]
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
