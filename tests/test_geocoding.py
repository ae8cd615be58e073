"""Test the persistent geocoding cache and the live geocoder client without opening network connections."""

import json
from itertools import pairwise
from urllib.error import HTTPError

import pytest
from pyspark.sql import functions as F

from kerbpin import schemas
from kerbpin.lake import Lake
from kerbpin.operators.geocoding import pending_addresses
from kerbpin.operators.geocoding_service import (
    RateLimitedClient,
    ServicePolicy,
    request_url,
)
from kerbpin.plans.geocoding.cache import (
    geocode_cache_repair,
    geocode_cache_update,
    geocode_pending_addresses,
)
from kerbpin.plans.geocoding.documents import publish_cached_documents
from kerbpin.plans.geocoding.service import geocode_remote_service, resolve_pending
from kerbpin.plans.geocoding.store import CacheStore
from kerbpin.settings import configured
from kerbpin.sources.tables import read_geo_cache, read_table, read_tickets
from tests.made_up import address, ticket, write_tables
from tests.support import assert_same_rows, list_files_recursively

# Synthetic response in the geocoding service's format.
SUCCESS_RESPONSE = json.dumps([{"lat": "40.5", "lon": "-73.5"}])


def test_missing_cache_starts_empty_and_stores_misses(spark, tmp_path, output_dir):
    gazetteer_row = {
        **address("12", " e 10 st"),
        "borough": "Brooklyn",
        "latitude": 40.5,
        "longitude": -73.5,
    }
    input_dir = write_tables(
        tmp_path,
        tickets=[ticket("1", "12"), ticket("2", "12"), {}],
        gazetteer=[gazetteer_row],
    )
    assert geocode_pending_addresses(spark, input_dir).count() == 2
    geocode_cache_update(spark, input_dir, output_dir)
    cached_coords = {
        row.house_number: row.coords
        for row in read_geo_cache(spark, output_dir).collect()
    }
    assert cached_coords == {"12": (40.5, -73.5), None: None}


def test_republishing_performs_no_new_lookups(spark, awkward_dir, output_dir):
    first_run_df = publish_cached_documents(spark, awkward_dir, output_dir)
    cache_files = list_files_recursively(f"{output_dir}/geo_cache")
    assert_same_rows(
        publish_cached_documents(spark, awkward_dir, output_dir), first_run_df
    )
    assert (
        geocode_cache_update(spark, awkward_dir, output_dir).filter("is_new").isEmpty()
    )
    assert list_files_recursively(f"{output_dir}/geo_cache") == cache_files
    documents_df = read_table(spark, output_dir, "located_documents")
    assert set(documents_df.columns) == {
        *schemas.TICKET_COLUMNS,
        "doc_id",
        "copy_no",
        "location",
    }
    assert documents_df.count() == first_run_df.count()


def test_repaired_cache_is_written_with_cache_schema(spark, awkward_dir, output_dir):
    repaired_df = geocode_cache_repair(spark, awkward_dir, output_dir)
    cache_df = read_table(spark, output_dir, "geo_cache")
    assert cache_df.schema == schemas.GEO_CACHE
    assert (
        cache_df.filter("coords IS NULL").count()
        == repaired_df.filter("origin = 'miss'").count()
    )


class FakeGeocodingService:
    """Fake service and clock that replays a scripted sequence of responses and exceptions."""

    def __init__(self, *responses):
        self._responses = list(responses)
        self._now = 0.0
        self.asked_at = []
        self.timeouts = set()

    def time(self) -> float:
        return self._now

    def sleep(self, seconds: float) -> None:
        self._now += seconds

    def send(self, url: str, timeout_seconds: float):
        self.asked_at.append(self._now)
        self.timeouts.add(timeout_seconds)
        response = self._responses.pop(0)
        if isinstance(response, Exception):
            raise response
        return response

    def client(self, worker_id: int = 0, **policy_kwargs) -> RateLimitedClient:
        return RateLimitedClient(
            ServicePolicy(**policy_kwargs), worker_id, self.send, clock=self
        )


def make_http_error(status: int, **headers: str) -> HTTPError:
    return HTTPError("url", status, "", headers, None)


def test_per_worker_rate_limit_applies_to_retries():
    service = FakeGeocodingService(SUCCESS_RESPONSE, TimeoutError(), "[]")
    client = service.client(requests_per_second=2, workers=8, timeout_seconds=3)
    assert [client.ask("a"), client.ask("b")] == [
        ("hit", 40.5, -73.5, 1),
        ("miss", None, None, 2),
    ]
    assert [later - earlier for earlier, later in pairwise(service.asked_at)] == [4, 4]
    assert service.timeouts == {3}


def test_retries_back_off_and_respect_retry_after():
    service = FakeGeocodingService(
        make_http_error(503),
        "<html>",
        make_http_error(429, **{"Retry-After": "60"}),
        SUCCESS_RESPONSE,
    )
    assert service.client(requests_per_second=4, workers=1, attempts=4).ask("a") == (
        "hit",
        40.5,
        -73.5,
        4,
    )
    assert [later - earlier for earlier, later in pairwise(service.asked_at)] == [
        1,
        2,
        60,
    ]


def test_workers_respect_global_rate_limit():
    request_times = []
    for worker_id, start_time in enumerate([0.0, 0.0, 0.3, 7.9]):
        service = FakeGeocodingService(*[SUCCESS_RESPONSE, TimeoutError(), "[]"] * 5)
        service.sleep(start_time)
        client = service.client(worker_id)
        for _ in range(10):
            client.ask("a")
        request_times += service.asked_at
    assert min(
        later - earlier for earlier, later in pairwise(sorted(request_times))
    ) == pytest.approx(1)
    assert max(request_times) < len(request_times) + 8


def test_forbidden_requests_are_not_retried_and_trip_circuit_breaker():
    client = FakeGeocodingService(make_http_error(403), make_http_error(403)).client(
        failures_in_a_row=2
    )
    assert [client.ask(url) for url in "abc"] == [
        ("failed", None, None, attempts) for attempts in (1, 1, 0)
    ]


def test_results_received_before_outage_are_cached(spark, tmp_path, output_dir):
    responses = [SUCCESS_RESPONSE] * 3

    def fake_send(url: str, timeout_seconds: float) -> str:
        if not responses:
            raise TimeoutError
        return responses.pop()

    input_dir = write_tables(
        tmp_path, tickets=[ticket("1", str(house)) for house in range(1, 10)]
    )
    cache = CacheStore(Lake(spark, output_dir), input_dir)
    pending_df = pending_addresses(
        read_tickets(spark, input_dir), cache.entries()
    ).withColumn("request_url", F.lit("find"))
    policy = ServicePolicy(
        requests_per_second=1000, workers=1, attempts=1, failures_in_a_row=2
    )
    with pytest.raises(ConnectionError):
        resolve_pending(pending_df, cache, policy, fake_send)
    assert_same_rows(cache.entries().select("coords.lat"), [(40.5,)] * 3)


def test_results_are_cached_in_batches_and_failures_stay_pending(
    spark, tmp_path, output_dir
):
    log_path = tmp_path / "requests.log"
    hit_response = SUCCESS_RESPONSE

    def fake_send(url: str, timeout_seconds: float) -> str:
        with open(log_path, "a") as log_file:
            log_file.write(url + "\n")
        if "SLOW" in url:
            raise TimeoutError
        return hit_response if "ELM" in url else "[]"

    rows = [
        ("1", "ELM & ASH", "ZZ"),
        ("1", "ELM & ASH", None),
        ("2", "OAK", "Q"),
        ("3", "SLOW", "Q"),
        ("", "ELM", "Q"),
    ]
    input_dir = write_tables(tmp_path, tickets=[ticket("1", *row) for row in rows * 2])
    cache = CacheStore(Lake(spark, output_dir), input_dir)
    pending_df = pending_addresses(read_tickets(spark, input_dir), cache.entries())
    pending_df = pending_df.withColumn(
        "request_url", request_url("find?q={address}", F.col("address_text"))
    )
    policy = ServicePolicy(
        requests_per_second=1000, workers=2, attempts=1, requests_per_wave=2
    )

    outcomes_df = resolve_pending(pending_df, cache, policy, fake_send).select(
        "house_number", "status"
    )
    assert_same_rows(
        outcomes_df,
        [
            ("1", "hit"),
            ("1", "hit"),
            ("2", "miss"),
            ("3", "failed"),
            ("", "incomplete"),
        ],
    )
    assert sorted(log_path.read_text().split()) == [
        "find?q=1+ELM+%26+ASH%2C+NY",
        "find?q=2+OAK%2C+Queens",
        "find?q=3+SLOW%2C+Queens",
    ]
    cache_df = cache.entries().select("house_number", "coords.lat")
    assert_same_rows(cache_df, [("1", 40.5), ("1", 40.5), ("2", None), ("", None)])


def test_job_reads_service_settings_from_spark_conf(spark, tmp_path):
    gazetteer_row = {
        **address("12"),
        "borough": "Brooklyn",
        "latitude": 41.0,
        "longitude": -74.0,
    }
    input_dir = write_tables(
        tmp_path, tickets=[ticket("1", "12")], gazetteer=[gazetteer_row]
    )
    assert_same_rows(
        geocode_remote_service(spark, input_dir).select("status", "lat", "attempts"),
        [("hit", 41.0, 0)],
    )
    service_conf = {
        "spark.kerbpin.geocoder.url": 'data:application/json,[{"lat":40.5,"lon":-73.5,"name":"{address}"}]',
        "spark.kerbpin.geocoder.requestsPerSecond": "1000",
    }
    with configured(spark, service_conf):
        assert_same_rows(
            geocode_remote_service(spark, input_dir).select("status", "lat", "lon"),
            [("hit", 40.5, -73.5)],
        )
