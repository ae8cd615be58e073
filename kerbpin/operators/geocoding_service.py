"""Rate-limited requests to a web geocoding service from multiple workers."""

import http.client
import json
import math
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import astuple, dataclass

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HIT = "hit"
MISS = "miss"
FAILED = "failed"

RESPONSE_SCHEMA = (
    "address_text string, status string, lat double, lon double, attempts int"
)

# Transient HTTP errors: request timeout, too many requests and server errors.
_RETRYABLE_STATUSES = (408, 429, 500, 502, 503, 504)


@dataclass(frozen=True)
class ServicePolicy:
    """Rate limit, timeout and retry settings. The rate limit is shared across all workers."""

    requests_per_second: float = 1.0
    workers: int = 4
    timeout_seconds: float = 5.0
    attempts: int = 3
    requests_per_wave: int = 3600
    first_retry_seconds: float = 1.0
    failures_in_a_row: int = 20

    def __post_init__(self):
        if min(astuple(self)) <= 0:
            raise ValueError(f"Every limit must be positive: {self}")


def request_url(template: str, address_text: Column) -> Column:
    """Substitute the URL-encoded address for ``{address}`` in ``template``."""
    prefix, placeholder, suffix = template.partition("{address}")
    if not placeholder:
        raise ValueError(f"The geocoder URL must contain {{address}}: {template!r}")
    return F.concat(F.lit(prefix), F.url_encode(address_text), F.lit(suffix))


def fetch(url: str, timeout_seconds: float, user_agent: str = "kerbpin") -> bytes:
    """Send a GET request and return the response body."""
    request = urllib.request.Request(url, headers={"User-Agent": user_agent})
    with urllib.request.urlopen(request, timeout=timeout_seconds) as response:
        return response.read()


class RateLimitedClient:
    """A per-worker geocoding client. Retries also count against the worker's share of the rate limit.

    Wall-clock time is divided into single-request slots, assigned to workers round-robin. This needs no
    coordination between workers, and the limit also holds across retried and consecutive tasks.
    """

    def __init__(
        self,
        policy: ServicePolicy,
        worker_id: int,
        fetch_fn: Callable[[str, float], bytes] = fetch,
        clock=time,
    ):
        self._policy = policy
        self._worker = worker_id
        self._send = fetch_fn
        self._clock = clock
        self._not_before = clock.time()
        self._failures = 0

    def ask(self, url: str) -> tuple[str, float | None, float | None, int]:
        """Request ``url`` with retries and return the status, latitude, longitude and attempt count.

        A circuit breaker opens after ``failures_in_a_row`` failures; later requests fail with 0 attempts.
        """
        if self._failures >= self._policy.failures_in_a_row:
            return FAILED, None, None, 0
        for attempt in range(1, self._policy.attempts + 1):
            self._wait_for_turn()
            try:
                lat, lon = _parse_first_coords(
                    self._send(url, self._policy.timeout_seconds)
                )
            except (OSError, http.client.HTTPException, ValueError) as error:
                if not self._back_off(error, attempt):
                    break
            else:
                self._failures = 0
                return MISS if lat is None else HIT, lat, lon, attempt
        self._failures += 1
        return FAILED, None, None, attempt

    def _wait_for_turn(self) -> None:
        rate = self._policy.requests_per_second
        now = self._clock.time()
        earliest_slot = math.ceil(max(now, self._not_before) * rate)
        slot = earliest_slot + (self._worker - earliest_slot) % self._policy.workers
        self._clock.sleep(max(0.0, slot / rate - now))
        self._not_before = (slot + 0.5) / rate

    def _back_off(self, error: Exception, attempt: int) -> bool:
        """Return whether ``error`` is retryable and, if so, delay the next request with exponential backoff."""
        delay = self._policy.first_retry_seconds * 2 ** (attempt - 1)
        if isinstance(error, urllib.error.HTTPError):
            if error.code not in _RETRYABLE_STATUSES:
                return False
            retry_after = error.headers.get("Retry-After", "")
            delay = max(delay, int(retry_after) if retry_after.isdecimal() else 0)
        self._not_before = max(self._not_before, self._clock.time() + delay)
        return True


def _parse_first_coords(body: bytes) -> tuple[float | None, float | None]:
    """The first place in a JSON list like ``[{"lat": "40.7", "lon": "-73.9"}]``."""
    match json.loads(body):
        case []:
            return None, None
        case [
            {
                "lat": str() | float() | int() as lat,
                "lon": str() | float() | int() as lon,
            },
            *_,
        ]:
            if abs(float(lat)) <= 90 and abs(float(lon)) <= 180:
                return float(lat), float(lon)
    raise ValueError("The geocoder's response is not a list of places on Earth.")


def send_geocode_requests(
    requests: DataFrame,
    policy: ServicePolicy,
    fetch_fn: Callable[[str, float], bytes] = fetch,
) -> DataFrame:
    """Return one ``RESPONSE_SCHEMA`` row per input row of ``address_text`` and ``request_url``.

    Every evaluation of the result sends the requests, so materialize it before using it. Keep
    ``spark.speculation`` off, as a speculative task would double that worker's request rate.
    """

    def geocode_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = RateLimitedClient(policy, TaskContext.get().partitionId(), fetch_fn)
        for batch in batches:
            responses = [
                (address, *client.ask(url))
                for address, url in batch.itertuples(index=False)
            ]
            yield pd.DataFrame(
                responses, columns=["address_text", "status", "lat", "lon", "attempts"]
            )

    partitioned = requests.select("address_text", "request_url").repartition(
        policy.workers
    )
    return partitioned.mapInPandas(geocode_partition, RESPONSE_SCHEMA)
