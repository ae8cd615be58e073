"""Populate the geocode cache from a remote geocoding service."""

import math
from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbpin.lake import Lake
from kerbpin.lineage import checkpoint_with_count, staged
from kerbpin.operators import geocoding_service
from kerbpin.operators.geocoding import (
    GazetteerGeocoder,
    Geocoder,
    flatten_coords,
    pending_addresses,
)
from kerbpin.operators.geocoding_service import (
    RESPONSE_SCHEMA,
    FAILED,
    HIT,
    MISS,
    ServicePolicy,
)
from kerbpin.operators.joins import Lookup
from kerbpin.plans.geocoding.store import CacheStore
from kerbpin.schemas import RAW_ADDRESS
from kerbpin.settings import get_setting
from kerbpin.sinks.reports import print_report
from kerbpin.sources.tables import read_gazetteer, read_tickets

INCOMPLETE = "incomplete"

_RESULT_COLUMNS = [
    *RAW_ADDRESS,
    "address_text",
    "ticket_rows",
    "status",
    "lat",
    "lon",
    "attempts",
]


def geocode_remote_service(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Geocode every uncached address using the service at ``geocoder.url`` and cache the results.

    If the URL is not set, no requests are sent: addresses are joined to the input ``gazetteer``
    instead, and ``attempts`` is 0 for every address.
    """
    cache = CacheStore(Lake(spark, output_dir), input_dir)
    pending = pending_addresses(read_tickets(spark, input_dir), cache.entries())
    if url := get_setting(spark, "geocoder.url"):
        requests = pending.withColumn(
            "request_url", geocoding_service.request_url(url, F.col("address_text"))
        )
        send_request = partial(
            geocoding_service.fetch, user_agent=get_setting(spark, "geocoder.userAgent")
        )
        outcomes = resolve_pending(
            requests, cache, _get_service_policy(spark), send_request
        )
    else:
        outcomes = _resolve_offline(
            pending, cache, GazetteerGeocoder(read_gazetteer(spark, input_dir))
        )
    print_report("Addresses by outcome", outcomes.groupBy("status").count())
    return outcomes


def _get_service_policy(spark: SparkSession) -> ServicePolicy:
    return ServicePolicy(
        requests_per_second=float(get_setting(spark, "geocoder.requestsPerSecond")),
        workers=int(get_setting(spark, "geocoder.workers")),
        timeout_seconds=float(get_setting(spark, "geocoder.timeoutSeconds")),
        attempts=int(get_setting(spark, "geocoder.attempts")),
        requests_per_wave=int(get_setting(spark, "geocoder.requestsPerWave")),
    )


def _resolve_offline(
    pending: DataFrame, cache: CacheStore, geocoder: Geocoder
) -> DataFrame:
    geocoded, row_count = checkpoint_with_count(geocoder(pending))
    if row_count:
        cache.add(geocoded)
    status = (
        F.when(F.isnull("address_text"), INCOMPLETE)
        .when(F.isnull("coords"), MISS)
        .otherwise(HIT)
    )
    return flatten_coords(
        geocoded.withColumns({"status": status, "attempts": F.lit(0)})
    ).select(*_RESULT_COLUMNS)


def resolve_pending(
    pending: DataFrame,
    cache: CacheStore,
    policy: ServicePolicy,
    send_request: Callable[[str, float], bytes] = geocoding_service.fetch,
) -> DataFrame:
    """Send one request per distinct ``address_text`` and return each address with its result.

    Requests are slow, so results are cached after each batch and an interrupted run repeats at most
    one batch. Incomplete addresses are cached as misses without a request. Failed requests are not
    cached and are retried on the next run. If the service goes down, the results already received
    in the current batch are cached before a ``ConnectionError`` is raised.
    """
    pending, row_count = checkpoint_with_count(pending)
    coords = F.when(F.col("status") == HIT, F.struct("lat", "lon"))
    response_table = Lake(pending.sparkSession).table("answers")
    for batch in _split_into_batches(
        pending.dropna(subset="address_text"),
        math.ceil(row_count / policy.requests_per_wave),
    ):
        requests = batch.groupBy("address_text").agg(
            F.min("request_url").alias("request_url")
        )
        responses = response_table.append(
            geocoding_service.send_geocode_requests(requests, policy, send_request)
        )
        resolved = Lookup(responses.filter(F.col("status") != FAILED), ["address_text"])
        cache.add(resolved.inner(batch).withColumn("coords", coords))
        if not responses.filter(F.col("attempts") == 0).isEmpty():
            raise ConnectionError(
                f"{policy.failures_in_a_row} lookups failed in a row; earlier answers are stored."
            )
        response_table.compact()

    outcomes = (
        Lookup(
            response_table.read(StructType.fromDDL(RESPONSE_SCHEMA)), ["address_text"]
        )
        .left(pending.drop("request_url"))
        .fillna({"status": INCOMPLETE, "attempts": 0})
    )
    incomplete = outcomes.filter(F.col("address_text").isNull())
    if not incomplete.isEmpty():
        cache.add(incomplete.withColumn("coords", coords))
    return outcomes.select(*_RESULT_COLUMNS)


def _split_into_batches(addresses: DataFrame, batch_count: int) -> Iterable[DataFrame]:
    """Hash-partition ``addresses`` by ``address_text`` into ``batch_count`` independently readable batches."""
    if batch_count <= 1:
        return [addresses] * batch_count
    with_batch_ids = addresses.withColumn(
        "wave", F.pmod(F.xxhash64("address_text"), F.lit(batch_count))
    )
    partitioned = staged(with_batch_ids.hint("rebalance", "wave"), "wave")
    return (
        partitioned.filter(F.col("wave") == batch_id) for batch_id in range(batch_count)
    )
