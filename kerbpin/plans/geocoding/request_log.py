"""Jobs that use the geocoder request log to backfill the cache and tune request limits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbpin.lake import Lake
from kerbpin.lineage import checkpoint_with_metrics, staged
from kerbpin.operators.geocoder_log import (
    attempt_distribution,
    classify_requests,
    summarize_outcomes,
    with_latest_responses,
)
from kerbpin.operators.geocoding import flatten_coords, pending_addresses
from kerbpin.operators.geocoding_service import HIT, MISS
from kerbpin.plans.geocoding.store import CacheStore
from kerbpin.schemas import RAW_ADDRESS
from kerbpin.settings import get_setting
from kerbpin.sources.tables import read_geocoder_log, read_tickets


def geocode_cache_backfill(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill ``geo_cache`` with logged responses for uncached addresses, without sending new requests.

    The latest response is used regardless of latency. Errors are never cached as misses: those
    addresses are marked ``failed`` and remain pending, as do ``unasked`` addresses.
    """
    cache = CacheStore(Lake(spark, output_dir), input_dir)
    pending = pending_addresses(read_tickets(spark, input_dir), cache.entries())
    requests = classify_requests(read_geocoder_log(spark, input_dir))
    is_resolved = F.col("status").isin(HIT, MISS)
    outcomes, metrics = checkpoint_with_metrics(
        with_latest_responses(pending, requests), answers=F.count_if(is_resolved)
    )
    if metrics["answers"]:
        cache.add(outcomes.filter(is_resolved))
    columns = [
        *RAW_ADDRESS,
        "address_text",
        "ticket_rows",
        "status",
        "lat",
        "lon",
        "requests",
    ]
    return flatten_coords(outcomes).select(*columns)


def geocoder_outcomes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize logged request counts and latency by outcome to help tune the rate limit and timeout.

    ``over_timeout`` counts requests that exceeded the ``geocoder.timeoutSeconds`` setting.
    """
    requests = classify_requests(read_geocoder_log(spark, input_dir)).select(
        "outcome", "delay_ms"
    )
    return summarize_outcomes(
        staged(requests), float(get_setting(spark, "geocoder.timeoutSeconds"))
    )


def geocoder_attempts_needed(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count logged addresses by attempts until their first hit or miss to help tune the retry limit."""
    requests = classify_requests(read_geocoder_log(spark, input_dir)).select(
        "request_id", "address_text", "outcome"
    )
    return attempt_distribution(staged(requests))
