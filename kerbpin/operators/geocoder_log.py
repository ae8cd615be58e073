"""Outcome, latency and retry metrics from a geocoding service's request log.

Each log row has a ``request_id`` (increasing in send order), ``address_text``, ``http_status``,
``delay_ms`` and ``body``. Address texts are only ever aggregated, so heavy skew towards one text is safe.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbpin.functions.common import evaluate_once, percent
from kerbpin.functions.geometry import has_valid_coordinates
from kerbpin.operators.geocoding_service import FAILED, HIT, MISS
from kerbpin.operators.joins import Lookup
from kerbpin.operators.selection import exact_percentiles

NOT_REQUESTED = "unasked"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def classify_requests(request_log: DataFrame) -> DataFrame:
    """Replace each request's status and body with its ``outcome`` and, for a hit, its ``coords``.

    A valid response is a JSON array with status 200: a ``miss`` if it is empty, or a ``hit`` if its
    first place has valid coordinates. Any other body with that status is ``unreadable``. The remaining
    outcomes are ``no_reply``, ``rate_limited``, ``server_error`` and ``refused``.
    """
    # Spark would parse a bare object as a single-element array and ignore trailing content after an array.
    array_body = F.when(F.col("body").rlike(r"(?s)^\s*\[.*\]\s*\z"), F.col("body"))
    parsed = request_log.withColumn(
        "places",
        evaluate_once(
            F.from_json(
                array_body,
                "array<struct<lat string, lon string>>",
                _STRICT_JSON_OPTIONS,
            )
        ),
    )
    lat, lon = (F.get("places", 0)[name].try_cast("double") for name in ("lat", "lon"))
    status = F.col("http_status")
    outcome = (
        F.when(status.isNull(), "no_reply")
        .when(status == 429, "rate_limited")
        .when(status >= 500, "server_error")
        .when(status != 200, "refused")
        .when(F.size("places") == 0, MISS)
        .when(has_valid_coordinates(lat, lon), HIT)
        .otherwise("unreadable")
    )
    coords = F.when(
        F.col("outcome") == HIT, F.struct(lat.alias("lat"), lon.alias("lon"))
    )
    classified = parsed.withColumn("outcome", outcome)
    return classified.select(
        "request_id", "address_text", "delay_ms", "outcome", coords.alias("coords")
    )


def summarize_outcomes(requests: DataFrame, timeout_seconds: float) -> DataFrame:
    """Return the count, percentage and latency statistics of classified ``requests`` per ``outcome``.

    Percentiles are exact. They exclude null and negative delays, and are null if no delays remain.
    """
    over_timeout = F.count_if(F.col("delay_ms") > 1000 * timeout_seconds)
    counts = requests.groupBy("outcome").agg(
        F.count("*").alias("requests"), over_timeout.alias("over_timeout")
    )
    # The unpartitioned window is safe: it has one row per outcome, regardless of log size.
    share = percent("requests", F.sum("requests").over(Window.partitionBy()))
    delays = exact_percentiles(
        requests.filter("delay_ms >= 0"),
        ["outcome"],
        "delay_ms",
        median_ms=50,
        p95_ms=95,
    )
    return counts.select(
        "outcome", "requests", share.alias("percent"), "over_timeout"
    ).join(delays, "outcome", "left")


def attempt_distribution(requests: DataFrame) -> DataFrame:
    """Count the address texts first answered at, or abandoned after, each number of ``attempts``."""
    requests = requests.dropna(subset="address_text")
    first_responses = (
        requests.filter(_is_valid_response())
        .groupBy("address_text")
        .agg(F.min("request_id").alias("first_answer"))
    )
    attempts = (
        Lookup(first_responses, ["address_text"])
        .left(requests)
        .filter("first_answer IS NULL OR request_id <= first_answer")
    )
    attempt_counts = attempts.groupBy("address_text", "first_answer").agg(
        F.count("*").alias("attempts")
    )
    return attempt_counts.groupBy("attempts").agg(
        F.count("first_answer").alias("answered_texts"),
        F.count_if(F.isnull("first_answer")).alias("unanswered_texts"),
    )


def with_latest_responses(addresses: DataFrame, requests: DataFrame) -> DataFrame:
    """Add the latest valid response's ``status`` and ``coords``, and a ``requests`` count, per ``address_text``.

    A later failure does not overwrite a valid response. The status is ``failed`` if all requests failed,
    and ``unasked`` if the text is null or not in the log. Texts are joined on exact string equality.
    """
    latest_response = F.max(
        F.when(_is_valid_response(), F.struct("request_id", "outcome", "coords"))
    )
    per_address = requests.groupBy("address_text").agg(
        latest_response.alias("latest"), F.count("*").alias("requests")
    )
    status = F.coalesce("latest.outcome", F.lit(FAILED))
    responses = per_address.select(
        "address_text", status.alias("status"), "latest.coords", "requests"
    )
    return (
        Lookup(responses, ["address_text"])
        .left(addresses)
        .fillna({"status": NOT_REQUESTED, "requests": 0})
    )


def _is_valid_response() -> Column:
    return F.col("outcome").isin(HIT, MISS)
