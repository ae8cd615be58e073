"""Library settings: Spark configuration properties under ``spark.kerbpin.``, set with ``--conf``."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

PREFIX = "spark.kerbpin."

DEFAULTS = {
    "input.layer": "bronze",
    "input.partitions": "",
    "index.idOption": "es.mapping.id",
    "join.broadcastBytes": str(128 << 20),
    "join.hotKeyRows": "20000",
    "shuffle.partitionRows": "350000",
    "stream.batchBytes": str(64 << 30),
    "stream.interval": "",
    "table.maxParts": "64",
    "table.keepSuperseded": "128",
    "addressExport.path": "",
    "loadId": "",
    "geocoder.url": "",
    "geocoder.userAgent": "kerbpin",
    "geocoder.requestsPerSecond": "1",
    "geocoder.workers": "4",
    "geocoder.timeoutSeconds": "5",
    "geocoder.attempts": "3",
    "geocoder.requestsPerWave": "3600",
}


def get_setting(spark: SparkSession, name: str) -> str:
    """Return the session's value for a setting in ``DEFAULTS``, or its default if unset."""
    return spark.conf.get(PREFIX + name, DEFAULTS[name])


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply Spark ``settings`` (fully qualified keys), restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@dataclass(frozen=True)
class Connector:
    """Format and options for a Spark data source, such as a Kafka topic or a search index."""

    format: str
    options: dict[str, str]


def get_connector(spark: SparkSession, name: str) -> Connector | None:
    """Return the connector configured by ``<name>.format`` and ``<name>.option.*``, or None if no format is set."""
    source_format = spark.conf.get(f"{PREFIX}{name}.format", "")
    return (
        Connector(source_format, get_settings_by_prefix(spark, f"{name}.option"))
        if source_format
        else None
    )


def get_settings_by_prefix(spark: SparkSession, group: str) -> dict[str, str]:
    """Return the ``<group>.*`` settings with the prefix stripped from their keys."""
    prefix = f"{PREFIX}{group}."
    return {
        key.removeprefix(prefix): value
        for key, value in spark.conf.getAll.items()
        if key.startswith(prefix)
    }
