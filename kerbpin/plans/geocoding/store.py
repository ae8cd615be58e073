"""Table-backed storage for the geocode cache."""

from pyspark.sql import DataFrame

from kerbpin.lake import Lake, empty_frame
from kerbpin.lineage import checkpoint_with_count
from kerbpin.operators.geocoding import Geocoder, find_uncached_addresses
from kerbpin.operators.joins import Lookup
from kerbpin.schemas import GEO_CACHE, RAW_ADDRESS
from kerbpin.sources.tables import read_geo_cache


class CacheStore:
    """A lake's ``geo_cache`` table, initialized from the cache in ``input_dir`` or empty if there is none.

    New entries are appended, so an interrupted run cannot lose previously stored results.
    """

    def __init__(self, lake: Lake, input_dir: str):
        self._table = lake.table("geo_cache").start_from(
            lambda: read_geo_cache(lake.spark, input_dir)
        )

    def entries(self) -> DataFrame:
        """Return the current cache entries."""
        return self._table.read(GEO_CACHE)

    def add(self, results: DataFrame) -> DataFrame:
        """Append the ``RAW_ADDRESS`` and ``coords`` columns of ``results`` and return the written rows."""
        stored = self._table.append(results.select(*GEO_CACHE.fieldNames()))
        self._table.compact()
        return stored

    def extend(self, tickets: DataFrame, geocoder: Geocoder) -> DataFrame:
        """Geocode and cache the uncached addresses in ``tickets``, returning the new entries.

        If there are no new addresses, the geocoder is not called and nothing is written. For a small
        address set, such as a streaming micro-batch, the cache is scanned without a shuffle.
        """
        addresses = Lookup.of_keys(tickets, RAW_ADDRESS, match_nulls=True)
        cached_entries = (
            addresses.inner(self.entries())
            if addresses.is_broadcast
            else self.entries()
        )
        pending, pending_count = checkpoint_with_count(
            find_uncached_addresses(addresses.table, cached_entries)
        )
        return (
            self.add(geocoder(pending))
            if pending_count
            else empty_frame(self._table.spark, GEO_CACHE)
        )
