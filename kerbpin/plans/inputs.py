"""Loaders for the silver and gold inputs that most jobs use.

By default both layers are derived from the bronze tables. When ``input.layer`` is 'silver' or
'gold', jobs read the stored tables up to that layer, and a missing table is an error.
"""

from pyspark.sql import DataFrame, SparkSession

from kerbpin.operators.cascade import AddressMatcher
from kerbpin.operators.silver import to_silver_addresses, to_silver_tickets
from kerbpin.settings import PREFIX, get_setting
from kerbpin.sources.tables import (
    read_address_points,
    read_table,
    read_tickets,
    repartition_input,
)

_LAYERS = ["bronze", "silver", "gold"]


def should_read_stored(spark: SparkSession, layer: str) -> bool:
    """Return whether jobs should read the stored tables of ``layer`` instead of recomputing them."""
    input_layer = get_setting(spark, "input.layer")
    if input_layer not in _LAYERS:
        raise ValueError(
            f"{PREFIX}input.layer must be one of {', '.join(_LAYERS)}, not {input_layer!r}."
        )
    return _LAYERS.index(layer) <= _LAYERS.index(input_layer)


def keyed_tickets(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read or derive the silver tickets from ``input_dir``."""
    if should_read_stored(spark, "silver"):
        return read_table(spark, input_dir, "silver_tickets")
    return to_silver_tickets(repartition_input(read_tickets(spark, input_dir)))


def load_silver_addresses(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read or derive the silver address points from ``input_dir``."""
    if should_read_stored(spark, "silver"):
        return read_table(spark, input_dir, "silver_addresses")
    return to_silver_addresses(read_address_points(spark, input_dir))


def load_best_locations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read or derive the single best location for each ticket in ``input_dir``."""
    if should_read_stored(spark, "gold"):
        return read_table(spark, input_dir, "gold_best")
    return AddressMatcher(load_silver_addresses(spark, input_dir)).best_per_ticket(
        keyed_tickets(spark, input_dir)
    )
