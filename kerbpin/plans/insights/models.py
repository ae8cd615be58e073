"""ML jobs that impute missing ticket and address data and cluster ticket locations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbpin.lineage import checkpoint_frame
from kerbpin.operators.borough_model import held_out_accuracy, predict_boroughs
from kerbpin.operators.geocoding import rows_per_location
from kerbpin.operators.places import interpolate_houses
from kerbpin.operators.zones import cluster_zones
from kerbpin.plans.inputs import load_silver_addresses, keyed_tickets
from kerbpin.sinks.reports import print_report
from kerbpin.sources.tables import read_geo_cache, read_tickets


def learn_missing_borough(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict the borough from street and precinct for tickets with an unknown county.

    Labelled tickets whose summons number ends in 0 are held out to measure accuracy.
    """
    is_held_out = F.col("summons_number").endswith("0")
    predictions = checkpoint_frame(
        predict_boroughs(read_tickets(spark, input_dir), is_held_out)
    )
    print_report("Accuracy on held-out rows", held_out_accuracy(predictions))
    return predictions.drop("held_out_rows", "correct_rows")


def learn_house_positions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit coordinates against house number per street and interpolate houses with no address point."""
    return interpolate_houses(
        keyed_tickets(spark, input_dir), load_silver_addresses(spark, input_dir)
    )


def learn_map_zones(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster the tickets located by the geocode cache into twenty compact zones for the map overview."""
    return cluster_zones(
        rows_per_location(
            read_tickets(spark, input_dir), read_geo_cache(spark, input_dir)
        )
    )
