"""Jobs that measure the error, in metres, of locations that are estimated rather than looked up."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbpin.lake import Lake
from kerbpin.lineage import checkpoint_frame
from kerbpin.operators import accuracy
from kerbpin.operators.recovery import UnmatchedTickets
from kerbpin.plans.gold import tables
from kerbpin.plans.inputs import load_silver_addresses, keyed_tickets
from kerbpin.sinks.reports import print_report


def street_code_directory(spark: SparkSession, input_dir: str) -> DataFrame:
    """Map each street code to the most frequent official street among its tickets.

    A code is left unmapped if that street accounts for less than 25% of its rows.
    """
    streets = accuracy.infer_streets_by_code(
        keyed_tickets(spark, input_dir), load_silver_addresses(spark, input_dir)
    )
    column_mapping = {
        "street_code1": "street_code",
        "boro_norm": "boro_name",
        "st_name_norm": "st_name",
    }
    return streets.withColumnsRenamed(column_mapping)


def recovery_accuracy_check(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Measure the error of recovered locations against street codes, which recovery does not use.

    Also performs all the work of ``recover_unmatched_tickets``. The reference location is the ticket's
    house number on the coded street if that address is known, otherwise the nearest point on the street.
    """
    unmatched = UnmatchedTickets(
        keyed_tickets(spark, input_dir),
        load_silver_addresses(spark, input_dir),
        "street_code1",
    )
    recovered = tables.store_recovered(Lake(spark, output_dir), unmatched)
    errors = checkpoint_frame(accuracy.recovery_errors(unmatched, recovered))
    totals = errors.groupBy("basis").agg(
        F.count("*").alias("judged"),
        F.count("distance_m").alias("placed"),
        F.count_if(F.col("distance_m") <= 100).alias("within_100_m"),
    )
    print_report("Accuracy of recovered places", totals)
    return errors


def placement_error_backtest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure location estimation error with leave-one-out validation on known addresses.

    The 'near_house' method uses a neighbour two or four house numbers away, and 'street_line' fits a
    straight line through the other addresses on the street.
    """
    return accuracy.placement_errors(
        load_silver_addresses(spark, input_dir)
    ).withColumnRenamed("boro_norm", "boro_name")
