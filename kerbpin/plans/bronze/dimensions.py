"""Jobs that load and maintain the address and violation code dimensions."""

from pyspark.sql import DataFrame, SparkSession

from kerbpin.lake import Lake
from kerbpin.operators import addresses
from kerbpin.operators.violations import cast_violation_codes
from kerbpin.sinks.reports import print_full_report, print_schema_and_sample
from kerbpin.sources.address_export import read_address_export
from kerbpin.sources.tables import (
    read_address_points,
    read_shape_records,
    read_violation_sheet,
)


def bronze_address_ingest(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the address CSV export into the typed table ``address_points``."""
    export = read_address_export(spark, input_dir)
    stored = Lake(spark, output_dir).table("address_points").overwrite(export)
    print_schema_and_sample("Bronze addresses", stored)
    return stored


def address_dimension_build(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build ``address_dimension`` from the CSV export: house number, base street name, borough, coordinates."""
    export = read_address_export(spark, input_dir)
    print_schema_and_sample("Address export", export)
    return (
        Lake(spark, output_dir)
        .table("address_dimension")
        .overwrite(addresses.address_dimension(export))
    )


def address_shapes_import(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    file_count: int = 50,
) -> DataFrame:
    """Import the points from all shapefiles into ``shape_addresses``, written as ``file_count`` files.

    Files with non-point geometries are skipped entirely. ``shape_file_outcomes`` records each file's status.
    """
    lake = Lake(spark, output_dir)
    records = read_shape_records(spark, input_dir)
    stored = lake.table("shape_addresses").overwrite(
        addresses.import_shapes(records).repartition(file_count)
    )
    outcomes = lake.table("shape_file_outcomes").overwrite(
        addresses.shape_file_outcomes(records, stored)
    )
    print_full_report(
        "Map files, the failed ones first", outcomes.orderBy("outcome", "source_file")
    )
    return stored


def address_refresh_changes(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the address points that the CSV export would add, remove or change."""
    return addresses.find_changed_points(
        read_address_points(spark, input_dir), read_address_export(spark, input_dir)
    )


def address_sources_merge(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the address table and shapefiles by ID into ``merged_addresses``, preferring rows with coordinates."""
    shapes = addresses.import_shapes(read_shape_records(spark, input_dir))
    merged = addresses.merge_sources(read_address_points(spark, input_dir), shapes)
    return Lake(spark, output_dir).table("merged_addresses").overwrite(merged)


def violation_codes_load(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the violation code sheet into the typed table ``violation_code_dimension``."""
    typed_codes = cast_violation_codes(read_violation_sheet(spark, input_dir))
    stored = (
        Lake(spark, output_dir).table("violation_code_dimension").overwrite(typed_codes)
    )
    print_schema_and_sample("Violation codes", stored)
    return stored
