"""Address table maintenance: importing shapefiles, comparing exports and merging sources."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbpin.functions.common import empty_as_null
from kerbpin.functions.geometry import has_coordinates, point_coordinates
from kerbpin.operators.joins import Lookup
from kerbpin.operators.selection import first_per_group


def address_dimension(points: DataFrame) -> DataFrame:
    """Build the address dimension, with standardised column names and coordinates parsed from the geometry."""
    return points.select(
        "house_number",
        "street_name",
        F.col("boroughcode").alias("borough_code"),
        *point_coordinates("the_geom"),
    )


def failed_shape_files(records: DataFrame) -> DataFrame:
    """Return the shapefiles that contain non-point shapes, with the number of such records."""
    non_point_records = records.filter(F.col("geometry.shape_type") != "Point")
    return non_point_records.groupBy("source_file").agg(
        F.count("*").alias("other_shapes")
    )


def import_shapes(records: DataFrame) -> DataFrame:
    """Return the first record per address id in each shapefile, excluding the failed files."""
    valid_records = Lookup(failed_shape_files(records), ["source_file"]).missing(
        records
    )
    deduplicated = first_per_group(
        valid_records, ["source_file", "address_id"], "record_no"
    )
    return deduplicated.select(
        "source_file",
        "address_id",
        "h_no",
        "st_name",
        "borocode",
        F.col("geometry.y").alias("lat"),
        F.col("geometry.x").alias("lon"),
        F.col("created").cast("string"),
        F.col("modified").cast("string"),
    )


def shape_file_outcomes(records: DataFrame, imported: DataFrame) -> DataFrame:
    """Return one row per shapefile with its outcome (imported or failed) and row counts."""
    imported_files = imported.groupBy("source_file").agg(
        F.lit("imported").alias("outcome"), F.count("*").alias("kept_rows")
    )
    failed_files = failed_shape_files(records).withColumn("outcome", F.lit("failed"))
    return imported_files.unionByName(failed_files, allowMissingColumns=True).fillna(0)


def find_changed_points(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the point ids whose set of versions differs between two address tables.

    A version is a distinct combination of house, street, borough and geometry; '' is treated as null.
    """
    text_columns = ["house_number", "full_street_name", "the_geom"]
    combined = old.withColumn("is_new", F.lit(False)).unionByName(
        new.withColumn("is_new", F.lit(True))
    )
    versions = (
        combined.dropna(subset="addresspointid")
        .groupBy(
            "addresspointid",
            "boroughcode",
            *(empty_as_null(name).alias(name) for name in text_columns),
        )
        .agg(
            F.bool_or(~F.col("is_new")).alias("in_old"),
            F.bool_or("is_new").alias("in_new"),
        )
    )
    version_counts = versions.groupBy("addresspointid").agg(
        F.count_if("in_old").alias("old_versions"),
        F.count_if("in_new").alias("new_versions"),
        F.bool_or(F.col("in_old") != F.col("in_new")).alias("differs"),
    )
    change_type = (
        F.when(F.col("old_versions") == 0, "added")
        .when(F.col("new_versions") == 0, "removed")
        .otherwise("changed")
    )
    return version_counts.filter("differs").select(
        "addresspointid",
        change_type.alias("change_type"),
        "old_versions",
        "new_versions",
    )


def merge_sources(points: DataFrame, shapes: DataFrame) -> DataFrame:
    """Merge the address table and the imported shapefiles into one version per address id.

    Versions with coordinates take precedence, then those from the address table.
    """
    from_points = points.select(
        F.col("addresspointid").alias("address_id"),
        "house_number",
        F.col("full_street_name").alias("street_name"),
        *point_coordinates("the_geom"),
        F.lit("points").alias("origin"),
    )
    from_shapes = shapes.select(
        "address_id",
        F.col("h_no").alias("house_number"),
        F.col("st_name").alias("street_name"),
        F.col("lon").alias("longitude"),
        F.col("lat").alias("latitude"),
        F.lit("shapes").alias("origin"),
    )
    versions = from_points.unionByName(from_shapes).dropna(subset="address_id")
    sort_keys = [
        ~has_coordinates(),
        "origin",
        "longitude",
        "latitude",
        "house_number",
        "street_name",
    ]
    return first_per_group(
        versions, ["address_id"], *sort_keys, in_both=F.min("origin") != F.max("origin")
    )
