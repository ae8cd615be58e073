"""Read tables from an input directory.

A table ``name`` resolves first to a table stored by an upstream job, so one job's output directory
can be the next job's input. It falls back to the file or directory ``name.parquet``, then to
``name.csv`` for manually maintained sheets, whose header must list the table's columns.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbpin import files, schemas
from kerbpin.lake import StoredTable, empty_frame
from kerbpin.settings import get_setting


class MissingTableError(FileNotFoundError):
    """Raised when a required table is missing from the input directory."""


def read_table(
    spark: SparkSession, input_dir: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read table ``name`` from ``input_dir``, using ``schema`` if given or else the stored schema."""
    reader = spark.read.schema(schema) if schema else spark.read
    path = files.join_path(input_dir, name)
    if stored_paths := StoredTable(spark, path).folders():
        return reader.parquet(*stored_paths)
    if files.exists(spark, f"{path}.parquet"):
        return reader.parquet(f"{path}.parquet")
    if files.exists(spark, f"{path}.csv"):
        return reader.csv(
            f"{path}.csv", header=True, escape='"', multiLine=True, enforceSchema=False
        )
    raise MissingTableError(
        f"The table {name} is missing: expected it at {path}.parquet."
    )


def repartition_input(df: DataFrame) -> DataFrame:
    """Repartition to ``input.partitions`` partitions, if set, ahead of expensive transformations.

    Intended for inputs that consist of a few non-splittable files.
    """
    num_partitions = get_setting(df.sparkSession, "input.partitions")
    return df.repartition(int(num_partitions)) if num_partitions else df


def source_row_id(spark: SparkSession, input_dir: str) -> Column:
    """Build a unique row ID for a Parquet table that is independent of where ``input_dir`` is located."""
    depth = len(re.split("/+", files.qualify_path(spark, input_dir).rstrip("/")))
    relative_path = F.regexp_replace(
        "_metadata.file_path", f"^([^/]+/+){{{depth}}}", ""
    )
    return F.struct(relative_path, "_metadata.row_index")


def read_tickets(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the bronze tickets. Columns missing from the files are null."""
    return read_table(spark, input_dir, "tickets", schemas.TICKET)


def read_address_points(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the bronze address table, which has one row per entrance."""
    return read_table(spark, input_dir, "address_points", schemas.ADDRESS_POINT)


def read_shape_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the address list's shapefile records."""
    return read_table(spark, input_dir, "address_shapes", schemas.SHAPE_RECORD)


def read_gazetteer(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the gazetteer, a flat list of addresses with coordinates."""
    return read_table(spark, input_dir, "gazetteer", schemas.GAZETTEER)


def read_violation_sheet(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the violation code sheet with its cell values as strings."""
    return read_table(spark, input_dir, "violation_codes", schemas.VIOLATION_SHEET)


def read_geocoder_log(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the log of geocoding service requests and their responses."""
    return read_table(spark, input_dir, "geocoder_responses", schemas.GEOCODER_REQUEST)


def read_geo_cache(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the geocode cache. A missing cache is treated as empty; an unreadable one is an error."""
    try:
        return read_table(spark, input_dir, "geo_cache", schemas.GEO_CACHE)
    except MissingTableError:
        return empty_frame(spark, schemas.GEO_CACHE)
