"""Read the city's address list from its CSV export."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbpin import schemas
from kerbpin.functions.common import (
    ColumnOrName,
    empty_as_null,
    integer_field,
    evaluate_once,
)
from kerbpin.settings import get_setting
from kerbpin.sources.tables import read_table, repartition_input

_FIELDS = schemas.ADDRESS_POINT.fieldNames()
_STRING_SCHEMA = ", ".join(f"{name} string" for name in _FIELDS)
# Extra columns are ignored, but a line that exceeds maxColumns would fail the job.
_CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "maxColumns": "1000000",
}
# from_csv treats the noncharacter U+FFFF as a line separator, so it is escaped during parsing.
_ESCAPES = {"\ufffe": "\ufffe0", "\uffff": "\ufffe1"}


def read_address_export(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the address export as typed address points.

    Reads the CSV files at ``addressExport.path`` if set. Otherwise reads the
    ``address_csv_lines`` table in ``input_dir``, which stores one CSV line per row.
    """
    path = get_setting(spark, "addressExport.path")
    if path:
        return read_export_files(spark, path)
    lines_df = read_table(spark, input_dir, "address_csv_lines", schemas.EXPORT_LINE)
    return parse_export_lines(repartition_input(lines_df))


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Read address points from CSV files that each have a header line."""
    return _cast_columns(
        spark.read.options(**_CSV_OPTIONS).csv(path, schema=_STRING_SCHEMA, header=True)
    )


def parse_export_lines(lines_df: DataFrame) -> DataFrame:
    """Parse numbered CSV lines into address points, skipping headers and blank lines."""
    records_df = lines_df.filter((F.col("line_no") != 1) & (F.trim("line_text") != ""))
    parsed_df = records_df.select(
        evaluate_once(
            F.from_csv(_escape("line_text"), _STRING_SCHEMA, _CSV_OPTIONS)
        ).alias("cells")
    )
    return _cast_columns(
        parsed_df.select(*(_unescape(f"cells.{name}").alias(name) for name in _FIELDS))
    )


def _escape(text: ColumnOrName) -> Column:
    for character, escape in _ESCAPES.items():
        text = F.replace(text, F.lit(character), F.lit(escape))
    return text


def _unescape(text: ColumnOrName) -> Column:
    for character, escape in reversed(_ESCAPES.items()):
        text = F.replace(text, F.lit(escape), F.lit(character))
    return text


def _cast_columns(raw_df: DataFrame) -> DataFrame:
    """Cast each column separately so that a malformed number does not invalidate the whole row."""
    typed_columns = {name: empty_as_null(name) for name in _FIELDS}
    typed_columns["addresspointid"] = integer_field("addresspointid", "bigint")
    typed_columns["boroughcode"] = integer_field("boroughcode", "int")
    return raw_df.withColumns(typed_columns)
