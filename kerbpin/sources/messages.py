"""Read the ticket topic in batch or streaming mode and decode its JSON messages."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import IntegerType

from kerbpin import files, schemas
from kerbpin.functions.common import has_text, evaluate_once
from kerbpin.settings import Connector, get_connector, get_setting
from kerbpin.sources.tables import read_table, repartition_input

_TABLE = "ticket_messages"
_PARSED = "_parsed"
_CORRUPT_RECORD = "_broken"
_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": _CORRUPT_RECORD,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}
_INTEGER_FIELDS = [
    field.name for field in schemas.TICKET if field.dataType == IntegerType()
]

# Spark's parser reformats numbers (55.00 becomes 55.0) and reads 7 and "7" as the same string. Where that
# could matter, numeric literals are quoted before parsing and prefixed with a marker found in no message.
_MARKER = uuid.uuid4().hex
_IS_MARKED = "_is_marked"
_NEEDS_MARKERS_PATTERN = rf""""(?:\s*:\s*(?:[\[{{]|-0|-?[0-9]+[.eE])|(?:{"|".join(_INTEGER_FIELDS)})"\s*:\s*"|\w*+\\u)"""
_NUMBER_PREFIX_PATTERN = r"""\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)"""
_NUMBER_PATTERN = (
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?)(?=\s*[,}\]])"
)


def read_messages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read all messages from the ``topic`` connector if configured, otherwise from ``input_dir``."""
    topic = get_connector(spark, "topic")
    if topic:
        return _read_from_broker(spark.read, topic)
    return repartition_input(read_table(spark, input_dir, _TABLE, schemas.MESSAGE))


def stream_messages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream the same messages as ``read_messages``, starting from the earliest."""
    topic = get_connector(spark, "topic")
    if topic:
        return _read_from_broker(spark.readStream, topic)
    # The file source rejects a path to a single file, but accepts a glob that matches one.
    stream_df = (
        spark.readStream.schema(schemas.MESSAGE)
        .option("maxBytesPerTrigger", get_setting(spark, "stream.batchBytes"))
        .option("maxFileAge", "36500d")
        .parquet(files.join_path(input_dir, f"{_TABLE}[.]parquet"))
    )
    return repartition_input(stream_df)


def _read_from_broker(
    reader: DataFrameReader | DataStreamReader, topic: Connector
) -> DataFrame:
    options = {"startingOffsets": "earliest", **topic.options}
    records_df = reader.format(topic.format).options(**options).load()
    return records_df.select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").alias("msg_partition"),
        F.col("timestamp").cast("timestamp_ntz").alias("msg_time"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
    )


def message_text() -> Column:
    """Decode ``msg_value`` as UTF-8, substituting the replacement character for invalid bytes."""
    return F.make_valid_utf8(F.col("msg_value").cast("string"))


def decode_tickets(
    messages_df: DataFrame,
    fields: Sequence[str] = schemas.TICKET_COLUMNS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return one row per message with the ``keep`` columns followed by the decoded ticket ``fields``.

    Empty, malformed or non-object JSON messages yield nulls. Integer fields accept only unquoted
    32-bit integers; any other value sets just that field to null.
    """
    return _parse(messages_df, fields).select(*keep, *map(_extract_field, fields))


def validate_messages(messages_df: DataFrame) -> DataFrame:
    """Decode all messages and set a rejection ``reason`` on those that are not valid tickets.

    ``msg_value`` is retained only for rejected messages.
    """
    reason = (
        F.when(F.col("msg_value").isNull() | ~message_text().rlike(r"\S"), "empty")
        .when(
            F.col(_PARSED).isNull() | F.col(_PARSED)[_CORRUPT_RECORD].isNotNull(),
            "not_json_object",
        )
        .when(~has_text(F.trim(_extract_field("summons_number"))), "no_summons_number")
    )
    parsed_df = _parse(messages_df, schemas.TICKET_COLUMNS).withColumn("reason", reason)
    return parsed_df.select(
        *schemas.MESSAGE_ORDER,
        "reason",
        F.when(F.col("reason").isNotNull(), F.col("msg_value")).alias("msg_value"),
        *map(_extract_field, schemas.TICKET_COLUMNS),
    )


def _parse(messages_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add the parsed JSON struct. Fields are read as strings, so only syntax errors mark it corrupt."""
    text = F.col("msg_value").cast("string")
    marked_text = F.regexp_replace(
        text, _NUMBER_PREFIX_PATTERN + _NUMBER_PATTERN, f'$1"{_MARKER}$2"'
    )
    schema = ", ".join(f"{name} string" for name in (*fields, _CORRUPT_RECORD))
    parsed = F.from_json(
        F.when(F.col(_IS_MARKED), marked_text).otherwise(text), schema, _JSON_OPTIONS
    )
    return messages_df.withColumn(
        _IS_MARKED, text.rlike(_NEEDS_MARKERS_PATTERN)
    ).withColumn(_PARSED, evaluate_once(parsed))


def _extract_field(name: str) -> Column:
    value_sql = f"{_PARSED}.{name}"
    if name in _INTEGER_FIELDS:
        value_sql = f"try_cast(if({_IS_MARKED}, regexp_extract({value_sql}, '^{_MARKER}(-?[0-9]+)$'), {value_sql}) AS INT)"
    else:
        value_sql = f"""if({_IS_MARKED}, regexp_replace({value_sql}, '"?{_MARKER}([^"]*)"?', '$1'), {value_sql})"""
    return F.expr(
        f"CASE WHEN {_PARSED}.{_CORRUPT_RECORD} IS NULL THEN {value_sql} END AS {name}"
    )
