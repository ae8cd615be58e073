"""Compact encoding of rows with many short values, to reduce shuffle and sort size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

_FIELD_SEPARATOR = "\x1f"
_NULL_MARKER = "\x1e"


class PackedRows:
    """Packs a DataFrame's non-key string and integer columns into one delimited string column in ``rows``.

    Stored as a separate column, even a single character takes 16 bytes. Rows containing the separator,
    the null marker or invalid UTF-8 would not round-trip, so their values are stored as an array instead.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str]):
        self._columns = [*keys, *(name for name in df.columns if name not in keys)]
        self._types = {
            field.name: field.dataType
            for field in df.drop(*keys).schema
            if field.dataType == StringType()
            or isinstance(field.dataType, IntegralType)
        }
        values = F.array(*(F.col(name).cast("string") for name in self._types))
        with_values = df.withColumn("_values", values).withColumn(
            "_content", F.concat_ws(" ", "_values")
        )
        content = F.col("_content")
        needs_fallback = (
            content.contains(_FIELD_SEPARATOR)
            | content.contains(_NULL_MARKER)
            | ~F.is_valid_utf8(content)
        )
        packed = with_values.withColumn(
            "_packed",
            F.when(
                ~needs_fallback, F.array_join("_values", _FIELD_SEPARATOR, _NULL_MARKER)
            ),
        )
        fallback_values = F.when(F.isnull("_packed"), F.col("_values"))
        self.rows = packed.withColumn("_values", fallback_values).drop(
            "_content", *self._types
        )

    def unpack(self, packed: DataFrame) -> DataFrame:
        """Restore the original columns, keys first, followed by any columns added since packing."""
        decoded = F.transform(
            F.split("_packed", _FIELD_SEPARATOR),
            lambda value: F.when(value != _NULL_MARKER, value),
        )
        with_values = packed.withColumn("_values", F.coalesce("_values", decoded))
        restored_cols = {
            name: F.get("_values", index).cast(self._types[name])
            for index, name in enumerate(self._types)
        }
        added_cols = (name for name in packed.columns if name not in self.rows.columns)
        return with_values.withColumns(restored_cols).select(
            *self._columns, *added_cols
        )
