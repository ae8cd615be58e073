"""Skew-tolerant joins between a large table and a lookup table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from kerbpin.functions.common import total
from kerbpin.lineage import checkpoint_with_metrics
from kerbpin.operators.shuffles import HotKeys, join_null_safe, salted_join
from kerbpin.settings import get_setting

_MATCH_FLAG = "_has_entry"
_ROW_OVERHEAD_BYTES = 32
_FIELD_BYTES = 8


class Lookup:
    """A lookup table that is checkpointed and measured once, then reused across joins.

    It is broadcast if its measured size is within ``join.broadcastBytes``, which avoids shuffling the
    other side. If it is larger but the other side is small, such as a streaming micro-batch, it is
    filtered to the required keys first. Otherwise both sides are shuffled, with hot keys salted.

    Null join keys never match unless ``match_nulls`` is set. Set ``has_hot_keys`` if the
    lookup table itself may be skewed.
    """

    def __init__(
        self,
        table: DataFrame,
        keys: Sequence[str],
        *,
        match_nulls: bool = False,
        has_hot_keys: bool = False,
    ):
        self._keys = list(keys)
        self._has_hot_keys = has_hot_keys
        table, metrics = checkpoint_with_metrics(
            table, rows=F.count("*"), bytes=total(_row_bytes(table.schema))
        )
        self.table = table if match_nulls else table.dropna(subset=self._keys)
        limit_bytes = _broadcast_limit(table.sparkSession)
        self.is_broadcast = metrics["bytes"] <= limit_bytes
        self._entries_per_broadcast = (
            limit_bytes * metrics["rows"] / max(metrics["bytes"], 1)
        )

    @classmethod
    def of_keys(
        cls, table: DataFrame, keys: Sequence[str], *, match_nulls: bool = False
    ) -> "Lookup":
        """Build a lookup of the distinct keys in ``table``, for existence checks."""
        return cls(table.select(*keys).distinct(), keys, match_nulls=match_nulls)

    def left(self, rows: DataFrame) -> DataFrame:
        """Left join ``rows`` to the lookup table."""
        return self._join(rows, "left").drop(_MATCH_FLAG)

    def inner(self, rows: DataFrame) -> DataFrame:
        """Inner join ``rows`` to the lookup table."""
        return self._join(rows, "inner").drop(_MATCH_FLAG)

    def missing(self, rows: DataFrame) -> DataFrame:
        """Return the ``rows`` with no match in the lookup table (left anti join)."""
        return self._join(rows, "left_anti")

    def flag(self, rows: DataFrame, flag_col: str) -> DataFrame:
        """Left join ``rows`` and add a boolean ``flag_col`` indicating whether each row matched."""
        return (
            self._join(rows, "left")
            .withColumn(flag_col, F.col(_MATCH_FLAG).isNotNull())
            .drop(_MATCH_FLAG)
        )

    def _join(self, rows: DataFrame, how: str) -> DataFrame:
        entries = self.table.withColumn(_MATCH_FLAG, F.lit(True))
        if self.is_broadcast:
            return join_null_safe(rows, F.broadcast(entries), self._keys, how)
        left_hot_keys = HotKeys(
            rows, self._keys, partners=entries if self._has_hot_keys else None
        )
        if left_hot_keys.estimated_rows < self._entries_per_broadcast and (
            pruned := self._needed_by(rows)
        ):
            return pruned._join(rows, how)
        right_hot_keys = HotKeys(entries, self._keys) if self._has_hot_keys else None
        return salted_join(rows, entries, how, left_hot_keys, right_hot_keys)

    def _needed_by(self, rows: DataFrame) -> "Lookup | None":
        """Prune the lookup to the keys in ``rows``; return None if the keys or result are too large to broadcast."""
        required_keys = Lookup.of_keys(rows, self._keys, match_nulls=True)
        if not required_keys.is_broadcast:
            return None
        pruned = Lookup(required_keys.inner(self.table), self._keys, match_nulls=True)
        return pruned if pruned.is_broadcast else None


def with_memoized_columns(
    rows: DataFrame, text: str, **derived_cols: Column
) -> DataFrame:
    """Add expensive columns derived from the column ``text``, computing them once per distinct value.

    The results are broadcast, so ``rows`` is scanned twice but never shuffled. If they do not all fit,
    a value is memoized only when its share of the rows is at least its share of the broadcast limit.
    This bounds the broadcast size. Rarer values, and all streaming input, are computed per row.
    """
    limit_bytes = _broadcast_limit(rows.sparkSession)
    if rows.isStreaming or not limit_bytes:
        return rows.withColumns(derived_cols)

    memoized = rows.groupBy(text).count().withColumns(derived_cols)
    row_size = _row_bytes(memoized.schema)
    memoized, metrics = checkpoint_with_metrics(
        memoized, rows=total("count"), bytes=total(row_size)
    )
    fits_broadcast = metrics["bytes"] <= limit_bytes
    if not fits_broadcast:
        memoized = memoized.filter(
            F.col("count") / metrics["rows"] >= row_size / limit_bytes
        )
    joined = join_null_safe(rows, F.broadcast(memoized.drop("count")), [text], "left")
    if fits_broadcast:
        return joined
    return joined.withColumns(
        {name: F.coalesce(name, expr) for name, expr in derived_cols.items()}
    )


def _broadcast_limit(spark: SparkSession) -> int:
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return 0
    return int(get_setting(spark, "join.broadcastBytes"))


def _row_bytes(schema: StructType) -> Column:
    """Estimate a row's in-memory size in a broadcast table, in bytes."""
    field_sizes = (_value_bytes(f"`{field.name}`", field.dataType) for field in schema)
    return F.expr(" + ".join([f"{_ROW_OVERHEAD_BYTES}L", *field_sizes]))


def _value_bytes(value_sql: str, data_type: DataType) -> str:
    if isinstance(data_type, StringType | BinaryType):
        size_sql = f"octet_length({value_sql})"
    elif isinstance(data_type, StructType):
        size_sql = " + ".join(
            _value_bytes(f"{value_sql}.`{f.name}`", f.dataType) for f in data_type
        )
    elif isinstance(data_type, ArrayType):
        element_size_sql = _value_bytes("item", data_type.elementType)
        size_sql = (
            f"aggregate({value_sql}, 0L, (so_far, item) -> so_far + {element_size_sql})"
        )
    else:
        return str(_FIELD_BYTES)
    return f"{_FIELD_BYTES} + coalesce({size_sql}, 0)"
