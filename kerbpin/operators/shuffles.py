"""Shuffle joins that handle data skew by salting hot keys across multiple tasks."""

import math
from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbpin.functions.common import total
from kerbpin.lineage import checkpoint_frame, checkpoint_with_metrics
from kerbpin.settings import configured, get_setting

_SAMPLED_ROWS_PER_SALT = 100
# Salt buckets are hash-partitioned, so several per partition are needed for an even distribution.
_SALTS_PER_PARTITION = 4


class HotKeys:
    """The join keys with more than ``join.hotKeyRows`` rows, each split into salt buckets.

    Sampling is enough to detect them, as salting affects only partitioning and not join results. At
    most one is kept per shuffle partition: any further key is smaller than an average partition.

    If ``partners``, the other side of the join, is given, each row is weighted by its join fan-out,
    so that the buckets bound the number of rows a task outputs.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], partners: DataFrame | None = None
    ):
        self.keys = list(keys)
        self._counts_pairs = partners is not None
        num_partitions = shuffle_partitions(rows.sparkSession)
        rows_per_salt = int(get_setting(rows.sparkSession, "join.hotKeyRows"))
        fraction = min(1.0, _SAMPLED_ROWS_PER_SALT / rows_per_salt)
        sample = rows.select(*keys).sample(fraction, seed=0)
        key_counts = sample.groupBy(*keys).agg((F.count("*") / fraction).alias("_rows"))
        key_counts, metrics = checkpoint_with_metrics(key_counts, rows=total("_rows"))
        self.estimated_rows = metrics["rows"]

        key_counts = key_counts.withColumn("_load", F.col("_rows"))
        if partners is not None:
            fan_outs = (
                partners.groupBy(*keys)
                .agg(F.count("*").alias("_fan"))
                .filter("_fan > 1")
            )
            pair_count = F.col("_rows") * F.coalesce("_fan", F.lit(1))
            key_counts = join_null_safe(key_counts, fan_outs, keys, "left").withColumn(
                "_load", pair_count
            )
        hot_keys = (
            key_counts.filter(F.col("_load") > rows_per_salt)
            .orderBy(F.desc("_load"))
            .limit(num_partitions)
        )
        num_salts = F.ceil(
            F.least(
                F.col("_load") / rows_per_salt,
                "_rows",
                F.lit(_SALTS_PER_PARTITION * num_partitions),
            )
        )
        self._slices = F.broadcast(
            checkpoint_frame(hot_keys.select(*keys, num_salts.alias("_slices")))
        )

    def values(self) -> DataFrame:
        """Return the hot keys with a broadcast hint."""
        return self._slices.select(*self.keys)

    def scatter(self, rows: DataFrame, salt_col: str) -> DataFrame:
        """Assign each row of a hot key to a salt bucket; other rows get a null ``salt_col``.

        Salting by partition ID also splits exact duplicates and is stable across task retries. A key that
        is hot due to fan-out may sit in a single partition, so a row hash is added when counting pairs.
        """
        salt_source = F.spark_partition_id()
        if self._counts_pairs:
            salt_source += F.hash(*rows.columns).cast("long")
        with_salt_counts = join_null_safe(rows, self._slices, self.keys, "left")
        return with_salt_counts.withColumn(
            salt_col, F.pmod(salt_source, F.col("_slices"))
        ).drop("_slices")

    def replicate(self, partners: DataFrame, salt_col: str) -> DataFrame:
        """Replicate hot-key rows of ``partners`` to every salt bucket; other rows get a null ``salt_col``."""
        with_salt_counts = join_null_safe(partners, self._slices, self.keys, "left")
        all_salts = F.explode_outer(F.sequence(F.lit(0), F.col("_slices") - 1))
        return with_salt_counts.withColumn(salt_col, all_salts).drop("_slices")


def salted_join(
    left: DataFrame,
    right: DataFrame,
    how: str,
    left_hot_keys: HotKeys,
    right_hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Run an 'inner', 'left' or 'left_anti' ``join_null_safe``, salting the hot keys of either side."""
    keys = [*left_hot_keys.keys, "_left_salt"]
    left = left_hot_keys.scatter(left, "_left_salt")
    right = left_hot_keys.replicate(right, "_left_salt")
    if right_hot_keys is None:
        return join_null_safe(left, right.hint("merge"), keys, how).drop("_left_salt")

    left = right_hot_keys.replicate(left, "_right_salt")
    right = right_hot_keys.scatter(right, "_right_salt").withColumn(
        "_found", F.lit(True)
    )
    joined = join_null_safe(left, right.hint("merge"), [*keys, "_right_salt"], how)
    # Drop unmatched replicas: a replicated row always has a match, even if not in this salt bucket.
    should_keep = F.col("_right_salt").isNull()
    if how != "left_anti":
        should_keep |= F.col("_found")
    return joined.filter(should_keep).drop("_left_salt", "_right_salt", "_found")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join using null-safe equality; the join keys appear once in the result."""
    aliases = {key: f"_other_{key}" for key in keys}
    condition = " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    joined = left.join(right.withColumnsRenamed(aliases), F.expr(condition), how)
    return joined.drop(*aliases.values())


def for_costly_work(rows: DataFrame, identity: Sequence[str]) -> DataFrame:
    """Repartition distinct rows before compute-heavy work, since Spark sizes tasks by bytes alone."""
    return rows.repartition(shuffle_partitions(rows.sparkSession), *identity)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def scaled_shuffle_partitions(rows: DataFrame) -> AbstractContextManager[None]:
    """For the length of a block, give shuffles at least one partition per ``shuffle.partitionRows`` of ``rows``.

    Spark merges small partitions by itself, but sorts evenly oversized ones on disk.
    """
    spark = rows.sparkSession
    min_partitions = math.ceil(
        rows.count() / int(get_setting(spark, "shuffle.partitionRows"))
    )
    return configured(
        spark,
        {
            "spark.sql.shuffle.partitions": str(
                max(min_partitions, shuffle_partitions(spark))
            )
        },
    )
