"""Duplicate detection, deduplication and upserts for tickets, keyed by summons number."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbpin.operators.joins import Lookup
from kerbpin.operators.selection import first_per_group, last_per_group
from kerbpin.schemas import MESSAGE_ORDER

_SUMMONS_KEY = ["summons_number"]


def latest_versions(decoded: DataFrame, **also: Column) -> DataFrame:
    """Return the latest message for each summons number. Null keys are treated as one group."""
    return last_per_group(decoded, _SUMMONS_KEY, *MESSAGE_ORDER, **also)


def latest_corrections(decoded: DataFrame) -> DataFrame:
    """Return the ticket fields of the latest message for each non-null summons number."""
    return latest_versions(decoded.dropna(subset=_SUMMONS_KEY)).drop(*MESSAGE_ORDER)


def most_complete_versions(tickets: DataFrame) -> DataFrame:
    """Deduplicate by summons number, keeping the row with the fewest nulls since recency is unknown."""
    null_count = F.expr(
        " + ".join(f"int(`{name}` IS NULL)" for name in tickets.columns)
    )
    return first_per_group(tickets, _SUMMONS_KEY, null_count)


def find_duplicate_messages(decoded: DataFrame) -> DataFrame:
    """Find summons numbers that appear in more than one message.

    A single distinct payload indicates resends; multiple payloads indicate corrections.
    Payloads are compared by SHA-256 hash to avoid shuffling them.
    """
    payload_stats = decoded.groupBy(
        "summons_number", F.unhex(F.sha2("msg_value", 256))
    ).agg(
        F.count("*").alias("message_count"),
        F.min("msg_time").alias("first_time"),
        F.max("msg_time").alias("last_time"),
    )
    summons_stats = payload_stats.groupBy("summons_number").agg(
        F.sum("message_count").alias("message_count"),
        F.count("*").alias("payload_count"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
    )
    return summons_stats.filter(F.col("message_count") > 1)


def summons_bucket() -> Column:
    """Return the storage bucket for a summons number.

    Numbers are issued sequentially, so ranges of 100,000 are assigned round-robin to 256 buckets and
    new tickets touch only a few. Non-numeric values map to 'other'. Stored tables depend on this scheme.
    """
    bucket = F.expr("pmod(try_cast(summons_number AS BIGINT) DIV 100000, 256)")
    return F.coalesce(bucket.cast("string"), F.lit("other"))


def upsert(target: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert ``changes`` into ``target``, replacing all rows with a matching summons number.

    ``changes`` must have one row per non-null key. Both inputs are read multiple times. As long as the
    matched keys are small enough to broadcast, no target row is shuffled, regardless of the insert count.
    """
    changed_keys = Lookup(changes.select(*_SUMMONS_KEY), _SUMMONS_KEY)
    keys_to_replace = (
        changed_keys
        if changed_keys.is_broadcast
        else _existing_summons_lookup(target, changed_keys)
    )
    return changes.unionByName(_exclude_summons_numbers(target, keys_to_replace))


def _exclude_summons_numbers(target: DataFrame, keys: Lookup) -> DataFrame:
    """Anti-join ``target`` with ``keys``. Only rows matching a key up to its last two digits need a shuffle."""
    if keys.is_broadcast:
        return keys.missing(target)
    prefix_column = {
        "_hundred": F.left("summons_number", F.length("summons_number") - 2)
    }
    prefixes = Lookup.of_keys(
        keys.table.withColumns(prefix_column), list(prefix_column)
    )
    if not prefixes.is_broadcast:
        return keys.missing(target)
    target = target.withColumns(prefix_column)
    return (
        prefixes.missing(target)
        .unionByName(keys.missing(prefixes.inner(target)))
        .drop(*prefix_column)
    )


def with_merge_actions(target: DataFrame, changes: DataFrame) -> DataFrame:
    """Tag each row of ``changes`` with the ``merge_action`` that ``upsert`` applies: 'updated' or 'inserted'."""
    existing_keys = _existing_summons_lookup(
        target, Lookup(changes.select(*_SUMMONS_KEY), _SUMMONS_KEY)
    )
    action = F.when(F.col("_replaces"), "updated").otherwise("inserted")
    return (
        existing_keys.flag(changes, "_replaces")
        .withColumn("merge_action", action)
        .drop("_replaces")
    )


def _existing_summons_lookup(target: DataFrame, changed_keys: Lookup) -> Lookup:
    return Lookup.of_keys(
        changed_keys.inner(target.select(*_SUMMONS_KEY)), _SUMMONS_KEY
    )
