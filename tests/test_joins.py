"""Test that all join strategies return the same rows and prevent partition skew from hot keys."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from kerbpin.lineage import checkpoint_frame, checkpoint_with_count
from kerbpin.operators.joins import Lookup, with_memoized_columns
from kerbpin.operators.selection import first_per_group, rank_by_count, top_rows
from kerbpin.settings import configured
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    get_max_partition_rows,
    get_physical_plan,
)

NO_COALESCING_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}

FACT_ROWS = [
    (key, n)
    for n, key in enumerate(
        ["hot"] * 20 + [None] * 9 + ["both"] * 9 + ["few", "fan", "lost"]
    )
]
LOOKUP_ROWS = [
    (key, n)
    for n, key in enumerate(
        ["hot", None, "few", "unused"] + ["fan"] * 20 + ["both"] * 9
    )
]


@pytest.mark.parametrize(
    ("settings", "options"),
    [
        ({}, {}),
        ({}, {"match_nulls": True}),
        (LARGE_DATA_CONF, {}),
        (LARGE_DATA_CONF, {"match_nulls": True, "has_hot_keys": True}),
    ],
)
def test_lookup_matches_nested_loop_join(spark, settings, options):
    def find_matches(key):
        return [
            entry
            for lookup_key, entry in LOOKUP_ROWS
            if lookup_key == key and (key or options.get("match_nulls"))
        ]

    matched_rows = [
        (*row, entry) for row in FACT_ROWS for entry in find_matches(row[0])
    ]
    unmatched_rows = [row for row in FACT_ROWS if not find_matches(row[0])]
    with configured(spark, settings):
        fact_df = spark.createDataFrame(FACT_ROWS, "key string, row int")
        lookup = Lookup(
            spark.createDataFrame(LOOKUP_ROWS, "key string, entry int"),
            ["key"],
            **options,
        )
        assert lookup.is_broadcast == (not settings)
        assert_same_rows(lookup.inner(fact_df), matched_rows)
        assert_same_rows(lookup.missing(fact_df), unmatched_rows)
        assert_same_rows(
            lookup.left(fact_df),
            matched_rows + [(*row, None) for row in unmatched_rows],
        )
        assert lookup.flag(fact_df, "found").filter(~F.col("found")).count() == len(
            unmatched_rows
        )


def test_lookup_is_broadcast_only_within_size_threshold(spark):
    def make_lookup(string_length: int) -> Lookup:
        nested_col = F.struct(
            F.array(F.repeat(F.lit("x"), string_length)).alias("texts")
        )
        return Lookup(spark.range(10).withColumn("value", nested_col), ["id"])

    with configured(spark, {"spark.kerbpin.join.broadcastBytes": "5000"}):
        assert make_lookup(10).is_broadcast
        assert not make_lookup(1000).is_broadcast


def test_small_batch_does_not_shuffle_large_lookup(spark):
    with configured(spark, {"spark.kerbpin.join.broadcastBytes": "50000"}):
        lookup = Lookup(
            spark.range(100_000).withColumn("double", F.col("id") * 2), ["id"]
        )
        joined_df = lookup.left(spark.range(-1, 2))
    assert not lookup.is_broadcast
    assert "hashpartitioning" not in get_physical_plan(joined_df)
    assert_same_rows(joined_df, [(-1, None), (0, 0), (1, 2)])


@pytest.mark.parametrize("hot_side", ["rows", "entries"])
def test_duplicate_rows_with_hot_key_are_split_across_partitions(spark, hot_side):
    skewed_df = spark.range(0, 48_000, 1, 16).select(
        F.expr("if(id % 3 = 0, 0, id) AS key")
    )
    unique_df = spark.range(48_000).toDF("key")
    fact_df, lookup_df = (
        (skewed_df, unique_df) if hot_side == "rows" else (unique_df, skewed_df)
    )
    with configured(
        spark,
        {
            **LARGE_DATA_CONF,
            **NO_COALESCING_CONF,
            "spark.kerbpin.join.hotKeyRows": "1000",
        },
    ):
        joined_df = Lookup(
            lookup_df, ["key"], has_hot_keys=hot_side == "entries"
        ).inner(fact_df)
        assert joined_df.count() == 48_000
        assert get_max_partition_rows(joined_df) < 8_000


def test_key_skewed_only_by_join_fan_out_is_split(spark):
    fact_df, lookup_df = (
        spark.range(0, 290, 1, 2).select(
            F.lit("door").alias("key"), F.col("id").alias(n)
        )
        for n in "ab"
    )
    with configured(
        spark,
        {
            **LARGE_DATA_CONF,
            **NO_COALESCING_CONF,
            "spark.kerbpin.join.hotKeyRows": "400",
        },
    ):
        joined_df = Lookup(lookup_df, ["key"], has_hot_keys=True).inner(
            checkpoint_frame(fact_df)
        )
        assert joined_df.count() == 290 * 290
        assert get_max_partition_rows(joined_df) < 290 * 290 / 4


def test_task_retries_do_not_affect_row_count_or_salted_join(spark):
    def fail_on_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise InterruptedError("stopped on purpose")

    skewed_df = spark.range(0, 900, 1, 2).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )
    flaky_df = skewed_df.mapInArrow(fail_on_first_attempt, skewed_df.schema)
    assert checkpoint_with_count(flaky_df)[1] == 900
    with configured(spark, LARGE_DATA_CONF):
        assert_same_rows(
            Lookup(spark.range(900).toDF("key"), ["key"]).inner(flaky_df), skewed_df
        )


@pytest.mark.parametrize("space", ["0", "300", "1000000"])
def test_memoized_columns_are_correct_at_any_broadcast_threshold(spark, space):
    texts = ["common"] * 200 + [None] * 3 + [f"rare {n}" for n in range(50)]
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    with configured(spark, {"spark.kerbpin.join.broadcastBytes": space}):
        result_df = with_memoized_columns(
            df, "text", loud=F.upper("text"), missing=F.isnull("text")
        )
        assert_same_rows(
            result_df, [(text, text and text.upper(), text is None) for text in texts]
        )


def test_first_per_group_partially_aggregates_before_shuffle(spark):
    df = spark.range(0, 90, 1, 3).select(
        F.nullif(F.col("id") % 2, F.lit(1)).alias("key"), "id"
    )
    result_df = first_per_group(df, ["key"], -F.col("id"), size=F.count("*"))
    assert "partial_min" in get_physical_plan(result_df)
    assert_same_rows(result_df, [(0, 88, 45), (None, 89, 45)])


def test_top_rows_are_limited_before_shuffle(spark):
    df = spark.range(0, 90, 1, 3).withColumn("key", F.col("id") % 2)
    overall_df = top_rows(df, 2, [F.desc("id")])
    per_key_df = top_rows(df, 1, [F.desc("id")], per=["key"])
    assert "TakeOrderedAndProject" in get_physical_plan(overall_df)
    assert "Partial" in get_physical_plan(per_key_df)
    assert_same_rows(overall_df, [(1, 89, 1), (2, 88, 0)])
    assert_same_rows(per_key_df, [(0, 1, 88), (1, 1, 89)])


def test_tied_counts_get_same_rank(spark):
    df = spark.createDataFrame(
        [("a", 5), ("b", 9), ("c", 5), ("d", 0)], "name string, uses long"
    )
    assert_same_rows(
        rank_by_count(df, "uses"), [(1, "b", 9), (2, "a", 5), (2, "c", 5), (4, "d", 0)]
    )
