"""Row selection: deduplication, top-N, ranking, sampling and percentiles."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbpin.functions.common import ColumnOrName, nulls_last_key
from kerbpin.operators.joins import Lookup

_BINS_PER_LOG_UNIT = 4096


def first_per_group(
    rows: DataFrame, keys: Sequence[str], *order_by: ColumnOrName, **aggregates: Column
) -> DataFrame:
    """Return each group's first row by ``order_by``, nulls last, along with the group's ``aggregates``.

    The remaining columns break ties, so the result is deterministic. Null keys form a group.

    Uses an aggregation rather than a window: partial aggregation reduces each group to one row per
    task before the shuffle, so large groups do not cause skew.
    """
    return _one_per_group(rows, keys, F.min, order_by, aggregates)


def last_per_group(
    rows: DataFrame, keys: Sequence[str], *order_by: ColumnOrName, **aggregates: Column
) -> DataFrame:
    """Return each group's last row, using the same ordering as ``first_per_group``."""
    return _one_per_group(rows, keys, F.max, order_by, aggregates)


def _one_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    agg_func: Callable[[Column], Column],
    order_by: Sequence[ColumnOrName],
    aggregates: dict[str, Column],
) -> DataFrame:
    value_columns = [name for name in rows.columns if name not in keys]
    sort_columns = {item for item in order_by if isinstance(item, str)}
    sort_key = nulls_last_key(
        *order_by, then=[name for name in value_columns if name not in sort_columns]
    )
    agg_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    aggregated = rows.groupBy(*keys).agg(
        agg_func(sort_key).alias("_chosen"), *agg_exprs
    )
    return aggregated.select(
        *keys, *(f"_chosen.{name}" for name in value_columns), *aggregates
    )


def top_rows(
    rows: DataFrame, limit: int, order_by: Sequence[Column], per: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``limit`` rows by ``order_by``, overall or ``per`` group, numbered in ``place``.

    Spark applies the limit in every task before the shuffle, so no task receives a whole group.
    """
    if not per:
        rows = rows.orderBy(*order_by).limit(limit)
    row_number = (
        F.row_number().over(Window.partitionBy(*per).orderBy(*order_by)).alias("place")
    )
    other_columns = (name for name in rows.columns if name not in per)
    return rows.select(*per, row_number, *other_columns).filter(F.col("place") <= limit)


def top_values(rows: DataFrame, column: str, limit: int, measure: Column) -> DataFrame:
    """Return the top ``limit`` values of ``column`` by the aggregate ``measure``; ties go to the smaller value."""
    scores = rows.groupBy(column).agg(measure)
    return top_rows(
        scores, limit, [F.desc(scores.columns[-1]), F.asc_nulls_last(column)]
    )


def rank_by_count(rows: DataFrame, count_col: str) -> DataFrame:
    """Add each row's rank by descending ``count_col`` as ``place``; ties share a rank.

    Only the distinct counts go through a single task, and counts that sum to n have fewer than
    sqrt(2n) + 1 distinct values.
    """
    preceding_window = Window.orderBy(F.desc(count_col)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    tie_counts = rows.groupBy(count_col).agg(F.count("*").alias("_ties"))
    ranks = tie_counts.select(
        count_col,
        (F.coalesce(F.sum("_ties").over(preceding_window), F.lit(0)) + 1).alias(
            "place"
        ),
    )
    return Lookup(ranks, [count_col]).inner(rows).select("place", *rows.columns)


def sample_rows(rows: DataFrame, sample_size: int, seed: int = 0) -> DataFrame:
    """Return a uniform random sample of ``sample_size`` rows, or all rows if there are fewer."""
    return (
        rows.withColumn("_draw", F.rand(seed))
        .orderBy("_draw")
        .limit(sample_size)
        .drop("_draw")
    )


def exact_percentiles(
    rows: DataFrame, keys: Sequence[str], value_col: str, **percentiles: int
) -> DataFrame:
    """Compute exact percentiles of the non-negative ``value_col`` per group, one column per keyword.

    Each percentile is the value at rank ceil(rows * percent / 100). A log-scale histogram finds the
    narrow bin containing each rank, and only that bin's distinct values are sorted, so no task sorts
    or holds a whole group.
    """

    def filter_to_target_rank(counts: DataFrame, order_by: str) -> DataFrame:
        preceding_count = F.sum("count").over(
            Window.partitionBy(*keys, "percent").orderBy(order_by)
        ) - F.col("count")
        return (
            counts.withColumn("rank", F.col("rank") - preceding_count)
            .filter("rank BETWEEN 1 AND count")
            .drop("count")
        )

    binned = rows.select(
        *keys, value_col, F.floor(F.log(value_col) * _BINS_PER_LOG_UNIT).alias("bin")
    )
    histogram = (
        binned.groupBy(*keys, "bin")
        .count()
        .withColumn("_all", F.sum("count").over(Window.partitionBy(*keys)))
    )
    candidate_bins = histogram.withColumn(
        "percent", F.explode(F.lit(sorted(set(percentiles.values()))))
    )
    target_bins = filter_to_target_rank(
        candidate_bins.withColumn("rank", F.expr("(_all * percent + 99) DIV 100")),
        "bin",
    )
    target_rows = Lookup(target_bins, [*keys, "bin"], match_nulls=True).inner(binned)
    target_values = filter_to_target_rank(
        target_rows.groupBy(*keys, "percent", "rank", value_col).count(), value_col
    )
    agg_exprs = (
        F.max(F.when(F.col("percent") == percent, F.col(value_col))).alias(name)
        for name, percent in percentiles.items()
    )
    return target_values.groupBy(*keys).agg(*agg_exprs)
