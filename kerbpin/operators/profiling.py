"""Load metrics and column profiling for the bronze tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from kerbpin.functions.common import total


def load_metrics() -> list[Column]:
    """Return aggregate expressions for the min and max ``issue_date``, as strings, and the row count."""
    return [
        F.min("issue_date").alias("min_date"),
        F.max("issue_date").alias("max_date"),
        F.count("*").alias("total_count"),
    ]


def summarize_load(tickets: DataFrame) -> DataFrame:
    """Return a single row of ``load_metrics`` and counts of null, distinct and duplicated summons numbers."""
    has_summons_number = F.col("summons_number").isNotNull()
    summons_counts = tickets.groupBy("summons_number").count()
    summons_metrics = summons_counts.agg(
        total("count", where=~has_summons_number).alias("null_summons_rows"),
        F.count_if(has_summons_number).alias("distinct_summons"),
        F.count_if(has_summons_number & (F.col("count") > 1)).alias("repeated_summons"),
    )
    return combine_summaries(tickets.agg(*load_metrics()), summons_metrics)


def combine_summaries(left: DataFrame, right: DataFrame) -> DataFrame:
    """Merge two single-row summaries into one row."""
    combined = left.unionByName(right, allowMissingColumns=True)
    return combined.agg(*(F.max(name).alias(name) for name in combined.columns))


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, type, and null and blank counts, in a single scan."""
    profiles = []
    for position, field in enumerate(df.schema, start=1):
        quoted_name = "`" + field.name.replace("`", "``") + "`"
        blank_condition = (
            f"trim({quoted_name}) = ''"
            if isinstance(field.dataType, StringType)
            else "false"
        )
        profiles.append(
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.lit(position).alias("column_position"),
                F.lit(field.dataType.simpleString()).alias("data_type"),
                F.expr("count(*) AS total_rows"),
                F.expr(f"count(*) - count({quoted_name}) AS null_rows"),
                F.expr(f"count_if({blank_condition}) AS blank_rows"),
            )
        )
    return df.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))
