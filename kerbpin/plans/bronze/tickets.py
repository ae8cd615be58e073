"""Jobs that ingest the ticket topic into bronze tables."""

from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from kerbpin.lake import Lake, StoredTable
from kerbpin.lineage import staged
from kerbpin.operators import versions
from kerbpin.operators.profiling import load_metrics, combine_summaries
from kerbpin.schemas import (
    MESSAGE_ID,
    MESSAGE_ORDER,
    SHORT_TICKET_COLUMNS,
    TICKET,
    TICKET_COLUMNS,
)
from kerbpin.sinks.reports import print_report, print_schema_and_sample, print_rows
from kerbpin.sources.messages import (
    decode_tickets,
    message_text,
    read_messages,
    validate_messages,
)
from kerbpin.sources.tables import read_tickets, repartition_input

_MAX_EXAMPLES = 10


def bronze_ticket_ingest(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the full topic into ``tickets``, keeping the latest message per summons number."""
    return store_latest_tickets(
        Lake(spark, output_dir).table("tickets"), read_messages(spark, input_dir)
    )


def store_latest_tickets(
    table: StoredTable, messages: DataFrame, label: str | None = None
) -> DataFrame:
    """Overwrite ``table`` with the latest version of each ticket, collecting load metrics in the same pass.

    The printed report shows the date range, row count and duplicate summons numbers.
    """
    latest = versions.latest_versions(
        decode_tickets(messages, keep=MESSAGE_ORDER), message_count=F.count("*")
    )
    is_duplicate = F.col("summons_number").isNotNull() & (F.col("message_count") > 1)
    bucket = F.pmod(F.hash("summons_number"), _MAX_EXAMPLES)
    example = F.struct("summons_number", "message_count")
    observation = Observation()
    observed = latest.observe(
        observation,
        *load_metrics(),
        F.count_if(is_duplicate).alias("repeated_summons"),
        F.array(
            *(
                F.min(F.when(is_duplicate & (bucket == i), example))
                for i in range(_MAX_EXAMPLES)
            )
        ).alias("examples"),
    )
    stored = table.overwrite(observed.select(*TICKET_COLUMNS), label)
    metrics = dict(observation.get)
    examples = sorted(filter(None, metrics.pop("examples")))
    print_rows("Bronze tickets", list(metrics), [metrics.values()])
    print_rows(
        "Examples of repeated summons numbers",
        ["summons_number", "message_count"],
        examples,
    )
    return stored


def bronze_ticket_short_ingest(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load eight fields from every message into ``tickets_short`` without deduplicating."""
    decoded = decode_tickets(read_messages(spark, input_dir), SHORT_TICKET_COLUMNS)
    stored = Lake(spark, output_dir).table("tickets_short").overwrite(decoded)
    print_schema_and_sample("Short bronze tickets", stored)
    return stored


def bronze_ticket_upsert(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new and corrected tickets from the topic into the ``tickets`` table.

    The table is initialized from the input tickets. Only buckets containing incoming summons numbers are
    rewritten, and an interrupted run leaves the table unchanged. ``merge_action`` is returned but not stored.
    """
    table = Lake(spark, output_dir).table("tickets")
    table.start_from(lambda: repartition_input(read_tickets(spark, input_dir)))
    decoded = decode_tickets(read_messages(spark, input_dir), keep=MESSAGE_ORDER)
    changes = staged(versions.latest_corrections(decoded))
    default_action = {"merge_action": F.lit("kept")}
    upserted_dfs = []

    def apply_changes(target: DataFrame) -> DataFrame:
        # Tag rows with their action during the merge; joining it on afterwards would shuffle the whole table.
        upserted_dfs.append(
            staged(
                versions.upsert(
                    target.withColumns(default_action),
                    versions.with_merge_actions(target, changes),
                )
            )
        )
        return upserted_dfs[-1].drop("merge_action")

    unchanged = table.patch(changes, versions.summons_bucket(), apply_changes)
    merged = reduce(
        DataFrame.unionByName, upserted_dfs, unchanged.withColumns(default_action)
    )
    print_report("Rows by merge action", merged.groupBy("merge_action").count())
    return merged


def message_quarantine(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the topic into ``quarantined_messages`` and ``accepted_tickets``, returning the quarantined rows.

    A message is rejected if it is empty, is not a JSON object, or has no summons number.
    """
    lake = Lake(spark, output_dir)
    validated = staged(validate_messages(read_messages(spark, input_dir)))
    is_rejected = F.col("reason").isNotNull()
    lake.table("accepted_tickets").overwrite(
        validated.filter(~is_rejected).drop("reason", "msg_value")
    )
    rejected = validated.filter(is_rejected).select(
        *MESSAGE_ORDER, "reason", "msg_value"
    )
    stored = lake.table("quarantined_messages").overwrite(rejected.hint("rebalance"))
    print_report("Rejected messages by reason", stored.groupBy("reason").count())
    return stored.select(*MESSAGE_ID, "reason", message_text().alias("raw_text"))


def dedupe_tickets(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate bronze tickets into ``unique_tickets``, keeping the most complete row per summons number."""
    tickets = read_tickets(spark, input_dir)
    deduplicated = versions.most_complete_versions(repartition_input(tickets))
    stored = Lake(spark, output_dir).table("unique_tickets").overwrite(deduplicated)
    input_summary = tickets.agg(F.count("*").alias("rows_before"))
    print_report(
        "Deduplication",
        combine_summaries(input_summary, stored.agg(F.count("*").alias("rows_after"))),
    )
    return stored
