"""Tests that table writes are atomic and job reruns are idempotent."""

from collections import Counter
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from kerbpin import files, schemas
from kerbpin.lake import Lake, StoredTable
from kerbpin.lineage import get_shared_folder
from kerbpin.plans.bronze.dimensions import address_shapes_import
from kerbpin.plans.bronze.tickets import (
    bronze_ticket_upsert,
    dedupe_tickets,
    message_quarantine,
)
from kerbpin.plans.end_to_end import messages_to_map
from kerbpin.plans.gold.tables import gold_incremental_merge
from kerbpin.settings import configured
from kerbpin.sources.tables import read_table, read_tickets
from tests.made_up import make_large_tickets, make_message, point, ticket, write_tables
from tests.support import (
    assert_same_rows,
    measure_shuffle_bytes,
    list_files_recursively,
)


@pytest.fixture
def table(spark, output_dir) -> StoredTable:
    return Lake(spark, output_dir).table("numbers")


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_table_can_be_overwritten_with_data_read_from_itself(spark, table):
    table.overwrite(spark.range(2))
    table.append(spark.range(5, 6))
    before = table.read()
    table.overwrite(before.select((F.col("id") + 10).alias("id")))
    assert ids(table.read()) == [10, 11, 15]
    assert ids(before) == [0, 1, 5]


@pytest.mark.parametrize("write", [StoredTable.overwrite, StoredTable.append])
def test_failed_write_leaves_table_unchanged(spark, table, write):
    table.overwrite(spark.range(2))
    with pytest.raises(Exception, match="stopped on purpose"):
        write(
            table,
            spark.range(0, 40, 1, 4).selectExpr(
                "if(id < 39, id, raise_error('stopped on purpose')) AS id"
            ),
        )
    assert ids(table.read()) == [0, 1]
    table.append(spark.range(7, 8))
    assert ids(table.read()) == [0, 1, 7]


def test_read_ignores_uncommitted_files(spark, table):
    table.overwrite(spark.range(2))
    uncommitted_writer = spark.range(9).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    uncommitted_writer.parquet(f"{table.path}/00000002-full")
    assert ids(table.read()) == [0, 1]


def test_missing_table_reads_as_empty_only_with_schema(table):
    assert table.read(schemas.GEO_CACHE).collect() == []
    with pytest.raises(FileNotFoundError):
        table.read()


def test_compaction_preserves_rows_and_label(spark, table):
    with configured(spark, {"spark.kerbpin.table.maxParts": "2"}):
        for n in range(3):
            table.append(spark.range(n, n + 1), f"batch-{n}")
            table.compact()
    assert (len(table.folders()), table.last_label(), ids(table.read())) == (
        1,
        "batch-2",
        [0, 1, 2],
    )


def test_compaction_bounds_folder_count_without_rewriting_base(spark, table):
    table.overwrite(spark.range(-1, 0))
    (base,) = table.folders()
    base_files = list_files_recursively(base)
    max_folders = 0
    rewritten_counts = []

    def count_and_coalesce(df):
        rewritten_counts.append(df.count())
        return df.coalesce(1)

    with configured(
        spark,
        {
            "spark.kerbpin.table.maxParts": "12",
            "spark.kerbpin.table.keepSuperseded": "2",
        },
    ):
        for n in range(200):
            table.append(spark.range(n, n + 1, 1, 1))
            table.compact(count_and_coalesce)
            max_folders = max(max_folders, len(list(Path(table.path).iterdir())))
    assert ids(table.read()) == list(range(-1, 200))
    assert max_folders <= 12 + 2
    assert table.folders()[0] == base and list_files_recursively(base) == base_files
    assert sum(rewritten_counts) < 200 * 4


def test_only_folders_from_current_run_expire(spark, table):
    table.overwrite(spark.range(1))
    reopened_table = StoredTable(spark, table.path)
    with configured(spark, {"spark.kerbpin.table.keepSuperseded": "0"}):
        reopened_table.overwrite(spark.range(2))
        reopened_table.overwrite(spark.range(3))
    assert sorted(folder.name for folder in Path(table.path).iterdir()) == [
        "00000001-full",
        "00000003-full",
    ]


@pytest.mark.parametrize(
    ("merge", "name"),
    [(bronze_ticket_upsert, "tickets"), (gold_incremental_merge, "gold_best")],
)
def test_small_merge_atomically_rewrites_only_affected_partitions(
    spark, tmp_path, output_dir, monkeypatch, merge, name
):
    def upsert_tickets(*summons_numbers: str):
        messages = [
            make_message(offset, ticket(number, "2", "NEW ST"))
            for offset, number in enumerate(summons_numbers)
        ]
        tickets = [
            ticket(number, "1", "OLD ST")
            for number in ("1100000", "1100001", "2200000", "x")
        ]
        input_dir = write_tables(
            tmp_path,
            tickets=tickets,
            ticket_messages=messages,
            address_points=[point("1")],
        )
        merge(spark, input_dir, output_dir)

    def read_upserted_keys() -> set[str]:
        rows = read_table(spark, output_dir, name).collect()
        assert not {"merge_action", "refreshed"} & set(rows[0].asDict())
        assert {"1100000", "1100001", "2200000", "x"} <= {
            row.summons_number for row in rows
        }
        return {row.summons_number for row in rows if "NEW ST" in tuple(row)}

    table = Lake(spark, output_dir).table(name)
    upsert_tickets("2200000")
    folders_before = set(table.folders())
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "create_empty", Mock(side_effect=InterruptedError))
        upsert_tickets("1100001", "3300000")
    assert read_upserted_keys() == {"2200000"}
    upsert_tickets("1100001", "3300000")
    assert read_upserted_keys() == {"1100001", "2200000", "3300000"}
    assert [Path(folder).name for folder in folders_before - set(table.folders())] == [
        "section=11"
    ]


def test_rejects_path_traversal_in_label(spark, table):
    with pytest.raises(ValueError, match="label"):
        table.overwrite(spark.range(1), "../elsewhere")


def test_cluster_requires_checkpoint_dir():
    cluster_session = Mock(
        **{
            "sparkContext.getCheckpointDir.return_value": None,
            "conf.get.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_bronze_upsert_is_idempotent(spark, awkward_dir, output_dir):
    first = bronze_ticket_upsert(spark, awkward_dir, output_dir)
    second = bronze_ticket_upsert(spark, awkward_dir, output_dir)
    assert_same_rows(read_tickets(spark, output_dir), first.drop("merge_action"))
    assert second.filter("merge_action = 'inserted'").isEmpty()


def test_large_upsert_shuffles_table_only_for_initial_partitioning(
    spark, tmp_path, output_dir
):
    tickets = [*make_large_tickets(400, 4000), ticket("500000", "1"), {}]
    messages = [
        make_message(number, ticket(str(number), "1")) for number in range(399, 601)
    ]
    input_dir = write_tables(tmp_path, tickets=tickets, ticket_messages=messages)
    action_counts = []

    def run_upsert():
        action_counts.append(
            Counter(
                row.merge_action
                for row in bronze_ticket_upsert(spark, input_dir, output_dir).collect()
            )
        )

    with configured(
        spark,
        {
            "spark.kerbpin.join.broadcastBytes": "2000",
            "spark.kerbpin.table.keepSuperseded": "0",
        },
    ):
        assert measure_shuffle_bytes(spark, run_upsert) < 1.5 * 400 * 4000
        assert measure_shuffle_bytes(spark, run_upsert) < 0.5 * 400 * 4000
    assert action_counts == [
        {"kept": 400, "updated": 2, "inserted": 200},
        {"kept": 400, "updated": 202},
    ]


def test_upsert_without_messages_preserves_all_tickets(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, tickets=[ticket("1", "1"), {}], ticket_messages=[]
    )
    merged = bronze_ticket_upsert(spark, input_dir).select(
        "summons_number", "merge_action"
    )
    assert_same_rows(merged, [("1", "kept"), (None, "kept")])


def test_gold_incremental_merge_is_idempotent(spark, awkward_dir, output_dir):
    first = gold_incremental_merge(spark, awkward_dir, output_dir)
    assert_same_rows(gold_incremental_merge(spark, awkward_dir, output_dir), first)


def test_deduplication_keeps_most_complete_row_per_summons_number(spark, awkward_dir):
    tickets = read_tickets(spark, awkward_dir).collect()
    deduplicated = dedupe_tickets(spark, awkward_dir).collect()
    assert_same_rows([row[:1] for row in deduplicated], {row[:1] for row in tickets})
    for row in deduplicated:
        versions = [
            other for other in tickets if other.summons_number == row.summons_number
        ]
        assert row in versions
        assert row.count(None) == min(version.count(None) for version in versions)


def test_every_message_is_either_quarantined_or_accepted(
    spark, awkward_dir, output_dir
):
    message_quarantine(spark, awkward_dir, output_dir)
    rejected, accepted = (
        read_table(spark, output_dir, name)
        for name in ("quarantined_messages", "accepted_tickets")
    )
    message_ids = rejected.unionByName(accepted, allowMissingColumns=True).select(
        *schemas.MESSAGE_ID
    )
    assert_same_rows(
        message_ids,
        read_table(spark, awkward_dir, "ticket_messages").select(*schemas.MESSAGE_ID),
    )
    assert ("msg_value", "binary") in rejected.dtypes


def test_shapefile_import_writes_fifty_files_and_records_failed_source(
    spark, awkward_dir, output_dir
):
    assert len(address_shapes_import(spark, awkward_dir, output_dir).inputFiles()) == 50
    outcomes = read_table(spark, output_dir, "shape_file_outcomes").select(
        "source_file", "outcome"
    )
    assert_same_rows(
        outcomes,
        [("a.shp", "imported"), ("b.shp", "imported"), ("lines.shp", "failed")],
    )
