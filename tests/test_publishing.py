"""Tests that publishing is idempotent: document IDs are stable and only changes are sent."""

from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from kerbpin import files
from kerbpin.lake import Lake
from kerbpin.operators.identity import with_document_ids
from kerbpin.plans.end_to_end import messages_to_map
from kerbpin.plans.geocoding.documents import (
    assign_document_ids,
    publish_all_documents,
    publish_cached_documents,
)
from kerbpin.plans.gold.stored import publish_stored_gold, sync_map_index
from kerbpin.settings import configured
from kerbpin.sinks.index import MapIndex, send_changes
from tests.made_up import (
    address,
    make_large_tickets,
    make_message,
    point,
    ticket,
    write_tables,
)
from tests.support import (
    FakeSearchIndex,
    assert_same_rows,
    measure_shuffle_bytes,
    get_max_partition_rows,
    parse_console_reports,
)

ADDRESS_ROWS = [
    {**address("12"), "borough": "Brooklyn", "latitude": 40.5, "longitude": -73.5}
]
TICKETS = [
    *[ticket("1", "12")] * 2,
    ticket("1", "12", plate_id=""),
    ticket(None, "12"),
    ticket("2", "99"),
    {},
    {},
]


@pytest.fixture
def index(spark, tmp_path):
    index = FakeSearchIndex(tmp_path / "index")
    with configured(spark, index.settings):
        yield index


def test_ids_are_unique_and_stable_across_inserts_and_reordering(spark, tmp_path):
    before = assign_document_ids(
        spark, write_tables(tmp_path / "before", tickets=TICKETS)
    ).collect()
    extended_tickets = [*reversed(TICKETS), {}, ticket("1", "12"), ticket("0", "1")]
    after = assign_document_ids(
        spark, write_tables(tmp_path / "after", tickets=extended_tickets)
    ).collect()
    assert Counter(row.copy_no for row in before) == {1: 5, 2: 2}
    assert len({row.doc_id for row in after}) == len(extended_tickets)
    assert set(before) < set(after)


def test_skewed_duplicates_are_numbered_across_multiple_tasks(spark):
    numbered = with_document_ids(
        spark.range(4001).select(F.lit("same").alias("text")),
        ["text"],
        copies_per_task=100,
    )
    assert sorted(row.copy_no for row in numbered.collect()) == list(range(1, 4002))
    assert get_max_partition_rows(numbered) < 1500


@pytest.mark.parametrize(
    ("publish", "count"),
    [
        (publish_all_documents, 7),
        (publish_cached_documents, 4),
        (publish_stored_gold, 1),
    ],
)
def test_each_document_is_sent_once_with_unique_id(
    spark, tmp_path, output_dir, index, publish, count
):
    points = [point("12", "POINT (-73.5 40.5)")]
    input_dir = write_tables(
        tmp_path, tickets=TICKETS, gazetteer=ADDRESS_ROWS, address_points=points
    )
    publish(spark, input_dir, output_dir)
    sent = index.receive()
    assert len(sent) == len(index.documents) == count
    geocoded = [document for document in sent if document.get("house_number") == "12"]
    assert geocoded and all(
        document["location"] == {"lat": 40.5, "lon": -73.5} for document in geocoded
    )
    assert set(index.documents) <= {
        "1",
        *(row.doc_id for row in assign_document_ids(spark, input_dir).collect()),
    }
    assert publish(spark, input_dir, output_dir).count() == count
    assert index.receive() == []


def test_publishing_shuffles_only_duplicates_and_tickets_on_gazetteer_streets(
    spark, tmp_path
):
    tickets = make_large_tickets(400, 4000)
    tickets = [
        *tickets[:200],
        *({**row, "street_name": "NO ST"} for row in tickets[200:]),
        tickets[0],
        {},
    ]
    gazetteer = [
        {**ADDRESS_ROWS[0], "house_number": str(house)} for house in range(1, 401)
    ]
    input_dir = write_tables(tmp_path, tickets=tickets, gazetteer=gazetteer)
    rows = []
    with configured(spark, {"spark.kerbpin.join.broadcastBytes": "2000"}):
        shuffle_bytes = measure_shuffle_bytes(
            spark,
            lambda: rows.extend(publish_all_documents(spark, input_dir).collect()),
        )
    assert shuffle_bytes < 0.75 * 400 * 4000
    assert Counter((row.street_name, row.lat) for row in rows) == {
        ("E 10 ST", 40.5): 201,
        ("NO ST", None): 200,
        (None, None): 1,
    }


def test_ids_are_unchanged_when_duplicates_exceed_broadcast_threshold(spark, tmp_path):
    input_dir = write_tables(tmp_path, tickets=TICKETS)
    expected = assign_document_ids(spark, input_dir).collect()
    with configured(spark, {"spark.kerbpin.join.broadcastBytes": "0"}):
        assert_same_rows(assign_document_ids(spark, input_dir), expected)


def test_interrupted_sync_recovers_on_retry(
    spark, tmp_path, output_dir, index, monkeypatch, capsys
):
    tables = {
        "tickets": [ticket(number, "10") for number in ("same", "moved", "gone")],
        "address_points": [
            point("10", "POINT (-73 40)"),
            point("50", "POINT (-74 41)"),
        ],
    }
    assert sync_map_index(
        spark, write_tables(tmp_path / "old", ticket_messages=[], **tables), output_dir
    ).isEmpty()
    assert len(index.receive()) == 3

    house_by_summons = {"same": "010", "moved": "50", "gone": "99", "new": "12"}
    messages = [
        make_message(offset, ticket(*row))
        for offset, row in enumerate(house_by_summons.items())
    ]
    input_dir = write_tables(tmp_path / "new", ticket_messages=messages, **tables)
    original_create_empty = files.create_empty

    def fail_before_commit(session, marker_path):
        if "best_documents" in marker_path:
            raise InterruptedError
        original_create_empty(session, marker_path)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "create_empty", fail_before_commit)
        sync_map_index(spark, input_dir, output_dir)
    sent = sync_map_index(spark, input_dir, output_dir).select(
        "doc_id", "action", "lat"
    )
    assert_same_rows(
        sent,
        [("moved", "update", 41.0), ("gone", "remove", None), ("new", "add", 40.0)],
    )
    counts = parse_console_reports(capsys.readouterr().out)["Documents by action"]
    assert dict(counts) == {"add": "1", "update": "1", "remove": "1"}
    index.receive()
    latitudes = {
        doc_id: document["location"]["lat"]
        for doc_id, document in index.documents.items()
    }
    assert latitudes == {"same": 40, "moved": 41, "new": 40}
    assert (
        sync_map_index(spark, input_dir, output_dir).isEmpty() and index.receive() == []
    )


def test_add_upserts_by_id_and_preserves_other_documents(spark, output_dir, index):
    map_index = MapIndex(Lake(spark, output_dir).table("documents"))
    for values_sql, expected_ids in (
        ("('a', 1), ('b', 1)", "ab"),
        ("('b', 1), ('c', 1)", "c"),
        ("('b', 2)", "b"),
    ):
        map_index.add(spark.sql(f"VALUES {values_sql} AS documents(doc_id, version)"))
        assert sorted(document["doc_id"] for document in index.receive()) == list(
            expected_ids
        )
    assert_same_rows(map_index.table.read(), [("a", 1), ("b", 2), ("c", 1)])


def test_end_to_end_pipeline_picks_up_new_input(spark, tmp_path, output_dir, index):
    lines = [
        {
            "file_name": "a.csv",
            "line_no": 2,
            "line_text": "POINT (-73 40),1,12,10,E 10 ST,3,",
        }
    ]
    for number in ("first", "second"):
        input_dir = write_tables(
            tmp_path,
            ticket_messages=[make_message(0, ticket(number, "12"))],
            address_csv_lines=lines,
        )
        assert_same_rows(
            messages_to_map(spark, input_dir, output_dir).select("summons_number"),
            [(number,)],
        )
        index.receive()
        assert [
            document["summons_number"] for document in index.documents.values()
        ] == [number]


def test_connector_receives_id_mapping_and_delete_options(spark, index, monkeypatch):
    original_options = DataFrameWriter.options
    calls = []

    def record_options(writer, **options):
        calls.append(options)
        return original_options(writer, **options)

    monkeypatch.setattr(DataFrameWriter, "options", record_options)
    with configured(spark, {"spark.kerbpin.index.removeOption.operation": "delete"}):
        send_changes(
            spark.sql("VALUES ('a', 'add'), ('b', 'remove') AS changes(doc_id, action)")
        )
    writes = [
        (options["es.mapping.id"], options.get("operation"))
        for options in calls
        if options
    ]
    assert writes == [("doc_id", None), ("doc_id", "delete")]
