"""Tests that streaming results are independent of micro-batch boundaries and restarts."""

import time
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kerbpin.catalog import load_sql
from kerbpin.settings import configured
from kerbpin.sources.messages import stream_messages
from kerbpin.streaming import locating
from kerbpin.streaming.locating import read_live_documents, stream_document_upsert
from tests.made_up import (
    make_edge_case_tables,
    cache_entry,
    make_message,
    ticket,
    write_table,
    write_tables,
)
from tests.support import (
    LARGE_DATA_CONF,
    FakeSearchIndex,
    assert_same_rows,
    create_duckdb_connection,
)

ONE_FILE_PER_BATCH_CONF = {
    "spark.kerbpin.stream.batchBytes": "1",
    "spark.kerbpin.table.maxParts": "2",
}


class FileBackedTopic:
    """Simulate a message topic by adding one file per delivery to an input directory."""

    def __init__(self, input_dir: Path, **tables: list[dict]):
        self.folder = write_tables(input_dir, **tables)
        self._deliveries = 0

    def deliver(self, messages: list[dict]) -> None:
        self._deliveries += 1
        path = Path(
            self.folder, "ticket_messages.parquet", f"part-{self._deliveries}.parquet"
        )
        staging_path = path.with_name("_arriving")
        write_table(staging_path, "ticket_messages", messages)
        staging_path.rename(path)


@pytest.fixture
def messages() -> list[dict]:
    return make_edge_case_tables()["ticket_messages"]


@pytest.fixture
def topic(tmp_path) -> FileBackedTopic:
    return FileBackedTopic(
        tmp_path / "input",
        **{k: v for k, v in make_edge_case_tables().items() if k != "ticket_messages"},
    )


@pytest.mark.parametrize("settings", [{}, LARGE_DATA_CONF])
def test_matching_decodes_each_message_once(
    spark, topic, messages, output_dir, monkeypatch, settings
):
    rows_read = spark.sparkContext.accumulator(0)

    @F.arrow_udf("binary")
    def count_reads(values: pa.Array) -> pa.Array:
        rows_read.add(len(values))
        return values

    instrumented_columns = {"msg_value": count_reads.asNondeterministic()("msg_value")}
    monkeypatch.setattr(
        locating,
        "stream_messages",
        lambda *args: stream_messages(*args).withColumns(instrumented_columns),
    )
    topic.deliver(messages)
    topic.deliver([])
    with configured(spark, {**ONE_FILE_PER_BATCH_CONF, **settings}):
        matched = locating.stream_match_tickets(spark, topic.folder, output_dir)
    assert rows_read.value == len(messages)
    assert_same_rows(
        matched,
        create_duckdb_connection(topic.folder)
        .sql(load_sql("stream_match_tickets"))
        .fetchall(),
    )


def test_upsert_applies_updates_and_deletes_and_ignores_stale_messages(
    spark, tmp_path, output_dir
):
    topic = FileBackedTopic(
        tmp_path / "input", geo_cache=[cache_entry("1", 41.0), cache_entry("2", 42.0)]
    )
    index = FakeSearchIndex(tmp_path / "index")

    def process_batch(*batch: dict) -> dict:
        topic.deliver(list(batch))
        with configured(spark, {"spark.kerbpin.table.maxParts": "1", **index.settings}):
            documents = stream_document_upsert(spark, topic.folder, output_dir)
        latitudes = {row.summons_number: row.lat for row in documents.collect()}
        index.receive()
        assert {
            doc_id: document["location"]["lat"]
            for doc_id, document in index.documents.items()
        } == latitudes
        assert_same_rows(
            read_live_documents(spark, output_dir).select("doc_id", "location.lat"),
            latitudes.items(),
        )
        return latitudes

    assert process_batch(
        make_message(1, ticket("a", "1"), 10), make_message(2, ticket("b", "1"), 10)
    ) == {"a": 41, "b": 41}
    assert process_batch(
        make_message(3, ticket("a", "2"), 20), make_message(4, ticket("b", "9"), 20)
    ) == {"a": 42}
    assert process_batch(
        make_message(5, ticket("a", "1"), 15), make_message(6, ticket("b", "2"), 15)
    ) == {"a": 42}
