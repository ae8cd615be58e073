"""Verify that results are unchanged when a task fails after emitting rows and is retried."""

from collections.abc import Callable

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from kerbpin.lineage import new_temp_path
from kerbpin.llm.mixing import SourceMixer, assign_cyclic_weights
from kerbpin.llm.pii import PiiDetector
from kerbpin.llm.simhash import drop_near_duplicates
from kerbpin.llm.substring_dedup import remove_repeated_passages
from kerbpin.llm.warc import read_archives, write_archives
from kerbpin.settings import configured
from tests.support import assert_same_rows


def with_first_attempt_failure(df: DataFrame) -> DataFrame:
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("This failure is made up for the test.")

    return df.mapInArrow(fail_on_first_attempt, df.schema)


def mix(docs: DataFrame) -> DataFrame:
    mixer = SourceMixer(docs)
    return mixer.mixed(mixer.plan(assign_cyclic_weights(mixer.sources)))


def mask(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", PiiDetector.fit(docs).masked("text"))


def archive(docs: DataFrame) -> DataFrame:
    archive_dir = new_temp_path(docs.sparkSession, "archives")
    write_archives(
        docs.selectExpr("doc_id AS page_id", "source AS url", "text AS html"),
        archive_dir,
    )
    return read_archives(docs.sparkSession, archive_dir, payloads=True).drop(
        "archive", "offset"
    )


@pytest.mark.parametrize(
    "operator", [mix, drop_near_duplicates, remove_repeated_passages, mask, archive]
)
def test_task_retries_do_not_change_results(
    spark, docs, operator: Callable[[DataFrame], DataFrame]
):
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        retried_rows = operator(with_first_attempt_failure(docs)).collect()
    assert_same_rows(retried_rows, operator(docs))
