from zlib import crc32

import pyarrow as pa
import pytest

from kerbpin.llm.quality_ranker import score_quality
from tests.llm.corpus import documents, junk, generate_prose

LABEL_SCHEMA = pa.struct({"doc_id": pa.int64(), "quality": pa.int32()})
QUALITY = {doc_id: int(doc_id % 4 > 0) for doc_id in range(1000, 1300)}
HELD_OUT = {doc_id for doc_id in QUALITY if crc32(str(doc_id).encode()) % 5 == 0}


def make_labels_df(spark, pairs):
    return spark.createDataFrame(
        pa.Table.from_struct_array(pa.array(list(pairs), LABEL_SCHEMA))
    )


@pytest.fixture(scope="module")
def corpus(spark, rows):
    labelled_rows = [
        (
            doc_id,
            generate_prose(doc_id, 20 + doc_id % 200) if quality else junk(doc_id),
            None,
        )
        for doc_id, quality in QUALITY.items()
    ]
    return documents(spark, labelled_rows + rows)


@pytest.fixture(scope="module")
def scores(spark, corpus) -> list:
    edge_case_labels = [
        (None, 1),
        (1, None),
        (2, 7),
        (5, 0),
        (5, 1),
        (10**6, 0),
        (1001, 1),
    ]
    return score_quality(
        corpus, make_labels_df(spark, [*QUALITY.items(), *edge_case_labels])
    ).collect()


def test_classifies_held_out_documents_accurately(scores, rows):
    assert len(scores) == len(QUALITY) + len(rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scores
    )
    held_out_rows = [row for row in scores if row.held_out and row.doc_id in QUALITY]
    assert {row.doc_id for row in held_out_rows} == HELD_OUT
    assert sum(
        row.predicted == QUALITY[row.doc_id] for row in held_out_rows
    ) >= 0.98 * len(held_out_rows)


def test_scores_are_independent_of_partitioning_and_held_out_or_invalid_labels(
    spark, corpus, scores
):
    flipped_labels = {
        doc_id: quality ^ (doc_id in HELD_OUT) for doc_id, quality in QUALITY.items()
    }
    assert set(
        score_quality(
            corpus.repartition(3), make_labels_df(spark, flipped_labels.items())
        ).collect()
    ) == set(scores)


def test_rejects_requested_fraction_of_documents(spark, corpus):
    scored_rows = score_quality(
        corpus, make_labels_df(spark, QUALITY.items()), reject_share=0.6
    ).collect()
    assert sum(row.predicted for row in scored_rows) / len(
        scored_rows
    ) == pytest.approx(0.4, abs=0.02)


def test_keeps_all_documents_when_labels_have_single_class(spark, docs):
    assert {
        row[2:]
        for row in score_quality(
            docs, make_labels_df(spark, [(1, 1), (2, 1)])
        ).collect()
    } == {(0.5, 1)}


def test_empty_corpus_returns_no_scores(spark, no_docs):
    assert score_quality(no_docs, make_labels_df(spark, [])).collect() == []
