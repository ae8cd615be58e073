import pyarrow as pa

import corpus_pipeline
from kerbpin.lineage import staged
from tests.llm.corpus import documents, junk, generate_prose
from tests.support import assert_same_rows


def write_corpus(spark, data_dir, rows, quality_by_id: dict[int, int]) -> str:
    documents(spark, rows).write.parquet(str(data_dir / "documents.parquet"))
    schema = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
    labels = pa.table(
        [list(quality_by_id), list(quality_by_id.values())], schema=schema
    )
    spark.createDataFrame(labels).write.parquet(str(data_dir / "labels.parquet"))
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path, rows):
    labelled_rows = [
        (1000 + i, generate_prose(1000 + i, 80) if i % 3 else junk(i), "web")
        for i in range(90)
    ]
    input_dir = write_corpus(
        spark,
        tmp_path,
        rows + labelled_rows,
        {1000 + i: int(i % 3 > 0) for i in range(90)},
    )
    docs = input_df = spark.read.parquet(f"{input_dir}/documents.parquet")
    results = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = staged(stage(spark, docs, input_dir))
        results.append(docs.collect())
    filtered, deduplicated, masked, mixed, encoded = results

    assert {row.doc_id for row in filtered if (row.doc_id or 0) >= 1000} == {
        1000 + i for i in range(90) if i % 3
    }
    assert len(filtered) > len(deduplicated) == len({row.text for row in deduplicated})
    assert [
        row.doc_id for row in deduplicated if row.text == generate_prose(5, 65)
    ] == [5]
    (changed_row,) = set(masked) - set(deduplicated)
    assert (
        "mail [EMAIL] or [PHONE] from [IP]" in changed_row.text
        and changed_row.n_chars == len(changed_row.text)
    )
    assert set(mixed) <= set(masked) and len(mixed) > len(set(mixed))
    assert len(encoded) == len(mixed) and all(row.decodes_to_text for row in encoded)


def test_all_stages_handle_edge_case_rows(spark, tmp_path, rows):
    encoded = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, rows, {})
    ).collect()
    assert encoded and all(row.decodes_to_text for row in encoded)


def test_masking_preserves_null_and_duplicate_rows(spark, corpus_dir, docs):
    masked = corpus_pipeline.mask_personal_data(spark, docs, corpus_dir).collect()
    rows_without_pii = [row for row in docs.collect() if "@" not in (row.text or "")]
    assert len(masked) == len(rows_without_pii) + 1
    assert_same_rows(
        [row for row in masked if "[EMAIL]" not in (row.text or "")], rows_without_pii
    )


def test_encoding_preserves_null_and_duplicate_rows(spark, corpus_dir, docs, rows):
    encoded_df = corpus_pipeline.encode_tokens(spark, docs, corpus_dir)
    expected = [(doc_id, source, bool(text), True) for doc_id, text, source in rows]
    assert_same_rows(
        encoded_df.selectExpr("doc_id", "source", "n_tokens > 0", "decodes_to_text"),
        expected,
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], {})).collect()
        == []
    )
