import pytest
from pyspark.sql import DataFrame

from tests.llm.corpus import documents, edge_case_documents


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    return edge_case_documents()


@pytest.fixture(scope="session")
def corpus_dir(spark, rows, tmp_path_factory) -> str:
    """Directory with a ``documents`` table of the edge-case rows, split across several files."""
    data_dir = tmp_path_factory.mktemp("corpus")
    documents(spark, rows).repartition(3).write.parquet(
        str(data_dir / "documents.parquet")
    )
    return str(data_dir)


@pytest.fixture(scope="session")
def docs(spark, corpus_dir) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir}/documents.parquet")


@pytest.fixture(scope="session")
def no_docs(spark) -> DataFrame:
    return documents(spark, [])
