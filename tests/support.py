"""Test helpers for comparing results and running with alternative Spark configurations."""

import io
import json
import math
import os
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import redirect_stdout, suppress
from itertools import repeat
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Force small tables through the large-data code paths: disable auto-broadcast and lower the hot key threshold.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.kerbpin.join.hotKeyRows": "3",
}


def local_session() -> SparkSession:
    """Return a local SparkSession tuned for short jobs, with one task retry and a time zone that observes DST."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return SparkSession.builder.master("local[4,2]").config(map=settings).getOrCreate()


def get_data_dir(scale: str) -> str:
    """Return the sample data directory for the given scale factor."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan of ``df`` as a string."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain()
    return plan.getvalue()


def get_max_partition_rows(df: DataFrame) -> int:
    """Return the row count of the largest partition of ``df``."""
    return max(
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    )


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the shuffle bytes written by ``action``, polling as it runs because Spark soon deletes the files."""
    local_dirs = list(
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    sizes = {}
    finished = False
    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(action)
        while not finished:
            finished = bool(wait([future], timeout=0.1).done)
            for path in list_shuffle_files() - existing_files:
                with suppress(FileNotFoundError):
                    sizes[path] = path.stat().st_size
    future.result()
    return sum(sizes.values())


def list_files_recursively(directory: str | Path) -> set[Path]:
    """Return all files and subdirectories under ``directory``."""
    return set(Path(directory).rglob("*"))


def create_duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Create a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{pattern}')"
        )
    return connection


def assert_same_rows(
    actual: DataFrame | Iterable,
    expected: DataFrame | Iterable,
    tolerance: float = 1e-9,
) -> None:
    """Assert that rows match in any order, counting duplicates. Floats must agree to ten digits or ``tolerance``."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for got, wanted in zip(actual, expected, strict=False):
        rows_match = len(got) == len(wanted) and all(
            map(_values_match, got, wanted, repeat(tolerance))
        )
        assert (
            rows_match
        ), f"{got} != {wanted} (of {len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _sort_rows(rows: DataFrame | Iterable) -> list[tuple]:
    def sort_key(row: tuple) -> list[str]:
        return [
            f"{value + 0.0:.8g}" if isinstance(value, float) else repr(value)
            for value in row
        ]

    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(map(tuple, rows), key=lambda row: (sort_key(row), repr(row)))


def _values_match(got: object, wanted: object, tolerance: float) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-10, abs_tol=tolerance)
    return got == wanted


class FakeSearchIndex:
    """Fake search index backed by JSON files. Documents are upserted by ID, and an ID-only document is a delete."""

    def __init__(self, index_dir: Path):
        self.settings = {
            "spark.kerbpin.index.format": "json",
            "spark.kerbpin.index.option.path": str(index_dir),
        }
        self.documents: dict[str, dict] = {}
        self._folder = index_dir
        self._seen: set[Path] = set()

    def receive(self) -> list[dict]:
        """Ingest and return the documents written since the last call."""
        new_files = set(self._folder.glob("*.json")) - self._seen
        self._seen |= new_files
        updates = [
            json.loads(line)
            for path in new_files
            for line in path.read_bytes().splitlines()
        ]
        latest = self.documents | {document["doc_id"]: document for document in updates}
        self.documents = {
            doc_id: document for doc_id, document in latest.items() if len(document) > 1
        }
        return updates


def parse_console_reports(output: str) -> dict[str, list[list[str]]]:
    """Parse a job's console output into rows of cells keyed by report title, excluding header rows."""
    reports = {}
    for block in f"\n{output}".split("\n== ")[1:]:
        title, *lines = block.split("\n")
        rows = [
            line.removeprefix("|").removesuffix("|").split("|")
            for line in lines
            if line[:1] not in ("", "+")
        ]
        reports[title] = [[cell.strip() for cell in row] for row in rows[1:]]
    return reports
