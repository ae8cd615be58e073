"""Helpers for printing short job reports to the console."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame


def print_report(title: str, df: DataFrame, rows: int = 20) -> None:
    """Print the first ``rows`` rows of ``df`` under a title."""
    print(f"== {title}")
    df.show(rows, truncate=False)


def print_full_report(title: str, df: DataFrame) -> None:
    """Print every row of ``df``, fetching one partition at a time to the driver."""
    print_rows(title, df.columns, df.toLocalIterator())


def print_rows(title: str, columns: Sequence[str], rows: Iterable[Sequence]) -> None:
    """Print a title and a header of ``columns``, then stream ``rows`` to the console."""
    print(f"== {title}")
    print(*columns, sep=" | ")
    for row in rows:
        print(*("NULL" if value is None else value for value in row), sep=" | ")


def print_schema_and_sample(title: str, df: DataFrame, rows: int = 5) -> None:
    """Print the schema of ``df`` and its first ``rows`` rows."""
    print(f"== {title}: schema")
    df.printSchema()
    print_report(f"{title}: sample", df, rows)
