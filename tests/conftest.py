import pytest
from pyspark.sql import SparkSession

from tests.made_up import make_edge_case_tables, write_tables
from tests.support import get_data_dir, local_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return local_session()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory with about 10,000 tickets and their related tables."""
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Directory of small edge-case tables with nulls, duplicates, ties and malformed values."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Directory in which every input table exists but has no rows."""
    return write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(make_edge_case_tables(), [])
    )


@pytest.fixture(scope="session")
def blank_dir(tmp_path_factory) -> str:
    """Directory of tickets, addresses and cache entries in which every value is null."""
    null_rows = [{}, {}]
    return write_tables(
        tmp_path_factory.mktemp("blank"),
        tickets=null_rows,
        address_points=null_rows,
        geo_cache=null_rows,
    )


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "lake")
