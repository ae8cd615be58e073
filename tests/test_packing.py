"""Tests that packing and unpacking rows is lossless."""

from itertools import product

from pyspark.sql import functions as F

from kerbpin.lineage import checkpoint_frame
from kerbpin.operators.packing import PackedRows
from tests.support import assert_same_rows

# Synthetic values; the edge cases deliberately contain reserved marker bytes or invalid UTF-8.
PLAIN_TEXT_VALUES = [None, b"", b" ", b"null", b'a,"b"\\\n', b"\x00", "Élm 🚗".encode()]
EDGE_CASE_TEXT_VALUES = [b"\x1e", b"\x1f", b"a\x1fb", b"\xff", b"\xc3", b"\x89"]


def test_all_values_round_trip_and_only_edge_case_rows_stay_unpacked(spark):
    cases = product(
        PLAIN_TEXT_VALUES + EDGE_CASE_TEXT_VALUES,
        PLAIN_TEXT_VALUES + EDGE_CASE_TEXT_VALUES,
        [None, 0, -(2**31)],
    )
    rows = [(str(key), 0.1 * key, *case) for key, case in enumerate(cases)]
    binary_df = spark.createDataFrame(
        rows, "key string, share double, first binary, second binary, year int"
    )
    string_df = binary_df.withColumns(
        {name: F.col(name).cast("string") for name in ("first", "second")}
    )
    packed = PackedRows(string_df, ["key"])
    unpacked_df = packed.unpack(checkpoint_frame(packed.rows))
    assert unpacked_df.dtypes == string_df.dtypes
    assert_same_rows(
        unpacked_df.withColumns(
            {name: F.col(name).cast("binary") for name in ("first", "second")}
        ),
        binary_df,
    )
    assert (
        packed.rows.filter(F.isnull("_values")).count()
        == 3 * len(PLAIN_TEXT_VALUES) ** 2
    )
