"""Tests for readers of formats and connectors not covered by the sample tables."""

from itertools import groupby

import pytest

from kerbpin import schemas
from kerbpin.plans.bronze.dimensions import violation_codes_load
from kerbpin.settings import configured
from kerbpin.sources.address_export import parse_export_lines, read_address_export
from kerbpin.sources.messages import decode_tickets, read_messages
from kerbpin.sources.tables import MissingTableError, read_tickets, repartition_input
from tests.made_up import make_edge_case_tables, make_message
from tests.support import assert_same_rows, get_max_partition_rows, get_physical_plan


def test_invalid_integer_nulls_one_field_and_malformed_json_nulls_all_fields(spark):
    # Synthetic messages; the last four are deliberately malformed.
    expected = {
        b'{"summons_number":7,"vehicle_year":2020}': ("7", 2020),
        b'{"summons_number":" 7","vehicle_year":"2020"}': (" 7", None),
        b'{"vehicle_year":2020.0,"summons_number":"7"}': ("7", None),
        b'{"vehicle_year":2147483648,"summons_number":"7"}': ("7", None),
        b'{"summons_number":"1","vehicle_year":{"a":1,"a":2}}': ("1", None),
        b'{"summons_number":55.00,"vehicle_year":-0}': ("55.00", 0),
        b'{"summons_number" : 1e2 ,"vehicle_year":[2020]}': ("1e2", None),
        b'{"vehicle_year":-7,"summons_number":12345678.90}': ("12345678.90", -7),
        b'{"summons_number":{"a":[1.50,"2"]},"vehicle_year":true}': (
            '{"a":[1.50,"2"]}',
            None,
        ),
        rb'{"summons_number":"\": 1.0,","vehicle\u005fyear":"2020"}': ('": 1.0,', None),
        b'{"summons_number":1.0,2:3}': (None, None),
        b'{"summons_number":01.0}': (None, None),
        b'{"summons_number":"7","vehicle_year":2020': (None, None),
        b'{"summons_number":"7\n,"vehicle_year":2020}': (None, None),
    }
    messages = spark.createDataFrame(
        [make_message(0, body) for body in expected], schemas.MESSAGE
    )
    decoded = decode_tickets(
        messages, ["summons_number", "vehicle_year"], keep=["msg_value"]
    )
    assert {bytes(row[0]): row[1:] for row in decoded.collect()} == expected


def test_filtered_messages_are_parsed_once(spark, sample_dir):
    decoded = decode_tickets(read_messages(spark, sample_dir)).filter(
        "summons_number IS NOT NULL"
    )
    assert get_physical_plan(decoded).count("from_json") == 1


def test_csv_files_and_line_table_produce_same_rows(spark, awkward_dir, tmp_path):
    for name, lines in groupby(
        make_edge_case_tables()["address_csv_lines"], lambda line: line["file_name"]
    ):
        (tmp_path / name).write_text(
            "".join(line["line_text"] + "\n" for line in lines), encoding="utf-8"
        )
    expected = read_address_export(spark, awkward_dir)
    with configured(spark, {"spark.kerbpin.addressExport.path": str(tmp_path)}):
        assert_same_rows(read_address_export(spark, "unused"), expected)


def test_malformed_csv_line_does_not_affect_other_lines(spark):
    # Synthetic, deliberately malformed lines.
    malformed = [
        'a,,"unclosed',
        '"',
        'a,,"b"c"d,e',
        "a,,b\uffffc,d",
        "," * 30_000,
        'a,,"b""',
        '"a" ,,b',
    ]
    raw_lines = [
        text for n, line in enumerate(malformed) for text in (line, f"sound,{n}")
    ]
    lines = spark.createDataFrame(
        [("a.csv", n, text) for n, text in enumerate(raw_lines, 2)], schemas.EXPORT_LINE
    )
    points = parse_export_lines(lines.coalesce(1)).collect()
    assert [row[:2] for row in points[1::2]] == [
        ("sound", n) for n in range(len(malformed))
    ]


def test_csv_parsing_preserves_unicode_noncharacters(spark):
    house = "1\uffff2\ufffe1\ufffe0"
    lines = spark.createDataFrame(
        [("a.csv", 2, f",7,{house},ELM")], schemas.EXPORT_LINE
    )
    assert_same_rows(
        parse_export_lines(lines).select("house_number", "street_name"),
        [(house, "ELM")],
    )


def test_violation_codes_load_accepts_csv_and_raises_when_missing(spark, tmp_path):
    with pytest.raises(MissingTableError, match="violation_codes is missing"):
        violation_codes_load(spark, str(tmp_path))
    csv_text = 'sheet_row,violation_code,description,fine_core,fine_other\n2,07,"Red\n""light""",50,varies\n'
    (tmp_path / "violation_codes.csv").write_text(csv_text)
    assert_same_rows(
        violation_codes_load(spark, str(tmp_path)), [(2, 7, 'Red\n"light"', 50, None)]
    )


def test_input_is_repartitioned_only_when_configured(spark, sample_dir):
    tickets = read_tickets(spark, sample_dir)
    assert repartition_input(tickets) is tickets
    with configured(spark, {"spark.kerbpin.input.partitions": "4"}):
        assert get_max_partition_rows(repartition_input(tickets)) < tickets.count() / 3
