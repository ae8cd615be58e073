"""Tests that check job results and console reports against hand-computed values for a small synthetic dataset."""

from decimal import Decimal

import pytest

from kerbpin.catalog import jobs
from tests.made_up import (
    address,
    cache_entry,
    make_message,
    point,
    ticket,
    write_tables,
)
from tests.support import assert_same_rows, parse_console_reports


def door(
    point_id: int,
    house: str,
    geometry: str | None,
    street: str = "ELM ST",
    code: int = 3,
) -> dict:
    return {
        **point(house, geometry, street, code),
        "addresspointid": point_id,
        "street_name": street.split()[0],
    }


def shape(
    source_file: str, address_id: int, house: str = "10", kind: str = "Point"
) -> dict:
    record = {
        "source_file": source_file,
        "record_no": address_id,
        "address_id": address_id,
        "h_no": house,
        "st_name": "ELM ST",
    }
    return {**record, "geometry": {"shape_type": kind, "x": -70.0, "y": 45.0}}


ADDRESS_CSV_LINES = [
    "POINT (-73 40.5),1,10,ELM,ELM ST,3,",
    ",3,30,ELM,ELM ST,3,",
    "POINT (-73 44),5,90,ELM,ELM ST,3,",
]

INPUT_TABLES = {
    "address_points": [
        door(1, "10", "POINT (-73 40)"),
        door(2, "10", "POINT (-73 41)"),
        door(3, "30", None),
        door(4, "1", "POINT (-74 42)", "OAK PL", code=4),
    ],
    "tickets": [
        ticket("1", "10", "Elm Street", violation_code="21", fine_amount="65"),
        ticket("2", "12", "ELM ST", violation_code="21", fine_amount="$65"),
        *[ticket("3", "90", "ELM ST", violation_code="021", fine_amount="10.5")] * 2,
        ticket("40", "10", "ELM ST", violation_code="7"),
        ticket("5", "1", "OAK PLACE", "Q"),
        ticket("6", "1", "OAK PL"),
        ticket("7", None, None, "??"),
    ],
    "ticket_messages": [
        make_message(0, ticket("1", "90", "ELM ST", issue_date="2025-01-01")),
        make_message(1, ticket("1", "10", "ELM ST", issue_date="2025-01-02")),
        make_message(
            2, ticket("8", "88", "ELM ST", issue_date="2025-03-04", violation_code="7")
        ),
        make_message(3, b""),
        make_message(4, b"[]"),
    ],
    "address_csv_lines": [
        {"file_name": "a", "line_no": n, "line_text": text}
        for n, text in enumerate(ADDRESS_CSV_LINES, 2)
    ],
    "address_shapes": [
        shape("a.shp", 3, "30"),
        shape("a.shp", 6),
        shape("b.shp", 7, kind="PolyLine"),
    ],
    "gazetteer": [
        {
            **address("90", "ELM ST"),
            "borough": "Brooklyn",
            "latitude": 44.0,
            "longitude": -73.0,
        }
    ],
    "geo_cache": [cache_entry("12", 40.0, street="ELM ST")],
    "violation_codes": [
        {"sheet_row": n, "violation_code": "21", "description": text}
        for n, text in enumerate("AB")
    ],
}

EXPECTED_RESULTS = {
    "address_refresh_changes": [
        (1, "changed", 1, 1),
        (2, "removed", 1, 0),
        (4, "removed", 1, 0),
        (5, "added", 0, 1),
    ],
    "address_sources_merge": [
        (1, "10", "ELM ST", -73.0, 40.0, "points", False),
        (2, "10", "ELM ST", -73.0, 41.0, "points", False),
        (3, "30", "ELM ST", -70.0, 45.0, "shapes", True),
        (4, "1", "OAK PL", -74.0, 42.0, "points", False),
        (6, "10", "ELM ST", -70.0, 45.0, "shapes", False),
    ],
    "unmatched_reasons": [
        ("OFFICER", "no_near_house", 2, 1),
        ("OFFICER", "street_in_other_borough", 1, 1),
        ("OFFICER", "no_street", 1, 0),
    ],
    "street_rule_comparison": [
        ("v5", 7, 2, 0, 200 / 7),
        ("v6", 7, 2, 0, 200 / 7),
        ("v7", 7, 3, 1, 300 / 7),
    ],
    "rematch_after_address_refresh": [
        ("1", "changed", "EXACT", "EXACT", -73.0, 40.0, -73.0, 40.5),
        ("40", "changed", "EXACT", "EXACT", -73.0, 40.0, -73.0, 40.5),
        ("2", "changed", "FUZZY", "FUZZY", -73.0, 40.0, -73.0, 40.5),
        ("3", "gained", "NONE", "EXACT", None, None, -73.0, 44.0),
        ("5", "lost", "EXACT", "NONE", -74.0, 42.0, None, None),
    ],
    "fines_by_violation": [
        (21, True, "B", 3, 2, Decimal("75.50")),
        (7, False, None, 1, 0, Decimal("0.00")),
        (None, False, None, 3, 0, Decimal("0.00")),
    ],
}

# Expected report rows, keyed by job and title. Rows are semicolon-separated and numbers are rounded.
EXPECTED_REPORTS = {
    "bronze_ticket_ingest": {
        "Bronze tickets": "2025-01-02 2025-03-04 3 1",
        "Examples of repeated summons numbers": "1 2",
    },
    "bronze_ticket_upsert": {"Rows by merge action": "inserted 1; kept 7; updated 1"},
    "message_quarantine": {"Rejected messages by reason": "empty 1; not_json_object 1"},
    "dedupe_tickets": {"Deduplication": "8 7"},
    "violation_codes_load": {
        "Violation codes: sample": "0 21 A NULL NULL; 1 21 B NULL NULL"
    },
    "address_shapes_import": {
        "Map files, the failed ones first": "b.shp failed 0 1; a.shp imported 2 0"
    },
    "borough_ticket_counts": {
        "Tickets per borough": "Brooklyn 6; Other/Unknown 1; Queens 1"
    },
    "gold_match_cascade": {
        "Gold rows and map rows by match type": "EXACT 5 3; FUZZY 1 1; NONE 4 0; ALL 10 4",
        "Shares of officer rows": "EXACT 3 37.5; FUZZY 1 12.5; NONE 4 50",
        "Streets with most unmatched officer rows": "1 ELM ST 2; 2 OAK PL 1; 3 NULL 1",
    },
    "gold_strict_v6": {"Strict gold": "7 4 57.1"},
    "match_basic": {"Basic match": "8 2 25"},
    "match_suffix_strip": {"Bare-name match": "6 4 66.7 2"},
    "match_failure_report": {"Streets that fail most often": "1 ELM ST 2; 2 NULL 1"},
    "match_v6": {
        "Match rates under v6": "7 4 57.1 9 44.4 2 28.6",
        "Failed keys in known boroughs": (
            "ELM ST 12 BROOKLYN; ELM ST 90 BROOKLYN; OAK PLACE 1 QUEENS; OAK PL 1 BROOKLYN"
        ),
    },
    "match_stored_dimensions": {
        "Matches by dimension": "export 8 4 50; shapes 8 1 12.5"
    },
    "publish_cached_documents": {"New addresses": "6 1"},
    "geocode_remote_service": {"Addresses by outcome": "hit 1; miss 4; incomplete 1"},
    "learn_missing_borough": {"Accuracy on held-out rows": "1 1 100"},
    "reconcile_topic_to_map": {
        "Bronze tickets": "2025-01-02 2025-03-04 3 1",
        "Gold rows and map rows by match type": "EXACT 1 1; FUZZY 1 0; NONE 1 0; ALL 3 1",
        "Messages and documents by fate": "published 1 1; superseded 1 0; camera 1 0; no_summons_number 2 0",
    },
}

# Expected row count of each printed sample, keyed by job and title.
EXPECTED_SAMPLE_SIZES = {
    "bronze_ticket_short_ingest": {"Short bronze tickets: sample": 5},
    "bronze_address_ingest": {"Bronze addresses: sample": 3},
    "match_stored_dimensions": {"Address export: sample": 3},
    "match_basic": {"Sample of the basic match": 8},
    "match_compact": {"Sample of the compact match": 8},
    "match_suffix_strip": {"Sample of bare-name matches": 4},
    "match_failure_report": {"Sample of bare-name failures": 3},
    "geocode_messages": {"Sample of geocoded messages": 5},
}


@pytest.fixture(scope="module")
def city_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("city"), **INPUT_TABLES)


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_job_returns_expected_rows(spark, city_dir, name):
    assert_same_rows(jobs()[name](spark, city_dir), EXPECTED_RESULTS[name])


@pytest.mark.parametrize("name", EXPECTED_REPORTS | EXPECTED_SAMPLE_SIZES)
def test_job_prints_expected_reports(spark, city_dir, capsys, name):
    def round_if_numeric(cell: str) -> str:
        return f"{float(cell):.3g}" if cell.replace(".", "").isdecimal() else cell

    jobs()[name](spark, city_dir)
    reports = parse_console_reports(capsys.readouterr().out)
    for title, expected_rows in EXPECTED_REPORTS.get(name, {}).items():
        assert sorted(
            " ".join(map(round_if_numeric, row)) for row in reports[title]
        ) == sorted(expected_rows.split("; "))
    for title, expected_count in EXPECTED_SAMPLE_SIZES.get(name, {}).items():
        assert len(reports[title]) == expected_count


def test_reports_include_every_shapefile_and_borough_code(spark, tmp_path, capsys):
    shapes = [shape(f"{number:03d}.shp", number) for number in range(300)]
    points = [point("1", code=code) for code in reversed(range(150))]
    input_dir = write_tables(
        tmp_path, address_shapes=shapes, address_points=points, tickets=[]
    )
    jobs()["address_shapes_import"](spark, input_dir)
    jobs()["join_code_profile"](spark, input_dir)
    reports = parse_console_reports(capsys.readouterr().out)
    assert reports["Map files, the failed ones first"] == [
        [row["source_file"], "imported", "1", "0"] for row in shapes
    ]
    assert reports["Borough codes of addresses"] == [[str(code)] for code in range(150)]
