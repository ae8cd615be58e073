"""Test column expressions against hand-computed expected values."""

from datetime import date, datetime
from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql import functions as F

from kerbpin.functions import boroughs, common, geometry, houses, streets, tickets


@pytest.fixture
def check(spark):
    def assert_column_values(column_fn, expected: dict, input_type: str = "string"):
        input_df = spark.createDataFrame(
            [(value,) for value in expected], f"value {input_type}"
        )
        assert dict(input_df.select("value", column_fn("value")).collect()) == expected

    return assert_column_values


# Maps raw street names to their expected v5, v6 and v7 keys.
STREET_KEYS = {
    "East 71st Street": ("E 71 ST", "E 71 ST", "E 71 ST"),
    "WEST  4TH ST": ("W 4 ST", "W 4 ST", "W 4 ST"),
    "NB 5 AVENUE @ E 10 ST": ("5 AVE", "5 AVE", "5 AVE"),
    "N/B ELM ROAD": ("NB ELM RD", "NB ELM RD", "ELM RD"),
    "W/S OF BROADWAY": ("WS OF BROADWAY", "BROADWAY", "BROADWAY"),
    "S/B N/S OF ELM ROAD": ("SB NS OF ELM RD", "SB NS OF ELM RD", "ELM RD"),
    "6 AVE": ("6 AVE", "6 AVE", "AVE OF THE AMERICAS"),
    "6TH AVE": ("6 AVE", "6 AVE", "6 AVE"),
    "16 AVE": ("16 AVE", "16 AVE", "16 AVE"),
    "8 AVE & W 30": ("8 AVE & W 30", "8 AVE & W 30", "EIGHTH AVE"),
    "BROADWAY AT 5 ST": ("BROADWAY AT 5 ST", "BROADWAY AT 5 ST", "BROADWAY AT 5 ST"),
    "BROADWAY  AT 5 ST": ("BROADWAY AT 5 ST", "BROADWAY AT 5 ST", "BROADWAY"),
    "Eastern Pky": ("EASTERN PKWY", "EASTERN PKWY", "EASTERN PKWY"),
    "AVENUE V": ("AVE V", "AVENUE V", "AVE V"),
    "SAINT JOHNS PLACE": ("SAINT JOHNS PLACE", "SAINT JOHNS PLACE", "ST JOHNS PL"),
    "O'BRIEN RD.": ("OBRIEN RD", "OBRIEN RD", "OBRIEN RD"),
    "5THOMAS ST": ("5OMAS ST", "5OMAS ST", "5OMAS ST"),
    "NORTH OCEAN DRI": ("NORTH OCEAN DRI", "N OCEAN DR", "N OCEAN DRI"),
    "BQE EXP": ("BQE EXPY", "BQE EXP", "BQE EXPY"),
    "MAIN AVES": ("MAIN AVE", "MAIN AVE", "MAIN AVES"),
    "Westé Road\t": ("WESTÉ ROAD\t", "WESTÉ ROAD\t", "WESTÉ RD\t"),
    "  ": ("", "", ""),
    None: (None, None, None),
}


@pytest.mark.parametrize(("index", "rule_set"), list(enumerate(["v5", "v6", "v7"])))
def test_street_keys(check, index, rule_set):
    expected = {raw_name: keys[index] for raw_name, keys in STREET_KEYS.items()}
    check(partial(streets.street_key, rule_set=rule_set), expected)


@pytest.mark.parametrize(
    ("rule_set", "expected"),
    [
        ("basic", {" O'Brien-Ash Rd. ": "OBRIEN-ASH RD"}),
        ("compact", {"Main St": "MS", "W 4TH ST.": "W4THST"}),
        ("compact_folded", {"Main St": "MAINST"}),
        ("bare", {"Elm Av": "ELM AV", "East 71st Street": "71ST"}),
        (
            "suffix_strip",
            {"Elm Av": "ELM", "8 AVE & W 30": "8    30", "Elm Avé": "ELM AV"},
        ),
    ],
)
def test_simple_street_keys(check, rule_set, expected):
    check(partial(streets.street_key, rule_set=rule_set), expected)


def test_rejects_unknown_rule_sets_and_alias_lists():
    with pytest.raises(ValueError, match="v9"):
        streets.street_key("street", "v9")
    with pytest.raises(ValueError, match="longest"):
        boroughs.borough_key("county", "longest")


def test_street_key_normalisation_converges_without_iteration_limit(check):
    expected = {
        "ELM ST": ("ELM ST", 0),
        "": ("", 0),
        "6 AVE": ("AVE OF THE AMERICAS", 1),
        "7 AVENUE": ("SEVENTH AVE", 2),
        "NB " * 500 + "ELM": ("ELM", 500),
    }
    check(
        lambda key: streets.normalise_until_stable(key).dropFields("previous"), expected
    )


def test_house_keys(check):
    check(
        houses.house_digits,
        {"  007": "7", "123-45": "12345", "N/A": "", "0": "", "１2": "2", None: None},
    )
    check(houses.house_segment, {" 123-45": "123", "-7": "", "12a": "12a", None: None})
    check(houses.house_without_dashes, {"12-4\ta ": "124a", None: None})
    check(houses.has_house_digits, {"010": True, "00": False, "N": False, None: False})
    check(
        houses.house_integer,
        {"2147483647": 2**31 - 1, "2147483648": None, "9" * 30: None, "": None},
    )


def test_boroughs(check):
    check(
        boroughs.borough_key,
        {"kings": "BROOKLYN", "K ": "UNKNOWN", "BKLYN": "UNKNOWN", None: "UNKNOWN"},
    )
    check(
        partial(boroughs.borough_key, alias_list="silver"),
        {"BKLYN": "BROOKLYN", "KING": "UNKNOWN"},
    )
    check(
        partial(boroughs.borough_key, alias_list="extended"),
        {"qns.": "QUEENS", "BRON": "BRONX"},
    )
    check(
        boroughs.borough_display_name, {"Kings": "Brooklyn", "KINGS": "Other/Unknown"}
    )
    check(
        boroughs.borough_of_code,
        {1: "MANHATTAN", 5: "STATEN ISLAND", 0: None, None: None},
        "int",
    )


def test_address_text(check):
    format_with_county = partial(boroughs.address_text, F.lit("12"), F.lit("Elm St"))
    check(
        format_with_county,
        {"Q": "12 Elm St, Queens", "q": "12 Elm St, NY", None: "12 Elm St, NY"},
    )
    check(
        lambda house: boroughs.address_text(house, F.lit("Elm St"), F.lit("Q")),
        {"": None, None: None},
    )


def test_point_coordinates(check):
    expected = {
        "POINT (-73.5 40.5)": (-73.5, 40.5),
        "POINT (-73.9.1 4)": (None, 4.0),
        "point (1 2)": (None, None),
    }
    check(
        lambda wkt: F.struct(*geometry.point_coordinates(wkt)),
        {**expected, "POINT( 1  2 )": (1.0, 2.0)},
    )
    parse_strict = partial(geometry.point_coordinates, strict=True)
    check(
        lambda wkt: F.struct(*parse_strict(wkt)),
        {**expected, "POINT( 1  2 )": (None, None)},
    )


def test_great_circle_distance(check):
    equatorial_distance = partial(
        geometry.great_circle_metres, F.lit(0.0), F.lit(179.5), F.lit(0.0)
    )
    expected = {
        179.5: 0.0,
        -179.5: pytest.approx(111_194.93),
        -0.5: pytest.approx(20_015_086.8),
    }
    check(equatorial_distance, expected, "double")


def test_numeric_string_parsing(check):
    check(
        common.cell_number,
        {" 07 ": 7, "1234567890": None, "-1": None, "7\n": None, "": None},
    )
    check(
        partial(common.integer_field, integer_type="int"),
        {"-3": -3, "3.0": None, "2147483648": None},
    )
    check(
        tickets.fine_value,
        {" 55.5": Decimal("55.50"), "$55": None, "5.": None, "1.234": None},
    )
    check(tickets.issuer_type, {"36": "CAMERA", "07": "OFFICER", None: "OFFICER"})


def test_date_and_time_parsing(check):
    expected_date = date(2025, 3, 14)
    check(
        tickets.issue_day,
        {
            "2025-03-14Tx": expected_date,
            "2025-03-14": expected_date,
            "03/14/2025": expected_date,
        },
    )
    check(
        tickets.issue_day,
        dict.fromkeys(["2025-03-14 00:00", "02/29/2025", "2025-3-14", "0000-01-01"]),
    )
    check(
        tickets.minute_of_day,
        {"1205A": 5, "1205P": 725, "0742P": 1182, "0042A": None, "07X2A": None},
    )


def test_wall_clock_times_ignore_daylight_saving(check):
    new_york_dst_gap_time = datetime(2025, 3, 9, 2, 30, 59)
    check(
        tickets.hour_start,
        {new_york_dst_gap_time: datetime(2025, 3, 9, 2)},
        "timestamp_ntz",
    )
    minutes_since_noon = partial(
        tickets.minutes_since_issue,
        issue_date=F.lit("2025-03-08"),
        violation_time=F.lit("1200P"),
    )
    check(minutes_since_noon, {new_york_dst_gap_time: 14 * 60 + 30}, "timestamp_ntz")
