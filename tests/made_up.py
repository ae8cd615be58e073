"""Synthetic input tables for tests, including intentionally malformed rows."""

import json
import random
from datetime import datetime, timedelta
from itertools import chain
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from kerbpin import schemas
from kerbpin.lineage import checkpoint_frame

_SCHEMAS = {
    "tickets": schemas.TICKET,
    "ticket_messages": schemas.MESSAGE,
    "address_points": schemas.ADDRESS_POINT,
    "address_csv_lines": schemas.EXPORT_LINE,
    "address_shapes": schemas.SHAPE_RECORD,
    "gazetteer": schemas.GAZETTEER,
    "geo_cache": schemas.GEO_CACHE,
    "violation_codes": schemas.VIOLATION_SHEET,
    "geocoder_responses": schemas.GEOCODER_REQUEST,
}

START = datetime(2025, 7, 1)

_LONG_NAME = "DOCTOR ANNABELLE WINTERBOTTOM MEMORIAL PKWY"
_OFFICIAL_STREETS = [
    "E 10 ST",
    "OAK AVE",
    "ELM DR",
    "ASH DR",
    "AVE OF THE AMERICAS",
    _LONG_NAME,
]
_EDGE_CASE_STREETS = [
    *(
        None,
        "",
        "  ",
        "UNKNOWN",
        "East 10th Street",
        "w/s of oak avenue",
        " OAK  AVE. ",
        "Oak Av",
    ),
    *(
        "NB E 10 ST @ OAK AVE",
        "SB Oak Avenue @ Elm Dr @ Ash",
        "OAK AVE @ ",
        "ELM DR @ ELM DR",
        "NB @ X",
    ),
    *(
        "6TH AVE",
        "6 AVE",
        "7 6 AVE",
        "ELM DRIVE",
        "ASH DRIVE",
        "ELM\tDR",
        "ELM\u00a0DR",
        "Élm Dr",
    ),
    *(
        "OAK AVÉ",
        "ÉAST ÉROAD",
        "OKA AVE",
        "E 11 ST",
        "ELM DR  AT OAK",
        "ELM DR AT OAK",
        "OAK AVE\n",
    ),
    *(
        "ELM DR & OAK\nAVE",
        "EAST_END ROA",
        "NB " * 40 + "1STSTST ST",
        "5THOMAS AVES",
        "O'ELM #2 / 3",
    ),
    *(
        _LONG_NAME.replace("BELLE", "BELE").replace("ORIAL", "ORIEL"),
        "X" + _LONG_NAME,
        "ELM " * 600,
    ),
]
_HOUSES = ["2", "4", "10", "12", "13", "14", "16", "22", "30"]
_EDGE_CASE_HOUSES = [
    *(
        None,
        "",
        " ",
        "0",
        "N/A",
        "012",
        "12A",
        "1-2",
        " 12 ",
        "-7",
        "12\t",
        "１２",
        "18",
        "26",
    ),
    *("2147483647", "2147483645", "2147483649", "99999999999999999999"),
]
_COUNTIES = ["K", "K", "BX", "NY"]
_EDGE_CASE_COUNTIES = [
    None,
    "",
    "k",
    "K ",
    "Kings",
    "BKLYN",
    "KING",
    "M",
    "B",
    " brooklyn ",
    "ZZ",
    "QNS.",
]
_EDGE_CASE_GEOMETRIES = [
    *(
        None,
        "",
        "POINT EMPTY",
        "POINT (0 0)",
        "point (-73.9 40.7)",
        "POINT(-73.9001  40.7001 )",
    ),
    *(
        "POINT (-73.9.1 40.7)",
        "POINT (- 40.71)",
        "POINT (-73.9 40..7)",
        "POINT (-200 95)",
    ),
    *("SRID=4326;POINT (-73.9 40.7)", "POINT (179.9999 10)", "POINT (20 89.9999)"),
]
_DATES = ["2025-03-14T00:00:00.000", "2025-03-15", "03/14/2025"]
_EDGE_CASE_DATES = [
    None,
    "",
    "2025-02-30",
    "13/01/2025",
    "2025-03-14 08:00",
    "0000-01-01",
    "1025-3-4",
    "9999-12-31",
]
_MALFORMED_MESSAGES = [
    *(
        None,
        b"",
        b" \t\r\n",
        b"{}",
        b"[]",
        b"7",
        b"null",
        b"plain text",
        b'[{"summons_number":"1"}]',
    ),
    *(
        b'{"summons_number":"1","street_name":"OA',
        b'{"street_name":"OAK\n,"summons_number":"2"}',
    ),
    *(
        b'{"Summons_Number":"3"}',
        b'{"summons_number":null}',
        b'{"summons_number":"  "}',
    ),
    b'{"summons_number":4,"house_number":12,"plate_id":{"a":[1,2]},"extra":{"summons_number":"5"}}',
]
BODIES_BY_OUTCOME = {
    "hit": [
        *(
            '[{"lat":"40.7","lon":"-73.9"}]',
            '[\n {"lat": 40.7, "lon": -73.9},\n {"lat": 1, "lon": 2}\n]\n',
        ),
        '[{"area":{"lat":"1","lon":"2"},"lat":"40.7","lon":"-73.9"}]',
    ],
    "miss": ["[]", " [ ]\n"],
    "unreadable": [
        *(
            "",
            "null",
            "{}",
            "<html>Busy</html>",
            "[null]",
            "[7]",
            "[{}]",
            "[] and more",
            "[busy]",
        ),
        *(
            '{"lat":"40.7","lon":"-73.9"}',
            '[{"lat":"40.7","lon":"-73.9"}',
            "[{'lat':'40.7','lon':'-73.9'}]",
        ),
        *(
            '[{"lat":"n/a","lon":"-73.9"},{"lat":"1","lon":"2"}]',
            '[{"lat":"40.7","lon":null}]',
        ),
        *(
            '[{"lat":"NaN","lon":"-73.9"}]',
            '[{"lat":"95","lon":"-73.9"}]',
            '[{"lat":"40.7","lon":"-73.9","box":[1]',
        ),
    ],
}


def write_table(path: Path, name: str, rows: list[dict]) -> None:
    """Write ``rows`` to Parquet with the schema of input table ``name``. Omitted columns are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(_SCHEMAS[name])), path)


def write_tables(input_dir: Path, **tables: list[dict]) -> str:
    """Write each table to ``input_dir`` and return the directory path."""
    for name, rows in tables.items():
        write_table(input_dir / f"{name}.parquet", name, rows)
    return str(input_dir)


def make_request_log(*requests: tuple) -> list[dict]:
    """Build sequentially numbered geocoder request rows from (text, status, latency, body) tuples."""
    return [
        dict(zip(schemas.GEOCODER_REQUEST.names, (n, *row), strict=True))
        for n, row in enumerate(requests)
    ]


def ticket(
    number: str | None,
    house: str | None,
    street: str | None = "E 10 ST",
    county="K",
    **extra_fields,
) -> dict:
    return {"summons_number": number, **address(house, street, county), **extra_fields}


def make_large_tickets(count: int, n_bytes: int) -> list[dict]:
    """Build tickets numbered from 1, each with a matching house number and ``n_bytes`` of incompressible text."""
    rng = random.Random(0)
    numbers = map(str, range(1, count + 1))
    return [
        ticket(number, number, violation_description=rng.randbytes(n_bytes // 2).hex())
        for number in numbers
    ]


def make_street_addresses(spark: SparkSession, count: int) -> DataFrame:
    """Build silver addresses on one street, with house numbers 10, 20, 30, ... and distinct coordinates."""
    keys = [
        "'ELM ST' AS st_name",
        "string(10 * id) AS h_num_addr",
        "'BRONX' AS boro_name",
    ]
    # Checkpoint to mimic a real table; otherwise the optimizer would constant-fold the street name.
    return checkpoint_frame(
        spark.range(1, count + 1).selectExpr(
            *keys, "sin(id) AS longitude", "cos(id) AS latitude"
        )
    )


def address(
    house: str | None, street: str | None = "E 10 ST", county: str | None = "K"
) -> dict:
    return {"house_number": house, "street_name": street, "violation_county": county}


def point(
    house: str | None,
    geometry: str | None = "POINT (-73.9 40.7)",
    street="E 10 ST",
    code=3,
) -> dict:
    return {
        "house_number": house,
        "full_street_name": street,
        "boroughcode": code,
        "the_geom": geometry,
    }


def cache_entry(
    house: str | None, lat: float | None, lon: float | None = -73.9, **address_kwargs
) -> dict:
    return {
        **address(house, **address_kwargs),
        "coords": None if lat is None else {"lat": lat, "lon": lon},
    }


def make_message(
    offset: int, body: dict | bytes | None, minutes: int = 0, partition: int = 0
) -> dict:
    value = (
        json.dumps(body, ensure_ascii=False).encode()
        if isinstance(body, dict)
        else body
    )
    sent_at = START + timedelta(minutes=minutes)
    return {
        "msg_offset": offset,
        "msg_partition": partition,
        "msg_time": sent_at,
        "msg_value": value,
    }


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate all input tables from low-cardinality values to force many kinds of key collision."""
    generator = _RowGenerator(seed)
    tickets = [generator.ticket() for _ in range(700)]
    return {
        "tickets": [*tickets, *tickets[:30], *[ticket(None, "18")] * 350, {}],
        "ticket_messages": generator.messages(300),
        "address_points": [generator.point() for _ in range(160)],
        "address_csv_lines": [
            *generator.export_lines("a.csv", 90),
            *generator.export_lines("b.csv", 70),
        ],
        "address_shapes": [generator.shape(record_no) for record_no in range(200)],
        "gazetteer": [generator.listing() for _ in range(150)],
        "geo_cache": [generator.cache_entry() for _ in range(300)],
        "violation_codes": [generator.sheet_row(row_no) for row_no in range(15)],
        "geocoder_responses": make_request_log(
            *(generator.request() for _ in range(500))
        ),
    }


class _RowGenerator(random.Random):
    def either(self, typical_values: list, edge_cases: list):
        return self.choice(edge_cases if self.random() < 0.35 else typical_values)

    def degrees(self, start: float) -> float:
        return float(f"{start + self.random() * 0.006:.7f}")

    def coordinate(self, start: float) -> float | None:
        return (
            self.choice([None, start, 200.0])
            if self.random() < 0.2
            else self.degrees(start)
        )

    def address(self) -> dict:
        return address(
            self.either(_HOUSES, _EDGE_CASE_HOUSES),
            self.either(_OFFICIAL_STREETS, _EDGE_CASE_STREETS),
            self.either(_COUNTIES, _EDGE_CASE_COUNTIES),
        )

    def ticket(self) -> dict:
        return {
            **self.address(),
            "summons_number": (
                self.choice([None, "", "07"])
                if self.random() < 0.1
                else str(self.randrange(500))
            ),
            "issue_date": self.either(_DATES, _EDGE_CASE_DATES),
            "violation_time": self.either(
                ["0742A", "1205A", "1259P"], [None, "0042A", "1360P", "742A"]
            ),
            "violation_code": self.either(
                ["21", "21", "36"], [None, "", "7", "07", " 5", "XX", "1234567890"]
            ),
            "fine_amount": self.either(
                ["55", "65.5"], [None, "$55", " 9.99 ", "1.234", "999999999.99", "5."]
            ),
            "street_code1": self.either(["0", None, ""], [str(self.randrange(400))]),
            "violation_precinct": self.choice([None, "0", "61", "62"]),
            "issuing_agency": self.choice([None, "T", "P"]),
            "vehicle_year": self.choice([None, 2020]),
        }

    def messages(self, count: int) -> list[dict]:
        years = [2020, "2020", "unknown", 2020.5, 2**31, -1, True, [1], None]
        tickets = [
            {**self.ticket(), "vehicle_year": self.choice(years)} for _ in range(count)
        ]
        bodies = [
            *tickets,
            *tickets[:20],
            *_MALFORMED_MESSAGES,
            *_MALFORMED_MESSAGES[:4],
        ]
        return [
            make_message(
                offset,
                body,
                minutes=self.randrange(0, 300, 30),
                partition=self.randrange(3),
            )
            for offset, body in enumerate(bodies)
        ]

    def point(self) -> dict:
        street = self.either(
            _OFFICIAL_STREETS, [None, "", "East 10th Street", "OAK  AVENUE", "6 AVE"]
        )
        geometry = self.either(
            [f"POINT ({self.degrees(-73.9)} {self.degrees(40.7)})"],
            _EDGE_CASE_GEOMETRIES,
        )
        return {
            **point(
                self.either(_HOUSES, _EDGE_CASE_HOUSES),
                geometry,
                street,
                self.either([3], [1, 2, 2, 0, None]),
            ),
            "addresspointid": self.choice([None, *range(60)]),
            "street_name": self.choice([None, "", "10", "OAK", "ELM", "10TH"]),
            "zipcode": self.choice([None, "00169", "  "]),
        }

    def export_lines(self, file_name: str, count: int) -> list[dict]:
        header = "the_geom,Address Point ID,House Number,Street Name,Full Street Name,Borough Code,Zip Code"
        rows = (
            [row[name] for name in schemas.ADDRESS_POINT.names]
            for row in (self.point() for _ in range(count))
        )
        edge_cases = [
            "",
            "   ",
            ",,,,,,",
            "POINT (1 2),9",
            '"","9x","12, REAR","A ""B""",ELM DR,1A,"",more,cells',
        ]
        lines = [
            header,
            *(
                ",".join("" if cell is None else str(cell) for cell in row)
                for row in rows
            ),
            *edge_cases,
        ]
        return [
            {"file_name": file_name, "line_no": n, "line_text": line}
            for n, line in enumerate(lines, 1)
        ]

    def shape(self, record_no: int) -> dict:
        source_file = self.choice(["a.shp", "b.shp", "lines.shp"])
        shape_type = self.choice(
            ["Point", None, "PolyLine" if source_file == "lines.shp" else "Point"]
        )
        geometry = {
            "shape_type": shape_type,
            "x": self.coordinate(-73.9),
            "y": self.coordinate(40.7),
        }
        return {
            "source_file": source_file,
            "record_no": record_no,
            "address_id": self.choice([None, *range(30, 90)]),
            "h_no": self.either(_HOUSES, _EDGE_CASE_HOUSES),
            "st_name": self.either(_OFFICIAL_STREETS, _EDGE_CASE_STREETS),
            "created": self.choice(
                [None, START, datetime(2025, 3, 9, 2, 30, 5, 120000)]
            ),
            "geometry": self.either([geometry], [geometry, None]),
        }

    def listing(self) -> dict:
        borough = self.either(
            ["Brooklyn", "Bronx"], [None, " BROOKLYN", "Manhattan", "Other/Unknown"]
        )
        coords = {
            "latitude": self.coordinate(40.7),
            "longitude": self.coordinate(-73.9),
        }
        return {**self.address(), "borough": borough, **coords}

    def cache_entry(self) -> dict:
        coords = {"lat": self.coordinate(40.7), "lon": self.coordinate(-73.9)}
        extreme_coords = [
            {"lat": 10.0, "lon": -179.9999},
            {"lat": 89.9999, "lon": -160.0},
        ]
        edge_cases = [None, None, {"lat": float("nan"), "lon": -73.9}, *extreme_coords]
        return {**self.address(), "coords": self.either([coords], edge_cases)}

    def request(self) -> tuple:
        query = f"{self.choice(_HOUSES)} {self.choice(_OFFICIAL_STREETS)}, {self.choice(['Brooklyn', 'Bronx', 'NY'])}"
        hit_body = json.dumps(
            [{"lat": self.degrees(40.7), "lon": str(self.degrees(-73.9))}]
        )
        return (
            self.either([query], [None, "18 E 10 ST, Brooklyn"]),
            self.either([200], [None, 301, 403, 429, 500]),
            self.either([self.randrange(8000)], [None, -1, 0, 5000]),
            self.either(
                [hit_body, hit_body, "[]"], [None, *chain(*BODIES_BY_OUTCOME.values())]
            ),
        )

    def sheet_row(self, row_no: int) -> dict:
        return {
            "sheet_row": row_no,
            "violation_code": self.choice(
                ["21", " 36 ", "07", "101-102", "Note", None]
            ),
            "description": self.choice([None, f" Version {row_no}\n"]),
            "fine_core": self.choice(["65", "varies", "-5", "65\n", None]),
            "fine_other": self.choice([" 045 ", "1234567890", ""]),
        }
