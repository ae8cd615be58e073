"""Schemas for the input tables and ticket messages."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_TIME = TimestampNTZType()
_BYTES = BinaryType()


def _build_schema(**field_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


# Ticket columns, in storage order.
TICKET_COLUMNS = """
    summons_number issue_date violation_code violation_description fine_amount registration_state
    vehicle_make street_name plate_id state vehicle_body_type plate_type issuing_agency
    street_code1 street_code2 street_code3 vehicle_expiration_date violation_location
    violation_precinct issuer_precinct issuer_code issuer_command issuer_squad violation_time
    violation_county violation_in_front_of_or_opposite house_number date_first_observed
    law_section sub_division days_parking_in_effect from_hours_in_effect to_hours_in_effect
    unregistered_vehicle vehicle_year meter_number feet_from_curb
""".split()
_INTEGER_TICKET_COLUMNS = {"unregistered_vehicle", "vehicle_year", "feet_from_curb"}

# Columns of the narrow bronze ticket table.
SHORT_TICKET_COLUMNS = """
    summons_number issue_date violation_code violation_description house_number street_name
    violation_county plate_id
""".split()

# Raw ticket address columns; also the lookup key of the geocode cache.
RAW_ADDRESS = ["house_number", "street_name", "violation_county"]

# Ticket fields required for address matching.
MATCHED_FIELDS = ["summons_number", "violation_code", *RAW_ADDRESS]

# Unique key of a message, and the sort key that determines which message is latest.
MESSAGE_ID = ["msg_partition", "msg_offset"]
MESSAGE_ORDER = ["msg_time", *MESSAGE_ID]

TICKET = _build_schema(
    **{
        name: _INT if name in _INTEGER_TICKET_COLUMNS else _TEXT
        for name in TICKET_COLUMNS
    }
)

MESSAGE = _build_schema(
    msg_offset=_LONG,
    msg_partition=_INT,
    msg_time=_TIME,
    msg_key=_BYTES,
    msg_value=_BYTES,
)

ADDRESS_POINT = _build_schema(
    the_geom=_TEXT,
    addresspointid=_LONG,
    house_number=_TEXT,
    street_name=_TEXT,
    full_street_name=_TEXT,
    boroughcode=_INT,
    zipcode=_TEXT,
)

EXPORT_LINE = _build_schema(file_name=_TEXT, line_no=_LONG, line_text=_TEXT)

SHAPE_RECORD = _build_schema(
    source_file=_TEXT,
    record_no=_LONG,
    address_id=_LONG,
    h_no=_TEXT,
    st_name=_TEXT,
    borocode=_TEXT,
    created=_TIME,
    modified=_TIME,
    geometry=_build_schema(shape_type=_TEXT, x=_DOUBLE, y=_DOUBLE),
)

GAZETTEER = _build_schema(
    house_number=_TEXT,
    street_name=_TEXT,
    borough=_TEXT,
    latitude=_DOUBLE,
    longitude=_DOUBLE,
)

COORDS = _build_schema(lat=_DOUBLE, lon=_DOUBLE)

GEO_CACHE = _build_schema(
    house_number=_TEXT, street_name=_TEXT, violation_county=_TEXT, coords=COORDS
)

GEOCODER_REQUEST = _build_schema(
    request_id=_LONG, address_text=_TEXT, http_status=_INT, delay_ms=_INT, body=_TEXT
)

VIOLATION_SHEET = _build_schema(
    sheet_row=_LONG,
    violation_code=_TEXT,
    description=_TEXT,
    fine_core=_TEXT,
    fine_other=_TEXT,
)
