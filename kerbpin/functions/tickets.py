"""Parse free-text ticket fields into typed columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbpin.functions.common import ColumnOrName, as_column, map_to_label

CAMERA = "CAMERA"
OFFICER = "OFFICER"

# Violation codes for camera-issued tickets.
CAMERA_CODES = ("5", "7", "12", "36")

_ISO_DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_US_DATE = r"^([0-9]{2})/([0-9]{2})/([0-9]{4})\z"
_CLOCK_TIME = r"^(0[1-9]|1[0-2])[0-5][0-9][AP]\z"


def issuer_type(violation_code: ColumnOrName) -> Column:
    """Return CAMERA if the code exactly matches one of ``CAMERA_CODES``, otherwise OFFICER."""
    return map_to_label(as_column(violation_code), {CAMERA: CAMERA_CODES}, OFFICER)


def is_officer_issued() -> Column:
    """Return whether a ticket in a silver or gold table was issued by an officer."""
    return F.col("issuer_type") == OFFICER


def fine_value(fine_amount: ColumnOrName) -> Column:
    """Parse a fine such as '55' or '55.00' as a decimal; values such as '$55' and 'n/a' become null."""
    text = F.trim(fine_amount)
    return F.when(
        text.rlike(r"^[0-9]{1,9}(\.[0-9]{1,2})?\z"), text.try_cast("decimal(18,2)")
    )


def issue_day(issue_date: ColumnOrName) -> Column:
    """Parse a date in 'yyyy-MM-dd', 'yyyy-MM-ddT...' or 'MM/dd/yyyy' format; null for anything else."""
    text = as_column(issue_date)
    return _parse_iso_date(
        F.when(text.rlike(rf"^{_ISO_DATE}(T|\z)"), text.substr(1, 10)).when(
            text.rlike(_US_DATE), F.regexp_replace(text, _US_DATE, "$3-$1-$2")
        )
    )


def minutes_since_issue(
    moment: ColumnOrName, issue_date: ColumnOrName, violation_time: ColumnOrName
) -> Column:
    """Return the whole wall-clock minutes from a ticket's issue time to ``moment``.

    Returns null unless the date starts with a valid 'yyyy-MM-dd' and the time is formatted like '0742A'.
    """
    text = as_column(issue_date)
    parsed_date = _parse_iso_date(
        F.when(text.rlike(f"^{_ISO_DATE}"), text.substr(1, 10))
    )
    elapsed_days = F.datediff(as_column(moment).cast("date"), parsed_date).cast(
        "bigint"
    )
    return (
        (elapsed_days * 24 + F.hour(moment)) * 60
        + F.minute(moment)
        - minute_of_day(violation_time)
    )


def minute_of_day(violation_time: ColumnOrName) -> Column:
    """Convert a 12-hour time to minutes since midnight ('1205A' becomes 5); null if malformed."""
    text = as_column(violation_time)
    pm_offset = F.when(text.endswith("P"), 12).otherwise(0)
    hour = text.substr(1, 2).try_cast("int") % 12 + pm_offset
    return F.when(
        text.rlike(_CLOCK_TIME), hour * 60 + text.substr(3, 2).try_cast("int")
    )


def hour_start(moment: ColumnOrName) -> Column:
    """Truncate a TIMESTAMP_NTZ to the hour, regardless of the session time zone."""
    parts = (F.year(moment), F.month(moment), F.day(moment), F.hour(moment))
    return F.make_timestamp_ntz(*parts, F.lit(0), F.lit(0))


def _parse_iso_date(iso_text: Column) -> Column:
    # Spark accepts year 0, which is not a valid calendar year.
    return F.when(~iso_text.startswith("0000"), iso_text.try_cast("date"))
