"""Map ticket county values and address list borough codes to boroughs."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbpin.functions.common import ColumnOrName, as_column, has_text, map_to_label

Aliases = Mapping[str, Sequence[str]]

UNKNOWN = "UNKNOWN"

# Ordered by borough code, 1 to 5.
BOROUGHS = ("MANHATTAN", "BRONX", "BROOKLYN", "QUEENS", "STATEN ISLAND")

# Uppercase county aliases per borough, in three lists of increasing coverage.
ALIAS_LISTS: dict[str, Aliases] = {
    "fuzzy": {
        "BROOKLYN": ["K", "BK", "KINGS"],
        "MANHATTAN": ["NY", "MN", "NEW YORK"],
        "BRONX": ["BX", "BRONX"],
        "QUEENS": ["Q", "QN", "QUEENS"],
        "STATEN ISLAND": ["R", "ST"],
    },
    "silver": {
        "BROOKLYN": ["K", "BK", "KINGS", "BKLYN"],
        "MANHATTAN": ["NY", "MN", "NEW YORK", "MAN"],
        "BRONX": ["BX", "BRONX", "BRON"],
        "QUEENS": ["Q", "QN", "QUEENS", "QNS"],
        "STATEN ISLAND": ["R", "ST", "RICHMOND"],
    },
    "extended": {
        "BROOKLYN": ["K", "BK", "KINGS", "BKLYN", "KING"],
        "MANHATTAN": ["NY", "MN", "NEW YORK", "MAN", "NYK"],
        "BRONX": ["BX", "BRONX", "BRON"],
        "QUEENS": ["Q", "QN", "QUEENS", "QNS", "QNS."],
        "STATEN ISLAND": ["R", "ST", "RICHMOND", "RICH", "STATEN"],
    },
}

# Exact-match county aliases, keyed by the display name used in bronze reports.
_DISPLAY_ALIASES: Aliases = {
    "Brooklyn": ["K", "BK", "Kings"],
    "Queens": ["Q", "QN", "Qns", "Queens"],
    "Manhattan": ["NY", "MN", "Manhattan"],
    "Bronx": ["BX", "Bronx"],
    "Staten Island": ["R", "ST", "Rich", "Staten Island"],
}

# Exact-match county codes that restrict a geocoder lookup to one borough.
TICKET_AREAS = {
    "Brooklyn": ["K"],
    "Manhattan": ["M"],
    "Queens": ["Q"],
    "Bronx": ["BX"],
    "Staten Island": ["R"],
}
MESSAGE_AREAS = {
    "Brooklyn": ["K"],
    "Manhattan": ["M"],
    "Queens": ["Q"],
    "Bronx": ["B"],
    "Staten Island": ["R"],
}


def borough_key(county: ColumnOrName, alias_list: str = "fuzzy") -> Column:
    """Map a county to its borough using one of ``ALIAS_LISTS``, defaulting to UNKNOWN."""
    if alias_list not in ALIAS_LISTS:
        raise ValueError(
            f"Unknown alias list {alias_list!r}; choose from {list(ALIAS_LISTS)}."
        )
    return map_to_label(F.upper(county), ALIAS_LISTS[alias_list], UNKNOWN)


def borough_of_code(code: ColumnOrName) -> Column:
    """Map codes 1 to 5 to boroughs. Other codes return null, which never joins to a ticket."""
    codes_by_borough = {
        borough: [number] for number, borough in enumerate(BOROUGHS, start=1)
    }
    return map_to_label(as_column(code), codes_by_borough, None)


def borough_display_name(county: ColumnOrName) -> Column:
    """The borough's name as bronze reports show it, else 'Other/Unknown'."""
    return map_to_label(as_column(county), _DISPLAY_ALIASES, "Other/Unknown")


def lettered_area(county: ColumnOrName, letters: Aliases = TICKET_AREAS) -> Column:
    """Map a county code to the borough that restricts a geocoder lookup; null means citywide."""
    return map_to_label(as_column(county), letters, None)


def spelled_out_area(county: ColumnOrName) -> Column:
    """Return the borough if ``county`` is its full name (case-insensitive), otherwise null."""
    name = F.upper(F.trim(county))
    return F.when(name.isin(*BOROUGHS), name)


def address_text(
    house: ColumnOrName, street: ColumnOrName, county: ColumnOrName
) -> Column:
    """The question for a geocoder, like '12 Elm St, Queens'; null without house or street."""
    area = F.coalesce(lettered_area(county), F.lit("NY"))
    query = F.concat(house, F.lit(" "), street, F.lit(", "), area)
    return F.when(has_text(house) & has_text(street), query)
