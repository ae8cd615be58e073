"""Three ways to normalise a raw house number into a join key."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbpin.functions.common import ColumnOrName, as_column

MAX_HOUSE_NUMBER = 2**31 - 1


def house_digits(house: ColumnOrName) -> Column:
    """Keep only digits 0-9 and strip leading zeros: '123-45' becomes '12345'; '0' and 'N/A' become ''."""
    return F.ltrim(F.regexp_replace(house, "[^0-9]+", ""), F.lit("0"))


def has_house_digits(house: ColumnOrName) -> Column:
    """Return whether ``house_digits`` produces a non-null, non-empty key."""
    return F.coalesce(as_column(house).rlike("[1-9]"), F.lit(False))


def house_segment(house: ColumnOrName) -> Column:
    """Trim the house number and take the part before the first hyphen: '123-45' becomes '123'."""
    return F.substring_index(F.trim(house), "-", 1)


def house_without_dashes(house: ColumnOrName) -> Column:
    """Remove hyphens and whitespace from the house number: '12-4 A' becomes '124A'."""
    return F.regexp_replace(house, r"[-\s]+", "")


def house_integer(digits: ColumnOrName) -> Column:
    """Cast a ``house_digits`` key to bigint; null if it is empty or exceeds the signed 32-bit range."""
    digits = as_column(digits)
    number = F.when(F.length(digits).between(1, 10), digits.try_cast("bigint"))
    return F.when(number <= MAX_HOUSE_NUMBER, number)
