"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbpin.functions.common import ColumnOrName

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: ColumnOrName) -> Column:
    """Replace null ``text`` with an empty string."""
    return F.coalesce(text, F.lit(""))


def split_words(text: ColumnOrName) -> Column:
    """Split ``text`` on ASCII whitespace. Null text returns an empty array."""
    return F.regexp_extract_all(text_or_empty(text), F.lit(WORD_PATTERN), 0)


def bind_once(expr: Column, function: Callable[[Column], Column]) -> Column:
    """Return ``function(expr)``, evaluating ``expr`` once even if a lambda references it for every element."""
    return F.transform(F.array(expr), function)[0]


def to_hex64(number: ColumnOrName) -> Column:
    """Format a 64-bit ``number`` as 16 lowercase hexadecimal digits."""
    return F.lpad(F.lower(F.hex(number)), 16, "0")
