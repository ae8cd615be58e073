"""General-purpose column expressions that are not specific to tickets or addresses."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def evaluate_once(expr: Column) -> Column:
    """Evaluate an expensive expression once per row. Use only as a top-level column in a projection.

    Catalyst inlines a projected expression into every filter it pushes down, which repeats regex
    matching and JSON parsing. Wrapping the expression in a generator blocks predicate pushdown.
    """
    return F.explode(F.array(expr))


def has_text(col: ColumnOrName) -> Column:
    """Return whether ``col`` is neither null nor an empty string."""
    return F.coalesce(as_column(col) != "", F.lit(False))


def empty_as_null(col: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return F.nullif(as_column(col), F.lit(""))


def nulls_last_key(*cols: ColumnOrName, then: Sequence[str] = ()) -> Column:
    """Build a struct sort key that orders by ``cols`` (nulls last), followed by the ``then`` columns.

    Columns passed by name keep that name as struct fields.
    """
    fields = []
    for index, col in enumerate(cols):
        fields.append(F.isnull(col))
        fields.append(col if isinstance(col, str) else col.alias(f"_order{index}"))
    return F.struct(*fields, *then)


def map_to_label(
    col: Column, values_by_label: Mapping[str, Sequence], default: str | None
) -> Column:
    """Return the first label whose values include ``col``, or ``default`` if there is none."""
    cases = (
        F.when(col.isin(*values), label) for label, values in values_by_label.items()
    )
    return F.coalesce(*cases, F.lit(default))


def total(col: ColumnOrName, where: Column | None = None) -> Column:
    """Sum ``col`` over the rows matching ``where``, returning 0 if there are none."""
    col = as_column(col)
    return F.coalesce(F.sum(col if where is None else F.when(where, col)), F.lit(0))


def percent(
    numerator: ColumnOrName, denominator: ColumnOrName, if_empty: float | None = None
) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or ``if_empty`` if the denominator is 0."""
    return F.coalesce(
        F.try_divide(100.0 * as_column(numerator), as_column(denominator)),
        F.lit(if_empty),
    )


def integer_field(text: ColumnOrName, integer_type: str) -> Column:
    """Cast ``text`` to ``integer_type``; null if it is not an integer or would overflow."""
    text = as_column(text)
    return F.when(text.rlike(r"^[-+]?[0-9]+\z"), text.try_cast(integer_type))


def cell_number(text: ColumnOrName) -> Column:
    """Parse trimmed ``text`` as an int; null unless it consists of one to nine digits."""
    digits = F.trim(text)
    return F.when(digits.rlike(r"^[0-9]{1,9}\z"), digits.try_cast("int"))
