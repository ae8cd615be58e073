"""Violation code parsing and fine aggregation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbpin.functions.common import cell_number, total
from kerbpin.functions.tickets import fine_value


def cast_violation_codes(sheet: DataFrame) -> DataFrame:
    """Cast the violation sheet's code and fine columns to numbers. Non-numeric values become null."""
    numeric_columns = ("violation_code", "fine_core", "fine_other")
    return sheet.withColumns({name: cell_number(name) for name in numeric_columns})


def fines_per_code(tickets: DataFrame, codes: DataFrame) -> DataFrame:
    """Aggregate distinct tickets and fines per code, adding the latest description from the typed ``codes``.

    A ticket with multiple rows for the same code is counted once, using its highest parseable fine.
    """
    per_ticket = (
        tickets.filter(F.col("summons_number").isNotNull())
        .groupBy(
            cell_number("violation_code").alias("violation_code"), "summons_number"
        )
        .agg(F.max(fine_value("fine_amount")).alias("fine"))
    )
    per_code = per_ticket.groupBy("violation_code").agg(
        F.count("*").alias("ticket_count"),
        F.count("fine").alias("fined_count"),
        total("fine").cast("decimal(28,2)").alias("fine_total"),
    )
    descriptions = codes.groupBy("violation_code").agg(
        F.lit(True).alias("listed"),
        F.max_by("description", "sheet_row").alias("description"),
    )
    return descriptions.join(per_code, "violation_code", "right").fillna(
        {"listed": False}
    )
