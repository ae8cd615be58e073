"""Jobs that build the silver tables: bronze tickets and addresses with normalized join keys."""

from pyspark.sql import DataFrame, SparkSession

from kerbpin.lake import Lake
from kerbpin.operators.silver import TICKET_KEYS, to_silver_addresses, to_silver_tickets
from kerbpin.schemas import RAW_ADDRESS
from kerbpin.sources.tables import read_address_points, read_tickets, repartition_input


def silver_tickets(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every bronze row to ``silver_tickets`` with its street, house and borough join keys.

    The table stores all ticket columns; the returned DataFrame shows the raw and normalized address.
    """
    tickets = to_silver_tickets(repartition_input(read_tickets(spark, input_dir)))
    stored = Lake(spark, output_dir).table("silver_tickets").overwrite(tickets)
    return stored.select("summons_number", *RAW_ADDRESS, *TICKET_KEYS, "issuer_type")


def silver_addresses(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the distinct address points to ``silver_addresses`` with their join keys and coordinates."""
    addresses = to_silver_addresses(read_address_points(spark, input_dir))
    return Lake(spark, output_dir).table("silver_addresses").overwrite(addresses)
