"""Reporting, matching and publishing jobs that read stored tables instead of their upstream sources.

Each job materializes its tables, then runs a separate step that reads only those tables. When
``input.layer`` is 'gold', the build is skipped and the tables are read from the input directory.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbpin.functions.common import has_text, percent
from kerbpin.functions.geometry import has_valid_coordinates
from kerbpin.functions.tickets import is_officer_issued
from kerbpin.lake import Lake
from kerbpin.lineage import staged
from kerbpin.operators.diagnosis import quality_report
from kerbpin.operators.plain_matching import match_dimensions
from kerbpin.plans.bronze import dimensions
from kerbpin.plans.gold import tables as gold_tables
from kerbpin.plans.inputs import load_best_locations, should_read_stored
from kerbpin.plans.silver import tables as silver_tables
from kerbpin.sinks.index import MapIndex, to_documents
from kerbpin.sinks.reports import print_report
from kerbpin.sources.tables import read_table, read_tickets, repartition_input

_MAP_CONTENT_COLUMNS = ["st_name_norm", "boro_norm", "h_num_addr", "match_type"]


def report_stored_gold(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the full match quality report in a single scan of the stored ``gold_tickets``.

    Sections: 'total' (row count), 'match_type' (rows per match type), 'officer' (the same for
    officer-issued rows, with percentages) and 'failed_street' (top ten streets by unmatched officer rows).
    """
    table_dir = _prepare_table_folder(
        [_store_silver_and_gold], spark, input_dir, output_dir
    )
    return quality_report(read_table(spark, table_dir, "gold_tickets"))


def match_stored_dimensions(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match tickets against the stored ``address_dimension`` and ``shape_addresses`` to compare match rates."""
    builders = [dimensions.address_dimension_build, dimensions.address_shapes_import]
    table_dir = _prepare_table_folder(builders, spark, input_dir, output_dir)
    export, shapes = (
        read_table(spark, table_dir, name)
        for name in ("address_dimension", "shape_addresses")
    )
    matched = staged(
        match_dimensions(
            repartition_input(read_tickets(spark, input_dir)), export, shapes
        )
    )

    counts = matched.select(
        F.col("export_matches").alias("export"), F.col("shapes_matches").alias("shapes")
    )
    rates = counts.unpivot([], None, "dimension", "matches").groupBy("dimension")
    rates = rates.agg(
        F.count("*").alias("ticket_rows"),
        F.count_if(F.col("matches") > 0).alias("matched_rows"),
    )
    print_report(
        "Matches by dimension",
        rates.withColumn("percentage", percent("matched_rows", "ticket_rows")),
    )
    return matched


def publish_stored_gold(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish one document per officer-issued ticket in the stored ``gold_located`` to ``gold_documents``.

    The document ID is the summons number, so publishing is idempotent.
    """
    table_dir = _prepare_table_folder(
        [gold_tables.gold_with_cache_fallback], spark, input_dir, output_dir
    )
    index = MapIndex(Lake(spark, output_dir).table("gold_documents"))
    index.sync(ticket_documents(read_table(spark, table_dir, "gold_located")))
    return index.table.read().select(
        "doc_id", "boro_norm", "located_by", "location.lat", "location.lon"
    )


def sync_map_index(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the topic into ``gold_best`` and send only the added, updated and removed documents to the index.

    The index, mirrored in ``best_documents``, is initialized from the table's pre-merge state.
    Returns the changes that were sent, so a rerun returns no rows.
    """
    lake = Lake(spark, output_dir)
    index = MapIndex(lake.table("best_documents"))

    def load_documents(table_dir: str) -> DataFrame:
        return ticket_documents(read_table(spark, table_dir, "gold_best")).select(
            "doc_id", *_MAP_CONTENT_COLUMNS, "location"
        )

    if not (should_read_stored(spark, "gold") or index.table.exists()):
        lake.table("gold_best").start_from(
            lambda: load_best_locations(spark, input_dir)
        )
        index.sync(load_documents(lake.root))
    table_dir = _prepare_table_folder(
        [gold_tables.gold_incremental_merge], spark, input_dir, lake.root
    )
    changes = index.sync(load_documents(table_dir))
    print_report("Documents by action", changes.groupBy("action").count())
    return changes.select(
        "doc_id", "action", *_MAP_CONTENT_COLUMNS, "location.lat", "location.lon"
    )


def ticket_documents(located: DataFrame) -> DataFrame:
    """Build map documents for officer-issued tickets with valid coordinates.

    Expects one row per ticket, as in ``gold_best``, ``gold_located`` and ``gold_recovered``.
    """
    map_ready = located.filter(
        has_text("summons_number") & is_officer_issued() & has_valid_coordinates()
    )
    renamed = map_ready.withColumnsRenamed({"latitude": "lat", "longitude": "lon"})
    return to_documents(renamed.withColumn("doc_id", F.col("summons_number")))


def _prepare_table_folder(
    builders: list[Callable],
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None,
) -> str:
    """Build the tables and return their directory, or return ``input_dir`` if the input layer is gold."""
    if should_read_stored(spark, "gold"):
        return input_dir
    table_dir = Lake(spark, output_dir).root
    for build in builders:
        build(spark, input_dir, table_dir)
    return table_dir


def _store_silver_and_gold(
    spark: SparkSession, input_dir: str, output_dir: str
) -> None:
    silver_dir = input_dir
    if not should_read_stored(spark, "silver"):
        silver_tables.silver_tickets(spark, input_dir, output_dir)
        silver_tables.silver_addresses(spark, input_dir, output_dir)
        silver_dir = output_dir
    tickets, addresses = (
        read_table(spark, silver_dir, name)
        for name in ("silver_tickets", "silver_addresses")
    )
    gold_tables.store_cascade(
        Lake(spark, output_dir).table("gold_tickets"), tickets, addresses
    )
