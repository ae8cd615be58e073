"""Search index sink for the map documents shown on the dashboard.

Documents are indexed by ``doc_id``, so writes are idempotent.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbpin.lake import StoredTable
from kerbpin.lineage import staged
from kerbpin.settings import get_connector, get_setting, get_settings_by_prefix

ADD = "add"
UPDATE = "update"
REMOVE = "remove"


def to_documents(df: DataFrame) -> DataFrame:
    """Nest ``lat`` and ``lon`` in the ``location`` struct that the map index expects."""
    return df.withColumn("location", F.struct("lat", "lon")).drop("lat", "lon")


class MapIndex:
    """A search index written through the ``index`` connector, with a ``table`` that mirrors its contents.

    If no connector is configured, only the table is written. The table is committed only after all index
    writes succeed, so retrying an interrupted publish produces the same documents.
    """

    def __init__(self, table: StoredTable):
        self.table = table

    def sync(self, documents: DataFrame, label: str | None = None) -> DataFrame:
        """Sync the index to exactly ``documents``. Sends and returns only the changes (see ``diff_documents``)."""
        existing = self.table.read(documents.schema) if self.table.exists() else None
        with self.table.draft(label) as draft:
            desired = draft.write(documents)
            changes = (
                desired.withColumn("action", F.lit(ADD))
                if existing is None
                else staged(diff_documents(existing, desired))
            )
            send_changes(changes)
        return changes

    def add(self, documents: DataFrame) -> DataFrame:
        """Upsert ``documents`` and return them as stored. Other documents in the index are left unchanged."""
        if not self.table.exists():
            return self.sync(documents).drop("action")
        documents, existing = staged(documents), self.table.read(documents.schema)
        changes = staged(
            diff_documents(existing, documents).filter(F.col("action") != REMOVE)
        )
        send_changes(changes)
        upserts = changes.select(*documents.columns)
        if changes.filter(F.col("action") == UPDATE).isEmpty():
            self.table.append(upserts)
            self.table.compact()
        else:
            self.table.overwrite(
                upserts.unionByName(existing.join(upserts, "doc_id", "left_anti"))
            )
        return documents


def diff_documents(existing: DataFrame, desired: DataFrame) -> DataFrame:
    """Return the ``doc_id``, ``action`` and desired content (null for removals) of each changed document."""
    content_columns = [name for name in desired.columns if name != "doc_id"]
    old = existing.select("doc_id", F.struct(*content_columns).alias("old"))
    new = desired.select("doc_id", F.struct(*content_columns).alias("new"))
    changed = old.join(new, "doc_id", "full").filter(
        ~F.col("old").eqNullSafe(F.col("new"))
    )
    action = (
        F.when(F.isnull("old"), ADD).when(F.isnull("new"), REMOVE).otherwise(UPDATE)
    )
    return changed.select("doc_id", action.alias("action"), "new.*")


def send_changes(changes: DataFrame) -> None:
    """Write the output of ``diff_documents`` through the ``index`` connector, if one is configured.

    Removals are written as ID-only rows with the ``index.removeOption.*`` options. If none are set,
    the document is overwritten with an empty one, which also removes it from the map.
    """
    spark = changes.sparkSession
    connector = get_connector(spark, "index")
    if connector is None:
        return
    options = connector.options | {get_setting(spark, "index.idOption"): "doc_id"}
    is_removal = F.col("action") == REMOVE
    for df, write_options in (
        (changes.filter(~is_removal).drop("action"), options),
        (
            changes.filter(is_removal).select("doc_id"),
            options | get_settings_by_prefix(spark, "index.removeOption"),
        ),
    ):
        df.write.format(connector.format).options(**write_options).mode("append").save()
