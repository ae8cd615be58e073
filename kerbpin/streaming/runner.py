"""Run streaming queries that write to a lake, storing checkpoints alongside the output."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from kerbpin.lake import Lake
from kerbpin.settings import configured, get_setting

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def append_to_folder(stream_df: DataFrame, lake: Lake, name: str) -> DataFrame:
    """Append ``stream_df`` exactly once to the Parquet directory ``name`` and return its contents."""
    path = lake.path(f"{name}.parquet")
    _run_query(stream_df.writeStream.format("parquet").option("path", path), lake, name)
    return lake.spark.read.schema(stream_df.schema).parquet(path)


def append_to_table(
    stream_df: DataFrame,
    lake: Lake,
    name: str,
    transform: Callable[[DataFrame], DataFrame],
    merge: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Apply ``transform`` to each micro-batch and append the result to table ``name`` exactly once.

    Each write is labelled with its batch ID, so a batch replayed after a restart is not
    written again. Recent batches are periodically compacted using ``merge``.
    """
    table = lake.table(name)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        label = f"batch-{batch_id}"
        if table.last_label() != label:
            table.append(transform(batch_df), label)
        table.compact(merge)

    for_each_batch(stream_df, lake, name, append_batch)


def for_each_batch(
    stream_df: DataFrame,
    lake: Lake,
    name: str,
    handler: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Call ``handler`` with each micro-batch and its ID. The last batch may be replayed after a restart."""
    _run_query(
        stream_df.writeStream.outputMode(output_mode).foreachBatch(handler), lake, name
    )


def _run_query(writer: DataStreamWriter, lake: Lake, name: str) -> None:
    interval = get_setting(lake.spark, "stream.interval")
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    query = writer.option("checkpointLocation", lake.path(f"_progress/{name}")).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in this context, unless the session overrides it."""
    missing_conf = {
        key: value
        for key, value in _ROCKSDB_STATE_CONF.items()
        if spark.conf.get(key, None) is None
    }
    with configured(spark, missing_conf):
        yield
