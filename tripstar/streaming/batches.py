"""Helpers for writing streaming micro-batches to a warehouse with exactly-once semantics."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tripstar.schema import Table
from tripstar.scratch import temporary_tables
from tripstar.sources.files import file_stream_reader
from tripstar.sources.warehouse import Warehouse

# Commits a micro-batch to the warehouse along with its (stream name, batch ID) marker.
BatchHandler = Callable[[Warehouse, DataFrame, tuple[str, int]], None]

FILES_PER_BATCH = 1000

# No stream has a watermark, so state is unbounded and must be stored off-heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_stream_start_lock = threading.Lock()


def table_stream(
    spark: SparkSession, folder: str, table: Table, max_files: int
) -> DataFrame:
    """Stream a table from a plain folder, reading at most ``max_files`` files per micro-batch."""
    # The file stream source rejects a path to a single file, but accepts a glob that matches one.
    pattern = f"{folder.rstrip('/')}/{{{table.name}.parquet}}"
    return file_stream_reader(spark, max_files).schema(table.ddl).parquet(pattern)


def run_until_idle(
    stream: DataFrame,
    checkpoint_location: str,
    on_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Resume from ``checkpoint_location``, pass all available data to ``on_batch``, then stop."""
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(on_batch)
    with _temporary_state_store_settings(stream.sparkSession):
        query = (
            writer.option("checkpointLocation", checkpoint_location)
            .trigger(availableNow=True)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def commit_batches(
    stream: DataFrame,
    output: Warehouse,
    stream_name: str,
    handler: BatchHandler,
    output_mode: str = "append",
) -> None:
    """Run a streaming query that stores its checkpoint in the output warehouse.

    Spark replays the last micro-batch after a crash. The batch ID is committed together with
    its rows, so the replay of a committed batch is detected and leaves the output unchanged.
    """

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= output.last_batch(stream_name):
            # A replayed batch must still run so that stateful operators persist their state.
            batch_df.write.format("noop").mode("append").save()
            return
        with temporary_tables(output.spark):
            handler(output, batch_df, (stream_name, batch_id))

    run_until_idle(
        stream, f"{output.root}/_progress/{stream_name}", on_batch, output_mode
    )


def process_appended_rows(
    folder: str,
    table: Table,
    output: Warehouse,
    stream_name: str,
    handler: BatchHandler,
    max_files: int,
) -> None:
    """Process the rows appended to a table in a plain folder or a warehouse.

    A warehouse is read through its commit log, because its folders also contain files from
    rewrites and incomplete loads. In that case, ``max_files`` limits the commits per micro-batch.
    """
    source = Warehouse(output.spark, folder)
    if table.name not in source.tables():
        commit_batches(
            table_stream(output.spark, folder, table, max_files),
            output,
            stream_name,
            handler,
        )
        return

    def handle_commits(
        warehouse: Warehouse, commits: DataFrame, batch: tuple[str, int]
    ) -> None:
        handler(warehouse, source.appended_by(commits, table), batch)

    commit_batches(source.commit_stream(max_files), output, stream_name, handle_commits)


@contextmanager
def _temporary_state_store_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily set any missing state store configs. A streaming query copies them at startup."""
    with _stream_start_lock:
        missing_keys = [
            key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None
        ]
        for key in missing_keys:
            spark.conf.set(key, _STATE_SETTINGS[key])
        try:
            yield
        finally:
            for key in missing_keys:
                spark.conf.unset(key)
