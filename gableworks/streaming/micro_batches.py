"""Utilities for writing streams to tables in atomic micro-batches.

A *change log* is a directory with one subdirectory per micro-batch. Each batch is committed
atomically as a dataset version, and writes are idempotent when a batch is replayed after a restart.
The current rows for each key are resolved at read time (merge-on-read), so the cost of an update
scales with the batch size rather than the table size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from gableworks.operators.frames import derive, top_n_per_key, task_count
from gableworks.sources.editions import (
    list_committed_versions,
    get_latest_version,
    read_dataset_schema,
    save_table,
)
from gableworks.sources.files import list_names, move_files

BatchHandler = Callable[[DataFrame, int], object]

FILES_PER_BATCH = 1000

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def latest_per_key(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that selects each key's latest row, by batch, from a log of full-row updates."""
    return lambda df: top_n_per_key(df, keys, "batch DESC")


@dataclass(frozen=True)
class ChangeLog:
    """A log of the rows that a stream has written to ``location``, each tagged with its ``batch`` ID.

    ``condense`` compacts the logged rows into the current table state. Every ``span`` batches its
    result is saved as a snapshot, and readers start from the latest snapshot.
    """

    location: str
    condense: Callable[[DataFrame], DataFrame] = lambda df: df
    span: int = 50

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch's rows, unless the batch was already committed before a restart."""
        batch_dir = f"{self.location}/{batch_id:09d}-changes"
        if list_committed_versions(batch_dir):
            # Stateful operators commit their state only when their output is consumed.
            df.write.format("noop").mode("append").save()
            return
        if batch_id and batch_id % self.span == 0:
            save_table(
                self.current(df.sparkSession), f"{self.location}/{batch_id:09d}-before"
            )
        save_table(derive(df, batch=f"{batch_id}L"), batch_dir)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the latest snapshot and all batches committed after it."""
        versions = []
        for name in reversed(list_names(self.location)):
            versions += (
                committed := list_committed_versions(f"{self.location}/{name}")[-1:]
            )
            if committed and name.endswith("before"):
                break
        if not versions:
            raise FileNotFoundError(f"no batch has been written to {self.location}")
        return spark.read.schema(read_dataset_schema(versions[0])).parquet(*versions)

    def current(self, spark: SparkSession) -> DataFrame:
        """Return the current table state derived from the log."""
        return self.condense(self.read(spark))


def build_foreach_batch_writer(
    stream: DataFrame, handler: BatchHandler, checkpoint_dir: str
) -> DataStreamWriter:
    """Build a checkpointed writer that passes each batch's new or updated rows to ``handler``."""
    return (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(handler)
    )


@contextmanager
def _state_store_settings(spark: SparkSession) -> Iterator[None]:
    """Apply state store defaults to streams started in this context, without overriding session settings.

    Without a watermark, state grows with the data, so it is stored in RocksDB rather than on the heap.
    Adaptive query execution cannot resize state partitions, so there is one per cluster core.
    """
    defaults = {
        "spark.sql.shuffle.partitions": str(task_count(spark)),
        **_ROCKSDB_STATE_SETTINGS,
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_available_now(spark: SparkSession, writers: Sequence[DataStreamWriter]) -> None:
    """Run streams from their checkpoints until all available data has been processed."""
    with _state_store_settings(spark):
        queries = [writer.trigger(availableNow=True).start() for writer in writers]
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def read_parquet_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType | str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read Parquet files arriving in a directory as a stream of bounded micro-batches."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )


def replay_table(
    df: DataFrame,
    work_dir: str,
    build_streams: Callable[[DataFrame], list[DataStreamWriter]],
    min_batches: int = 3,
) -> None:
    """Replay a stored table, unchanged, through the streams returned by ``build_streams``.

    Its files are moved to the stream's source directory in two groups. The streams stop after the
    first and restart for the second, as a scheduled job would. Replaying into the same ``work_dir``
    again delivers only the remaining files. ``min_batches`` is an approximate lower bound on the
    number of micro-batches; more are used as needed to keep each within ``FILES_PER_BATCH``.
    """
    spark = df.sparkSession
    staging_dir = f"{work_dir}/pending"
    source_dir = f"{work_dir}/inbox"
    if not list_committed_versions(staging_dir):
        save_table(
            (
                df
                if df.rdd.getNumPartitions() >= min_batches
                else df.repartition(min_batches)
            ),
            staging_dir,
        )
    version_dir = get_latest_version(staging_dir)
    part_files = [name for name in list_names(version_dir) if name.startswith("part-")]
    files_per_batch = min(
        max(math.ceil(len(part_files) / min_batches), 1), FILES_PER_BATCH
    )
    for file_group in (part_files[:files_per_batch], part_files[files_per_batch:]):
        move_files(version_dir, source_dir, file_group)
        run_available_now(
            spark,
            build_streams(
                read_parquet_stream(spark, source_dir, df.schema, files_per_batch)
            ),
        )
