"""Manage intermediate tables and default output folders on the cluster's shared storage."""

from __future__ import annotations

import tempfile
import uuid
import warnings
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from gableworks.sources.editions import get_parquet_options
from gableworks.sources.files import exists, resolve_filesystem

_FAST_WRITE_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
    "parquet.size.statistics.enabled": "false",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}

# Settings that Spark needs to process bucketed tables without a shuffle.
COLOCATED_JOIN_SETTINGS = {
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # Spark cannot detect that a Python UDF relies on bucketing, and would partition the scan by file.
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}

_settings_lock = Lock()
_holders = Counter()
_former_settings = {}
_scratch_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)
_bucket_spec: ContextVar[tuple[int, tuple[str, ...]]] = ContextVar(
    "buckets", default=(0, ())
)
_temp_tables: ContextVar[list[str] | None] = ContextVar("tables_made", default=None)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Qualify ``location`` with the cluster's default file system, so Spark and PyArrow resolve the same path."""
    if ":/" in location or spark.sparkContext.master.startswith("local"):
        return location
    if not location.startswith("/"):
        raise ValueError(
            f"{location} is relative, and would be another folder on each executor"
        )
    default_fs = spark.sql("SET fs.defaultFS").first()["value"]
    return (
        location
        if default_fs.startswith("file:")
        else default_fs.rstrip("/") + location
    )


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the folder set by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if context.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="gableworks-")
        context.setCheckpointDir(folder)
    return qualify_path(spark, folder.rstrip("/"))


def resolve_output_folder(
    spark: SparkSession, output_folder: str | None, name: str
) -> str:
    """Return the qualified ``output_folder`` if given, otherwise a unique path under the checkpoint folder."""
    if output_folder:
        return qualify_path(spark, output_folder.rstrip("/"))
    return f"{get_checkpoint_folder(spark)}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_space(spark: SparkSession, keep: bool = False) -> Iterator[str]:
    """Store the block's intermediate tables in a new folder, deleted on success unless ``keep`` is set."""
    folder = resolve_output_folder(spark, None, "scratch")
    # The folder is deleted or kept as a whole, so an enclosing job does not track its tables for cleanup.
    tokens = _scratch_folder.set(folder), _temp_tables.set(None)
    try:
        yield folder
    finally:
        for token in tokens:
            token.var.reset(token)
    if not keep:
        _try_delete_folder(folder)


def _try_delete_folder(temp_folder: str) -> None:
    """Delete a temporary folder, warning on failure.

    A cleanup error, e.g. on storage that only Spark can access, must not fail a completed job.
    """
    try:
        if exists(temp_folder):
            filesystem, path = resolve_filesystem(temp_folder)
            filesystem.delete_dir(path)
    except (OSError, ValueError) as exc:
        warnings.warn(
            f"{temp_folder} is no longer needed but could not be removed: {exc}",
            stacklevel=2,
        )


def _track_temp_table(table_path: str) -> None:
    if (tracked_tables := _temp_tables.get()) is not None:
        tracked_tables.append(table_path)


def _find_referenced_tables(df: DataFrame, tables: list[str]) -> list[str]:
    input_folders = {file.split("/")[-2] for file in df.inputFiles()} if tables else ()
    return [table for table in tables if table.split("/")[-1] in input_folders]


def drop_temp_tables(df: DataFrame) -> None:
    """Immediately drop the tables read by ``df`` that the current :func:`with_temp_table_cleanup` job created."""
    tracked_tables = _temp_tables.get() or []
    for table in _find_referenced_tables(df, tracked_tables):
        tracked_tables.remove(table)
        _try_delete_folder(table)


def with_temp_table_cleanup[**P](job: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a job to drop the intermediate tables it creates, except those that its result reads."""

    @wraps(job)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        tracked_tables: list[str] = []
        token = _temp_tables.set(tracked_tables)
        try:
            result = job(*args, **kwargs)
        finally:
            _temp_tables.reset(token)
        referenced_tables = _find_referenced_tables(result, tracked_tables)
        for table in tracked_tables:
            if table in referenced_tables:
                _track_temp_table(table)
            else:
                _try_delete_folder(table)
        return result

    return wrapper


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings. If blocks overlap, the last to exit restores the original values."""
    with _settings_lock:
        for name, value in settings.items():
            _former_settings.setdefault((spark, name), spark.conf.get(name, None))
            _holders[spark, name] += 1
            spark.conf.set(name, value)
    try:
        yield
    finally:
        with _settings_lock:
            _holders.subtract((spark, name) for name in settings)
            for name in (name for name in settings if not _holders[spark, name]):
                del _holders[spark, name]
                if (original_value := _former_settings.pop((spark, name))) is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, original_value)


@contextmanager
def bucketed(n_buckets: int, *key_aliases: str) -> Iterator[None]:
    """Bucket the block's intermediate tables by one key, using the first of ``key_aliases`` each table has.

    Joins, aggregations and windows that include the key then need no shuffle. The caller must ensure that all
    rows for a key fit in one task, because operators also skip their skew handling for hot keys.
    """
    token = _bucket_spec.set((n_buckets, key_aliases))
    try:
        yield
    finally:
        _bucket_spec.reset(token)


def get_bucket_key(df: DataFrame) -> str | None:
    """Return the column of ``df`` that holds the key of the enclosing :func:`bucketed` block, if any."""
    return next((name for name in _bucket_spec.get()[1] if name in df.columns), None)


def repartition_by_bucket(df: DataFrame) -> DataFrame:
    """Repartition to one partition per bucket. Spark skips the shuffle if ``df`` is already partitioned that way."""
    return df.repartition(_bucket_spec.get()[0], get_bucket_key(df))


def _save_bucketed(df: DataFrame, location: str) -> DataFrame:
    """Write ``df`` as a bucketed table and return a scan of it.

    Bucketing requires a catalog table. The catalog entry is dropped immediately, but the scan remains valid.
    """
    spark = df.sparkSession
    table_name = f"scratch_{uuid.uuid4().hex}"
    writer = df.write.bucketBy(_bucket_spec.get()[0], get_bucket_key(df))
    writer.saveAsTable(
        table_name,
        "parquet",
        path=location,
        **_FAST_WRITE_OPTIONS | get_parquet_options(df),
    )
    scan = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return scan


def materialise(df: DataFrame, name: str, is_partitioned: bool = False) -> DataFrame:
    """Compute ``df`` once, write it to shared storage and return a scan of it.

    This truncates lineage in a way that survives executor loss, and gives the planner the table's
    actual size before it decides whether to broadcast it. Set ``is_partitioned`` if the rows are still
    partitioned by bucket, which Spark cannot infer after a Python UDF.
    """
    spark = df.sparkSession
    scratch_folder = _scratch_folder.get() or f"{get_checkpoint_folder(spark)}/scratch"
    location = f"{scratch_folder}/{name}-{uuid.uuid4().hex[:12]}"
    _track_temp_table(location)
    if get_bucket_key(df):
        return _save_bucketed(
            df if is_partitioned else repartition_by_bucket(df), location
        )
    df.write.options(**_FAST_WRITE_OPTIONS | get_parquet_options(df)).parquet(location)
    return spark.read.schema(df.schema).parquet(location)
