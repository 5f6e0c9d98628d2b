"""Document table schema and helpers for joining operator results back to the source rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gableworks.operators.frames import repartition_evenly, derive, union_by_name
from gableworks.sources.workspace import materialise

DOCUMENT_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}

# Join key that works even with null or duplicate ids. Rows share a key only if both id and text match.
# The cast matches the key's type after materialisation, so joins on it can reuse existing partitioning.
DOC_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"
DOC_KEY_EXPR = f"CAST(struct(doc_id, xxhash64(text)) AS {DOC_KEY_TYPE}) AS doc"

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 4 MB, unless the session already sets a limit."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, "4m")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents.parquet`` and configure the session's Arrow batch size for text."""
    limit_arrow_batch_size(spark)
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in DOCUMENT_SCHEMA.items()
    )
    return spark.read.schema(schema).parquet(f"{data_dir}/documents.parquet")


def store(df: DataFrame, name: str) -> DataFrame:
    """Materialise ``df`` to shared storage, clean up its shuffle files and return a scan of the result."""
    conf = df.sparkSession.conf
    previous = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialise(df, name)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous)


def replicate_rows(df: DataFrame, count_col: str, run_rows: int = 4096) -> DataFrame:
    """Replicate each row, keyed by ``doc``, ``count_col`` times and add a zero-based ``repeat`` index.

    Counts above ``run_rows`` are split into ranges and repartitioned, so one task does not generate every copy.
    """
    small = derive(df.filter(f"{count_col} BETWEEN 1 AND {run_rows}"), _first="0L")
    large = derive(
        df.filter(f"{count_col} > {run_rows}"),
        _first=f"explode(sequence(0L, {count_col} - 1, {run_rows}L))",
    )
    ranges = union_by_name(small, repartition_evenly(large, "doc", "_first"))
    return derive(
        ranges,
        repeat=f"explode(sequence(_first, least(_first + {run_rows}, {count_col}) - 1))",
    ).drop("_first")


def wrap_rows(docs: DataFrame, *keys: str) -> DataFrame:
    """Nest each row in a ``row`` struct alongside its ``doc`` key to avoid column name collisions in joins."""
    return docs.selectExpr("struct(*) AS row", DOC_KEY_EXPR, *keys)


def unwrap_rows(wrapped: DataFrame, /, **results: Column) -> DataFrame:
    """Flatten the ``row`` struct and add ``results``, replacing any columns with the same name."""
    names = wrapped.schema["row"].dataType.names
    columns = [
        results.get(name.lower(), F.col("row")[name]).alias(name) for name in names
    ]
    existing = {name.lower() for name in names}
    return wrapped.select(
        *columns,
        *(value.alias(name) for name, value in results.items() if name not in existing),
    )
