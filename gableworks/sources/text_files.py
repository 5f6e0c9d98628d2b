"""Stream DataFrame rows into text files with exact file names.

A *fragment* is a piece of one file's text. Spark sorts the fragments, spilling to disk if needed, and
tasks stream them out, so a file of any size is written in constant memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gableworks.sources.files import (
    list_names,
    tap_chunks,
    resolve_filesystem,
    write_file,
)
from gableworks.sources.workspace import scratch_space

_ROW_GROUP_BYTES = 8 << 20
_FRAGMENT_BATCH_SIZE = 1000
_WRITE_RESULT_SCHEMA = "location string, sha256 string"


def format_file_path(folder: str, pattern: str, *columns: str) -> Column:
    """Build a path in ``folder`` by formatting ``columns`` with a printf-style ``pattern``."""
    return F.concat(F.lit(f"{folder}/"), F.format_string(pattern, *columns))


def fragments(
    df: DataFrame,
    location: Column,
    text: str,
    section: str = "0",
    order: str = "''",
    separator: str = "",
) -> DataFrame:
    """Convert each row's ``text`` to a fragment of the file at ``location``.

    Fragments are sorted by ``section`` and then by ``order``; ``separator`` is inserted between the
    fragments of a section.
    """
    return df.select(
        location.alias("location"),
        F.expr(f"int({section}) AS section"),
        F.expr(f"string({order}) AS sort_key"),
        F.lit(separator).alias("glue"),
        F.expr(f"{text} AS text"),
    )


def to_line_fragments(
    df: DataFrame, location: Column, text: str, section: str = "0", order: str = "''"
) -> DataFrame:
    """Convert each row's ``text`` to one line of the file at ``location``."""
    return fragments(df, location, f"concat({text}, chr(10))", section, order)


def _concat_text_by_file(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.Buffer]]:
    """Concatenate each batch's fragments and separators into one buffer per file."""
    prev_section = pa.nulls(1, pa.string())
    for batch in (batch for batch in batches if batch.num_rows):
        sections = pc.binary_join_element_wise(
            batch["location"], batch["section"].cast(pa.string()), " "
        )
        is_same_section = pc.equal(
            sections, pa.concat_arrays([prev_section, sections[:-1]])
        ).fill_null(False)
        separators = pc.if_else(is_same_section, batch["glue"], "")
        prev_section = sections[-1:]
        texts = pc.binary_join_element_wise(
            separators, batch["text"], "", null_handling="replace"
        )
        file_runs = pc.run_end_encode(batch["location"])
        joined = pc.binary_join(
            pa.ListArray.from_arrays([0, *file_runs.run_ends.to_pylist()], texts), ""
        )
        yield from zip(
            file_runs.values.to_pylist(), (text.as_buffer() for text in joined)
        )


def _write_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for location, chunks in groupby(_concat_text_by_file(batches), itemgetter(0)):
        digest = hashlib.sha256()
        write_file(location, tap_chunks(map(itemgetter(1), chunks), digest.update))
        yield pa.record_batch({"location": [location], "sha256": [digest.hexdigest()]})


def build_write_plan(fragments_df: DataFrame) -> DataFrame:
    """Return a lazy DataFrame that writes the files when evaluated, with each file's ``location`` and ``sha256``."""
    sorted_df = fragments_df.repartition("location").sortWithinPartitions(
        "location", "section", "sort_key"
    )
    return sorted_df.mapInArrow(_write_sorted, _WRITE_RESULT_SCHEMA)


def write_text_files(fragments_df: DataFrame) -> None:
    """Write each file atomically. A retried task rewrites its files."""
    build_write_plan(fragments_df).write.format("noop").mode("append").save()


def write_large_text_file(fragments_df: DataFrame) -> None:
    """Write a file like :func:`write_text_files` when it is too large for one task to sort.

    The fragments are range-partitioned, sorted and staged in parallel. One task then concatenates the partitions.
    """
    spark = fragments_df.sparkSession
    sort_keys = ("location", "section", "sort_key")

    def read_staged_batches(folder: str) -> Iterator[pa.RecordBatch]:
        part_files = (name for name in list_names(folder) if name.startswith("part-"))
        for name in sorted(part_files, key=lambda name: int(name.split("-")[1])):
            filesystem, path = resolve_filesystem(f"{folder}/{name}")
            with filesystem.open_input_file(path) as stream:
                yield from pq.ParquetFile(stream, pre_buffer=False).iter_batches(
                    _FRAGMENT_BATCH_SIZE
                )

    with scratch_space(spark) as folder:
        sorted_df = fragments_df.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        sorted_df.write.option("parquet.block.size", _ROW_GROUP_BYTES).option(
            "maxRecordsPerFile", 0
        ).parquet(folder)
        write_plan = spark.range(1, numPartitions=1).mapInArrow(
            lambda _: _write_sorted(read_staged_batches(folder)), _WRITE_RESULT_SCHEMA
        )
        write_plan.write.format("noop").mode("append").save()


def read_text_files(
    spark: SparkSession, folder: str, glob_pattern: str, whole: bool = False
) -> DataFrame:
    """Recursively read matching files as ``text`` and ``location``, one row per line, or per file if ``whole``."""
    files = spark.read.text(
        folder, wholetext=whole, pathGlobFilter=glob_pattern, recursiveFileLookup=True
    )
    return files.selectExpr(
        "_metadata.file_path AS location",
        "_metadata.file_modification_time AS written_at",
        "value AS text",
    )
