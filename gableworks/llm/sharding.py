"""Partition documents into size-balanced shards, clustered by metadata using a k-d tree (Bentley 1975)."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from gableworks.llm.corpus import DOC_KEY_EXPR, store, unwrap_rows, wrap_rows
from gableworks.llm.offsets import with_offset
from gableworks.operators.frames import derive, summarise
from gableworks.sources.workspace import with_temp_table_cleanup

ID_BYTES = 8


def _coordinate(docs: DataFrame, dimension: Column | str) -> Column:
    """Convert a dimension to a double, hashing non-numeric types and mapping null or non-finite numbers to 0."""
    if not isinstance(docs.select(dimension).schema[0].dataType, NumericType):
        return F.hash(dimension).cast("double")
    value = (F.col(dimension) if isinstance(dimension, str) else dimension).cast(
        "double"
    )
    return F.when(F.abs(value) < math.inf, value).otherwise(0.0)


def _dimension_widths(n_dimensions: int) -> str:
    return f"array({', '.join(f'max(point[{d}]) - min(point[{d}])' for d in range(n_dimensions))})"


def _split_nodes(
    points: DataFrame, extents: Sequence[float], shard_bytes: float
) -> DataFrame:
    """Split every node at one tree level. A node covers ``n_leaves`` consecutive shards starting at ``shard``.

    Nodes are ordered by shard, so one prefix sum over all points finds every median.
    Each split targets a global byte offset, so rounding errors do not accumulate with depth.
    """
    scales = f"array({', '.join(f'{extent or 1}D' for extent in extents)})"
    relative_widths = f"zip_with({_dimension_widths(len(extents))}, {scales}, (width, extent) -> width / extent)"
    split_axes = summarise(points, ["shard"], widths=relative_widths).selectExpr(
        "shard", "int(array_position(widths, array_max(widths))) - 1 AS axis"
    )
    projected = derive(
        points.join(store(split_axes, "axes"), "shard"), place="point[axis]"
    )
    ordered = with_offset(projected, [], ["shard", "place", "unit"], "weight")
    ordered = derive(ordered, n_lower="int(n_leaves DIV 2)")
    in_upper_child = (
        f"n_lower = 0 OR offset + weight / 2 >= (shard + n_lower) * {shard_bytes}D"
    )
    return ordered.selectExpr(
        "unit",
        "point",
        "weight",
        f"if({in_upper_child}, shard + n_lower, shard) AS shard",
        f"if({in_upper_child}, n_leaves - n_lower, n_lower) AS n_leaves",
    )


@with_temp_table_cleanup
def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[Column | str],
    n_shards: int | None = None,
    target_bytes: int = 256 << 20,
) -> DataFrame:
    """Assign each row a shard and a slot within that shard.

    Returns ``doc``, ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` per input row.

    A row's size is the UTF-8 byte length of its text (0 if null) plus 8. Nodes are split at the byte-weighted
    median of their widest dimension until there are ``n_shards`` leaves or, by default, each holds about
    ``target_bytes``. Nodes with an odd number of leaves are split proportionally. Widths are normalised by
    each dimension's range over the whole table.

    Identical texts are grouped into one point and share a shard. A group too large for one shard is not
    clustered: it sorts first, ordered by id, and fills consecutive shards. Shard sizes differ from the mean
    by at most the largest point weight. Ties are broken by hash, so the assignment is deterministic. Slots
    are zero-based and ordered by ``doc_id``, nulls first. Each duplicate row gets its own slot. Text is never
    shuffled, and only the id, text and dimension columns are read. Empty input returns no rows.
    """
    point = F.array(*(_coordinate(docs, dimension) for dimension in dimensions))
    size_expr = f"bigint(coalesce(octet_length(text), 0)) + {ID_BYTES} AS size"
    checksum_expr = "crc32(coalesce(text, '')) AS text_crc32"
    rows = store(
        docs.select(
            *map(F.expr, (DOC_KEY_EXPR, size_expr, checksum_expr)), point.alias("point")
        ),
        "sizes",
    )
    total_bytes, extents = rows.selectExpr(
        "coalesce(sum(size), 1)", _dimension_widths(len(dimensions))
    ).first()
    n_shards = n_shards or math.ceil(total_bytes / target_bytes)
    shard_bytes = total_bytes / n_shards

    rows = derive(rows, text_hash="doc.text_hash")
    oversized_groups = summarise(
        rows, ["text_hash"], heavy=f"sum(size) > {shard_bytes}D"
    ).filter("heavy")
    rows = rows.join(store(oversized_groups, "heavy"), "text_hash", "left")
    rows = derive(rows, unit="struct(text_hash, if(heavy, doc.doc_id, NULL) AS doc_id)")
    points = summarise(
        rows, ["unit"], point="min(if(heavy, NULL, point))", weight="sum(size)"
    )
    points = store(derive(points, shard="0", n_leaves=str(n_shards)), "points")
    for _ in range((n_shards - 1).bit_length()):
        points = _split_nodes(points, extents, shard_bytes)

    assigned = rows.join(points.select("unit", "shard"), "unit").select(
        "doc", "size", "text_crc32", "shard"
    )
    numbered = with_offset(assigned, ["shard"], ["doc"], "1")
    return numbered.selectExpr(
        "doc", "doc.doc_id", "size", "text_crc32", "shard", "offset AS slot"
    )


def write_shards(docs: DataFrame, assignment: DataFrame, output_dir: str) -> None:
    """Write ``docs`` as Parquet, in slot order, to ``shard=N`` partitions under a new ``output_dir``.

    Rows are range-partitioned, so a large shard spans multiple files whose names sort in slot order.
    All columns are written, except that an existing ``shard`` column is replaced by the partition value.
    """
    rows = wrap_rows(docs).join(assignment.select("doc", "shard").distinct(), "doc")
    sorted_df = rows.repartitionByRange("shard", "doc").sortWithinPartitions(
        "shard", "doc"
    )
    unwrap_rows(sorted_df, shard=F.col("shard")).write.partitionBy("shard").parquet(
        output_dir
    )
