"""Exact prefix sums over an arbitrary sort order, robust to heavily skewed keys."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from gableworks.llm.corpus import store
from gableworks.operators.frames import derive, summarise


def with_offset(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], weight_expr: str
) -> DataFrame:
    """Add ``offset``, the exclusive prefix sum of the integer ``weight_expr`` within each ``keys`` group.

    Rows are range-partitioned by both ``keys`` and ``order_by``, so a hot key spans many partitions. Each
    partition computes local prefix sums, which are then adjusted using one subtotal per partition and key.
    Range boundaries are sampled and may change on recomputation, so the local sums are materialised
    before use. ``df`` is scanned twice.
    """

    def add_local_offsets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            prefix_sums = total + np.cumulative_sum(
                batch["_weight"].to_numpy(), include_initial=True
            )
            total = prefix_sums[-1]
            yield batch.append_column("offset", pa.array(prefix_sums[:-1]))

    sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    sorted_df = derive(
        sorted_df, _weight=f"bigint({weight_expr})", _task="spark_partition_id()"
    )
    schema = StructType([*sorted_df.schema, StructField("offset", LongType())])
    local_sums = store(sorted_df.mapInArrow(add_local_offsets, schema), "offsets")
    local_sums = derive(
        local_sums, _key=f"struct({', '.join([*keys, 'true AS any_row'])})"
    )
    adjustments = summarise(
        local_sums, ["_key", "_task"], subtotal="sum(_weight)", least="min(offset)"
    ).selectExpr(
        "_key",
        "_task",
        "sum(subtotal) OVER (PARTITION BY _key ORDER BY _task) - subtotal - least AS _shift",
    )
    joined_df = local_sums.join(store(adjustments, "shifts"), ["_key", "_task"])
    return joined_df.selectExpr(*df.columns, "offset + _shift AS offset")
