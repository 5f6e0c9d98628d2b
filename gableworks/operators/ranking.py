"""Running totals, serial numbers and exact percentiles for keys too large for one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame

from gableworks.operators.frames import derive, summarise, task_count


def _exclusive_prefix_sum(value: str, keys: Sequence[str], order: str) -> str:
    return f"""sum({value}) OVER (PARTITION BY {", ".join(keys)} ORDER BY {order}
        ROWS UNBOUNDED PRECEDING) - {value}"""


def running_total(
    frame: DataFrame, keys: Sequence[str], bucket: str, order: str, weight: str
) -> DataFrame:
    """Add ``before``, the ``weight`` of a key's earlier rows, and ``overall``, that of all of them.

    The column ``bucket`` must cut each key's rows into consecutive ranges of ``order``. Rows are
    sorted within a bucket only; buckets learn where they start from each other's subtotals.
    """
    ranges = [*keys, bucket]
    # A struct is never null, so the join adds no filter that would keep its sides from sharing work.
    label = f"struct({', '.join(ranges)}) AS _range"
    starts = summarise(frame, ranges, _subtotal=f"sum({weight})").selectExpr(
        label,
        f"{_exclusive_prefix_sum('_subtotal', keys, bucket)} AS _start",
        f"sum(_subtotal) OVER (PARTITION BY {', '.join(keys)}) AS overall",
    )
    within = frame.selectExpr(
        "*", label, f"{_exclusive_prefix_sum(weight, ranges, order)} AS before"
    )
    return derive(within.join(starts, "_range"), before="before + _start").drop(
        "_range", "_start"
    )


def exact_percentiles(
    samples: DataFrame,
    keys: Sequence[str],
    percents: Mapping[str, int],
    bucket_width: float | None = None,
) -> DataFrame:
    """Per key, the ``value`` at ascending position ``ceil(n * percent / 100)``, counted from 1.

    ``samples`` has a ``value`` that occurs ``weight`` times. Percent 0 gives the least value.
    Give a ``bucket_width`` unless the number of samples per key is bounded: keys are then sorted
    in ranges of values of that width, by different tasks.
    """
    if bucket_width:
        counts = summarise(samples, [*keys, "value"], weight="sum(weight)")
        counts = derive(counts, _bucket=f"floor(value / {bucket_width}D)")
        ranked = running_total(counts, keys, "_bucket", "value", "weight")
    else:
        overall = f"sum(weight) OVER (PARTITION BY {', '.join(keys)})"
        ranked = derive(
            samples,
            before=_exclusive_prefix_sum("weight", keys, "value"),
            overall=overall,
        )
    picks = {
        name: f"min(value) FILTER (WHERE (before + weight) * 100 >= overall * {percent})"
        for name, percent in percents.items()
    }
    return summarise(ranked, keys, **picks)


def with_sequential_id(frame: DataFrame, unique: Sequence[str], name: str) -> DataFrame:
    """Number rows from 1 without gaps. The same rows get the same numbers when a task is retried.

    Rows are hashed into buckets by their ``unique`` columns; only one count per bucket is collected.
    """
    buckets = 4 * task_count(frame.sparkSession)
    key = ", ".join(unique)
    rows = derive(frame, _bucket=f"int(pmod(xxhash64({key}), {buckets}))")
    counts = dict(rows.groupBy("_bucket").count().collect())
    starts = accumulate((counts.get(bucket, 0) for bucket in range(buckets)), initial=0)
    start = f"array({', '.join(f'{start}L' for start in starts)})[_bucket]"
    serial = f"{start} + row_number() OVER (PARTITION BY _bucket ORDER BY {key})"
    return derive(rows, **{name: serial}).drop("_bucket")
