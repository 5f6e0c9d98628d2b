"""DataFrame helpers shared by all operators."""

from __future__ import annotations

import contextvars
import math
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from threading import Event
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gableworks.sources.workspace import get_bucket_key


def alias_expressions(expressions: dict[str, str]) -> list[str]:
    """Convert a mapping of column names to SQL expressions into an aliased select list."""
    return [f"{sql} AS {name}" for name, sql in expressions.items()]


def derive(df: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns given as SQL expressions."""
    return df.withColumns({name: F.expr(sql) for name, sql in columns.items()})


def derive_once(df: DataFrame, /, **columns: str) -> DataFrame:
    """Add expensive columns that must be evaluated only once per row.

    Catalyst inlines an ordinary projection into every filter and lambda that uses it, which would
    re-parse a document for each vertex. A single-row generator acts as an optimisation barrier.
    """
    return df.selectExpr(
        "*", f"inline_outer(array(struct({', '.join(alias_expressions(columns))})))"
    )


def allow_duplicate_map_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys, keeping the last value.

    Spark otherwise rejects the whole document, and this can only be configured for the session.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def derive_from_json(df: DataFrame, /, **columns: str) -> DataFrame:
    """Apply :func:`derive_once` to JSON-parsing expressions, after calling :func:`allow_duplicate_map_keys`."""
    allow_duplicate_map_keys(df.sparkSession)
    return derive_once(df, **columns)


def summarise(df: DataFrame, keys: Sequence[str], /, **aggregates: str) -> DataFrame:
    """Group by ``keys`` and compute aggregates given as SQL expressions."""
    return df.groupBy(*keys).agg(*map(F.expr, alias_expressions(aggregates)))


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def filter_valid(df: DataFrame) -> DataFrame:
    """Keep the rows whose ``verdict`` is ``ok`` and drop that column."""
    return df.filter("verdict = 'ok'").drop("verdict")


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: str, n: int = 1
) -> DataFrame:
    """Return the first ``n`` rows per key, ranked by ``order_by``.

    Spark also applies the limit before the shuffle, so a hot key shuffles only ``n`` rows per task.
    """
    rank = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by})"
    return derive(df, _rank=rank).filter(f"_rank <= {n}").drop("_rank")


def task_count(spark: SparkSession, min_tasks: float = 0) -> int:
    """Return the number of tasks to use for a compute-bound stage.

    ``min_tasks`` is the total workload divided by the maximum workload per task.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions", None) or 1)
    return max(
        shuffle_partitions, spark.sparkContext.defaultParallelism, math.ceil(min_tasks)
    )


def repartition_evenly(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition compute-heavy rows evenly by a hash of ``keys``, regardless of their current partitioning."""
    return df.repartition(task_count(df.sparkSession), F.xxhash64(*keys))


def rebalance(df: DataFrame, *keys: str) -> DataFrame:
    """Rebalance compute-heavy rows, co-locating equal ``keys`` unless skewed; AQE sizes the partitions.

    Bucketed input is already balanced and is returned unchanged.
    """
    return df if get_bucket_key(df) else df.hint("rebalance", *keys)


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` to spread compute-heavy groups over all tasks. Bucketed input is returned unchanged."""
    return (
        df if get_bucket_key(df) else df.repartition(task_count(df.sparkSession), *keys)
    )


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], at_once: int | None = None
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    ``at_once`` optionally limits concurrency. If an action fails, running actions finish and
    pending ones are skipped.
    """
    inherit_properties = inheritable_thread_target(spark)
    failed = Event()

    def run_action(action: Callable[[], Any]) -> Any:
        try:
            return None if failed.is_set() else action()
        except BaseException:
            failed.set()
            raise

    with ThreadPoolExecutor(at_once or len(actions)) as pool:
        futures = [
            pool.submit(
                inherit_properties(contextvars.copy_context().run), run_action, action
            )
            for action in actions
        ]
        try:
            return [future.result() for future in futures]
        finally:
            failed.set()
