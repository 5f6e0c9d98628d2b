"""The Spark session used by the CLI. The jobs also run on any user-provided session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # The UI is disabled, so avoid rendering the full query plan on every AQE update.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    # Geometry rows are small but expensive to process, so split even small inputs into several tasks.
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Use a shuffled hash join for spatial joins when the footprint side fits, to avoid sorting the points.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Join tables bucketed by building without a shuffle, even when there are additional join keys.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings; ``conf`` adds to or overrides them."""
    builder = SparkSession.builder.appName("gableworks")
    if master:
        builder = builder.master(master)
    return builder.config(map={**RECOMMENDED_CONF, **(conf or {})}).getOrCreate()
