"""Spark session setup with recommended settings. Job results do not depend on these settings."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Long-running streams need Spark to clean up checkpoints of intermediate results.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One update cycle generates more classes than the default codegen cache can retain for reuse.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site per column expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    name: str = "termtide", config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session; master and resources come from ``config`` or ``spark-submit``."""
    settings = {**RECOMMENDED_CONFIG, **(config or {})}
    return SparkSession.builder.appName(name).config(map=settings).getOrCreate()
