"""Build a Spark session with default settings tuned for these jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Lets a load write its loaded and rejected rows concurrently instead of sorting them first.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Delete checkpoint files once the DataFrames that reference them are garbage collected.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs share most of their generated code, but running several in sequence overflows the default 100-entry cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("tillwright").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
