"""SparkSession configuration tuned for these jobs. The settings do not affect results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A hot key (a promoted advert or a common make) can skew a partition; splitting it is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM won't JIT-compile larger methods, and a load has more distinct stages than the default cache holds.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Lets a restarted stream reuse generated code instead of recompiling it for its own class loader.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a call site for every Column operation makes building the cleaning plans several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the SparkSession. Omit ``master`` when running under ``spark-submit``."""
    builder = SparkSession.builder.appName("forecourt").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
