"""SparkSession builder with defaults tuned for these jobs.

The settings only affect performance; none is required for correctness.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The series takes about seven bytes per row in Parquet, so even small files are worth splitting.
    "spark.sql.files.openCostInBytes": "1m",
    # A micro-batch runs dozens of plans. These two settings let later batches reuse compiled code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "gridspark", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The master is taken from `spark-submit`."""
    conf = {**DEFAULT_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()
