"""SparkSession configuration for this library. These settings do not affect results, so any session works."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Static settings, which must be set before the session starts.
STARTUP_SETTINGS = {
    # A micro-batch generates more classes than the default cache size of 100, and the next one reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Each streaming query runs in its own session, so isolation would make each one recompile those classes.
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site costs about a dozen JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
# Applied only if not already set by the cluster or `spark-submit`.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.autoBroadcastJoinThreshold": "32m",
}


def build_session(
    app_name: str = "hazeline",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. `settings` take precedence over all other configuration."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in DEFAULT_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
