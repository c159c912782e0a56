"""SparkSession configuration. The library also works with an externally created session."""

from pyspark import SparkConf
from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.app.name": "viewledger",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # One refresh generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The application has a single user, so its sessions can share one class loader and that cache.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(overrides: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session. Precedence is `overrides`, then cluster config, then DEFAULTS."""
    conf = SparkConf()
    for key, value in DEFAULTS.items():
        conf.setIfMissing(key, value)
    conf.setAll(list((overrides or {}).items()))
    return SparkSession.builder.config(conf=conf).getOrCreate()
