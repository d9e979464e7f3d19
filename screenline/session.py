"""Spark session setup for the CLI. The library itself works with any session."""

from pyspark.sql import SparkSession

# These jobs plan many wide queries, so per-query planning overhead adds up.
PLANNING_SETTINGS = {
    # One refresh generates about as many classes as the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With a class loader per session, each stream would recompile all those classes.
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of every column expression triples the calls into the JVM.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Spark regenerates the plan description after every stage.
    "spark.sql.ui.explainMode": "simple",
}


def open_session(name: str = "screenline") -> SparkSession:
    """Return a session; master, memory and checkpoint directory come from the cluster config."""
    return (
        SparkSession.builder.appName(name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config(map=PLANNING_SETTINGS)
        .getOrCreate()
    )
