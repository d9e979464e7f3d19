"""A separate Spark session for copying table files without changing the caller's config."""

from functools import lru_cache

from pyspark.sql import SparkSession

COPY_SETTINGS = {
    # One open writer per partition directory lets rows stream through. Otherwise each task sorts
    # its entire input first, and sparse rows take many times their Parquet size in memory.
    "spark.sql.maxConcurrentOutputFileWriters": "32",
    # When rows are shuffled, one map task's output for one directory cannot be split further.
    "spark.sql.files.maxPartitionBytes": "32m",
    # The JVM won't JIT-compile larger methods, and whole-stage codegen of a wide scan exceeds this.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def get_copy_session(spark: SparkSession) -> SparkSession:
    """Return a session with the same config as ``spark``, using ``COPY_SETTINGS`` as defaults."""
    return _get_cached_session(
        spark, frozenset((COPY_SETTINGS | spark.conf.getAll).items())
    )


@lru_cache(maxsize=8)
def _get_cached_session(
    spark: SparkSession, settings: frozenset[tuple[str, str]]
) -> SparkSession:
    """Return a session with ``settings``, cached because new sessions recompile generated code."""
    session = spark.newSession()
    for name, value in settings.difference(session.conf.getAll.items()):
        session.conf.set(name, value)
    return session
