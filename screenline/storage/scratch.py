"""Scratch space on the shared storage that the cluster names in ``spark.checkpoint.dir``."""

from functools import cache
from tempfile import TemporaryDirectory
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique scratch directory path that all executors can access."""
    return f"{_scratch_root(spark).rstrip('/')}/screenline-{label}-{uuid4().hex}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to scratch space and read it back.

    This truncates the lineage and computes the rows once. Unlike a cache, it survives executor
    loss, and it gives Spark accurate size statistics for planning the next join.
    """
    spark = df.sparkSession
    scratch_dir = scratch_folder(spark, label)
    df.write.parquet(scratch_dir)
    return spark.read.schema(df.schema).parquet(scratch_dir)


def _scratch_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return f"file://{_local_scratch_root().name}"


@cache
def _local_scratch_root() -> TemporaryDirectory:
    return TemporaryDirectory(prefix="screenline-")
