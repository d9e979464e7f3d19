"""Corpus folder layout and the settings shared by all corpus jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from screenline.llm.mixing import Mixture, cyclic_weights

STANDARD_MIXTURE = Mixture(cyclic_weights([5, 2, 1]), scale=1.5, max_copies=2)


def read_table(spark: SparkSession, corpus_dir: str, table: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark``, ``pages`` or ``conversations`` table."""
    return spark.read.parquet(f"{corpus_dir}/{table}.parquet")


def assign_fold(num_folds: int) -> Column:
    """Hash ``doc_id`` to a fold that is consistent across tables, or -1 for a null id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % num_folds, F.lit(-1))
