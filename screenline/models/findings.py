"""Frequent itemset mining of examination findings."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenline import concepts
from screenline.functions import clinical, packed
from screenline.operators.encounters import screenings
from screenline.sources import Input, open_sources
from screenline.storage import materialize

FINDING_CONCEPTS = (
    concepts.VIA_FINDINGS,
    concepts.CERVIX_IMPRESSION,
    concepts.VAGINA_IMPRESSION,
    concepts.VULVA_IMPRESSION,
    concepts.HPV_TYPE,
)
NORMAL = 1115


def frequent_finding_sets(
    spark: SparkSession, data: Input, *, min_support: Fraction = Fraction(2, 100)
) -> DataFrame:
    """Return every set of findings present in at least ``min_support`` of abnormal screenings."""
    observations = F.transform(packed.tokens("obs", FINDING_CONCEPTS), packed.unwrapped)
    findings = F.filter(
        observations, lambda item: item.rlike(rf"\A[0-9]+=(?!{NORMAL}\z)[0-9]+\z")
    )
    encounters = screenings(
        open_sources(spark, data),
        clinical.via_result(),
        F.array_distinct(findings).alias("items"),
    )
    baskets = materialize(
        encounters.filter(clinical.is_abnormal()).select("items"), "findings"
    )
    n_abnormal = max(baskets.count(), 1)
    # Subtract 0.5 from the minimum count so floating-point rounding cannot shift the threshold.
    support = (math.ceil(min_support * n_abnormal) - 0.5) / n_abnormal
    itemsets = FPGrowth(minSupport=support).fit(baskets).freqItemsets
    return itemsets.select(
        F.array_join(F.sort_array("items"), ",").alias("findings"),
        F.size("items").alias("set_size"),
        F.col("freq").alias("screenings"),
        (F.col("freq") / n_abnormal).alias("support"),
    )
