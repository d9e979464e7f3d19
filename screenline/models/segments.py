"""Segmentation of screened patients for outreach planning."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from screenline.functions import clinical
from screenline.functions.calendar import age_on
from screenline.models.clustering import with_cluster
from screenline.operators.encounters import screenings
from screenline.operators.skew import lookup_join
from screenline.sources import Input, open_sources
from screenline.storage import materialize

FEATURES = ("first_age", "years_screened", "ever_abnormal", "ever_hiv_positive")
PLAUSIBLE_AGE_RANGE = (15, 100)


def patient_segments(
    spark: SparkSession, data: Input, *, segments: int = 5
) -> DataFrame:
    """Cluster patients by age at first screening, years screened, abnormal results and HIV status.

    There are only a few thousand distinct feature combinations. K-means runs on those, weighted by
    patient count, which minimises the same objective as running it on all patients.
    """
    encounters = screenings(
        open_sources(spark, data),
        clinical.via_result(),
        clinical.hiv_status(),
        person=["birthdate"],
    )
    histories = encounters.groupBy("person_id", "birthdate").agg(
        F.min("day").alias("first_day"),
        F.size(F.collect_set(F.year("day"))).alias("years_screened"),
        F.max(clinical.is_abnormal()).alias("ever_abnormal"),
        F.max(F.col("hiv_status").eqNullSafe(clinical.POSITIVE)).alias(
            "ever_hiv_positive"
        ),
    )
    patients = materialize(
        histories.withColumn("first_age", age_on("first_day"))
        .filter(F.col("first_age").between(*PLAUSIBLE_AGE_RANGE))
        .select("person_id", *FEATURES, F.concat_ws(",", *FEATURES).alias("kind")),
        "patients",
    )
    profiles = materialize(patients.groupBy("kind", *FEATURES).count(), "patient-kinds")
    clustered = with_cluster(
        profiles, _standardise_features(patients), F.col("count"), segments
    )
    assignments = clustered.selectExpr("kind", "cluster AS segment")
    return lookup_join(patients, assignments, "kind", row_id="person_id").drop("kind")


def _standardise_features(patients: DataFrame) -> Column:
    """Scale features to zero mean and unit variance across patients. Constant features become 0."""
    feature_cols = [F.col(name).cast("double") for name in FEATURES]
    moments = patients.agg(
        *(F.struct(F.avg(x), F.stddev_pop(x)) for x in feature_cols)
    ).first()
    scaled = (
        (x - mean) / stddev if stddev else F.lit(0.0)
        for x, (mean, stddev) in zip(feature_cols, moments)
    )
    return F.array(*scaled)
