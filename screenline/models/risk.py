"""Risk models for outreach, trained on earlier screenings and applied to later ones.

Each case has an array of string features (the ``traits`` column), such as ``6709=703`` or
``age>=35``. Missing or invalid inputs produce no feature, so every case can be scored.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from screenline import concepts
from screenline.functions import clinical, packed
from screenline.functions.aggregates import earliest_visit
from screenline.functions.calendar import age_on
from screenline.operators.encounters import get_reportable_encounters, screenings
from screenline.patients.appointments import LOST_AFTER_DAYS
from screenline.programme import RUN_DATE, SCREENING
from screenline.sources import Input, open_sources
from screenline.storage import materialize, scratch_folder

PRE_EXAM_CONCEPTS = (
    concepts.HIV_STATUS,
    concepts.MENSTRUATION,
    concepts.VISIT_REASON,
    concepts.PRIOR_VIA_DONE,
    concepts.PRIOR_VIA_RESULT,
)
POST_VISIT_CONCEPTS = (
    *PRE_EXAM_CONCEPTS,
    concepts.VIA_RESULT,
    concepts.TREATMENT_METHOD,
    concepts.FOLLOW_UP_PLAN,
)
AGE_THRESHOLDS = range(20, 70, 5)
BIRTH_COUNT_THRESHOLDS = range(1, 11)
WAIT_DAYS_THRESHOLDS = (21, 60, 270, 540)

NUM_HASH_FEATURES = 2**14
# Convergence tolerance on the relative decrease in loss. Failure to converge raises an error.
TOLERANCE = 1e-6
MAX_ITERATIONS = 2000
# Standard deviation of the Gaussian prior on each coefficient, in log-odds. Sets the L2 penalty.
PRIOR_EFFECT = 0.3


def abnormal_via_model(
    spark: SparkSession,
    data: Input,
    *,
    score_from: date = date(2023, 1, 1),
    model_dir: str | None = None,
) -> DataFrame:
    """Predict the risk of an abnormal VIA result from pre-examination features.

    Returns the label and predicted risk for each screening with a result on or after
    ``score_from``. The model is trained only on earlier screenings and saved to a new ``model_dir``.
    """
    encounters = screenings(
        open_sources(spark, data),
        clinical.via_result(),
        clinical.parity(),
        _answers(PRE_EXAM_CONCEPTS),
        person=["birthdate"],
    )
    cases = encounters.filter("via_result IS NOT NULL").withColumns(
        {"abnormal": clinical.is_abnormal(), "age": age_on("day")}
    )
    features = F.concat(
        "answers",
        _location_feature(),
        _threshold_features("age", AGE_THRESHOLDS),
        _threshold_features("parity", BIRTH_COUNT_THRESHOLDS),
    )
    return _train_and_score(cases, features, "abnormal", score_from, model_dir)


def missed_return_model(
    spark: SparkSession,
    data: Input,
    *,
    score_from: date = date(2022, 1, 1),
    as_of: date = RUN_DATE,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict the risk of not returning within 90 days of the first screening's return date.

    Returns the label and predicted risk for each first screening on or after ``score_from`` whose
    outcome is known by ``as_of``. The model is trained only on earlier ones and saved to a new
    ``model_dir``.
    """
    encounters = get_reportable_encounters(
        open_sources(spark, data),
        clinical.return_date(),
        _answers(POST_VISIT_CONCEPTS),
        person=["birthdate"],
    )
    screening = earliest_visit(
        "location_id", "return_date", "answers", where=clinical.is_form(SCREENING)
    )
    # Aggregating to one row per day bounds the window partition size, even for skewed person ids.
    patient_window = Window.partitionBy("person_id").orderBy("day")
    first_screenings = (
        encounters.groupBy("person_id", "birthdate", "day")
        .agg(screening.alias("screening"))
        .withColumn("back_on", F.lead("day").over(patient_window))
        .withColumn("screened_days", F.count("screening").over(patient_window))
        .filter("screening IS NOT NULL AND screened_days = 1")
        .select("person_id", "birthdate", "day", "back_on", "screening.*")
    )
    return_deadline = F.date_add("return_date", LOST_AFTER_DAYS)
    has_outcome = (F.col("return_date") > F.col("day")) & (return_deadline < as_of)
    cases = first_screenings.filter(has_outcome).withColumns(
        {
            "missed": F.coalesce(F.col("back_on") > return_deadline, F.lit(True)),
            "age": age_on("day"),
            "wait": F.datediff("return_date", "day"),
        }
    )
    features = F.concat(
        "answers",
        _location_feature(),
        _threshold_features("age", AGE_THRESHOLDS),
        _threshold_features("wait", WAIT_DAYS_THRESHOLDS),
    )
    return _train_and_score(cases, features, "missed", score_from, model_dir)


def _answers(concept_ids: Iterable[int]) -> Column:
    return packed.given_answers(concept_ids).alias("answers")


def _location_feature() -> Column:
    return F.expr("array('location=' || location_id)")


def _threshold_features(column: str, thresholds: Iterable[int]) -> Column:
    """Emit one feature per threshold reached, so nearby values share most of their coefficients."""
    indicators = (
        f"if({column} >= {threshold}, '{column}>={threshold}', NULL)"
        for threshold in thresholds
    )
    return F.expr(f"array_compact(array({', '.join(indicators)}))")


def _train_and_score(
    cases: DataFrame,
    features: Column,
    label_col: str,
    score_from: date,
    model_dir: str | None,
) -> DataFrame:
    spark = cases.sparkSession
    cases = materialize(
        cases.select(
            "encounter_id", "person_id", "day", label_col, features.alias("traits")
        ),
        "cases",
    )
    history = cases.filter(F.col("day") < score_from)
    # Add one featureless example per class so the model is defined even when the history is empty
    # or has a single class, as in Laplace smoothing.
    training_data = history.select(
        F.col(label_col).cast("double").alias("label"), "traits"
    ).union(
        spark.range(2, numPartitions=1).selectExpr(
            "double(id)", "CAST(array() AS array<string>)"
        )
    )
    l2_penalty = 1 / (PRIOR_EFFECT**2 * training_data.count())
    pipeline = Pipeline(
        stages=[
            HashingTF(
                inputCol="traits",
                outputCol="features",
                numFeatures=NUM_HASH_FEATURES,
                binary=True,
            ),
            LogisticRegression(
                regParam=l2_penalty,
                standardization=False,
                tol=TOLERANCE,
                maxIter=MAX_ITERATIONS,
            ),
        ]
    )
    model = pipeline.fit(training_data)
    if model.stages[-1].summary.totalIterations >= MAX_ITERATIONS:
        raise RuntimeError(
            f"the model of {label_col} did not converge in {MAX_ITERATIONS} passes"
        )
    model_dir = model_dir or scratch_folder(spark, f"{label_col}-model")
    model.save(model_dir)

    scored = PipelineModel.load(model_dir).transform(
        cases.filter(F.col("day") >= score_from)
    )
    risk = vector_to_array(F.col("probability"))[1]
    return scored.select("encounter_id", "person_id", label_col, risk.alias("risk"))
