"""Spark SQL reports over a report table registered as a view."""

from pyspark.sql import DataFrame, SparkSession

YEARLY_REPORT_SQL = """
    SELECT location_id, encounter_year, location_uuid,
        count(*) AS encounters,
        count(DISTINCT person_id) AS patients,
        count_if(via_or_via_vili_test_result IN (2, 3)) AS abnormal,
        count_if(
            coalesce(year(next_clinical_datetime_cervical_cancer_screening) > encounter_year, true)
        ) AS last_visits
    FROM IDENTIFIER(:view)
    WHERE encounter_year BETWEEN :first_year AND :last_year
    GROUP BY location_id, encounter_year, location_uuid
"""


def yearly_report(
    spark: SparkSession, view: str, first_year: int = 1, last_year: int = 9999
) -> DataFrame:
    """Count encounters, patients, abnormal results and last visits of the year by location and year.

    ``view`` is the name passed to :meth:`StoredTable.serve_as`. Files for other years are pruned.
    """
    parameters = {"view": view, "first_year": first_year, "last_year": last_year}
    return spark.sql(YEARLY_REPORT_SQL, parameters)
