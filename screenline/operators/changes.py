"""Apply the encounter change feed, which may contain duplicate and out-of-order records."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from screenline.operators.membership import bloom_anti_join


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each encounter.

    Spark applies the rank filter within each task before the shuffle, keeping only the top row per
    encounter, so an encounter with many changes does not cause skew.
    """
    latest_first = Window.partitionBy("encounter_id").orderBy(F.desc("change_id"))
    ranked = changes.withColumn("_rank", F.row_number().over(latest_first))
    return ranked.filter("_rank = 1").drop("_rank")


def apply_changes(
    encounters: DataFrame, latest: DataFrame, *, narrowed: bool = False
) -> DataFrame:
    """Upsert or delete each encounter according to its ``latest`` change.

    Most encounters are unchanged, and a Bloom filter anti join avoids shuffling their form data.
    That costs a second scan, so set ``narrowed`` to skip it if the input is already a small subset.
    """
    if narrowed:
        unchanged = encounters.join(latest, "encounter_id", "left_anti")
    else:
        unchanged = bloom_anti_join(encounters, latest, "encounter_id")
    return unchanged.unionByName(
        latest.filter("NOT deleted").select(*encounters.columns)
    )
