"""Record linkage for people who were registered more than once."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenline.operators.graphs import connected_components
from screenline.operators.skew import lookup_join
from screenline.programme import CARD_NUMBER, CONTACT_HANDLE
from screenline.sources import Input, open_sources
from screenline.storage import materialize

# Placeholder values that clerks enter when a client has no contact handle or card.
PLACEHOLDERS = ("", "none", "n/a")


def linked_patient_records(spark: SparkSession, data: Input) -> DataFrame:
    """Group person records that share a contact handle or card number, directly or transitively.

    The group id is the group's smallest person id. Each record is linked only to the smallest
    person id with the same identifier, so the edge count is linear rather than quadratic.
    """
    sources = open_sources(spark, data)
    persons = sources["person"].select("person_id")
    normalised_value = F.translate(F.trim("value"), ascii_uppercase, ascii_lowercase)
    attribute_type = F.col("person_attribute_type_id")
    identifiers = (
        sources["person_attribute"]
        .filter(
            attribute_type.isin(CONTACT_HANDLE, CARD_NUMBER) & (F.col("voided") == 0)
        )
        .filter(~normalised_value.isin(*PLACEHOLDERS))
        .select(
            "person_id",
            F.concat_ws(":", attribute_type, normalised_value).alias("identifier"),
        )
        .distinct()
    )
    valid_identifiers = materialize(
        lookup_join(
            identifiers, persons, "person_id", "left_semi", row_id="identifier"
        ),
        "held",
    )
    shared_identifiers = (
        valid_identifiers.groupBy("identifier")
        .agg(F.min("person_id").alias("first_holder"), F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    edges = lookup_join(
        valid_identifiers, shared_identifiers, "identifier", row_id="person_id"
    )
    components = connected_components(
        edges.selectExpr("person_id AS a", "first_holder AS b")
    )

    non_root_counts = components.groupBy(F.col("root").alias("group_id")).agg(
        F.count("*").alias("others")
    )
    members = persons.join(
        components.withColumnRenamed("node", "person_id"), "person_id", "left"
    )
    grouped = members.selectExpr("person_id", "coalesce(root, person_id) AS group_id")
    return lookup_join(
        grouped, non_root_counts, "group_id", "left", row_id="person_id"
    ).selectExpr("person_id", "group_id", "coalesce(others, 0) + 1 AS group_size")
