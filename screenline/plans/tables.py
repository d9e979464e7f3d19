"""Full builds of the report table, one job per schema revision.

Each job writes the full typed table under ``output_dir`` (scratch space if none is given),
overwriting any earlier version, and returns a compact view of the stored table.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from screenline.catalog import BY_FORM, CURRENT, DRAFT, UNGATED, Profile
from screenline.plans.report import compact_view, build_report_rows
from screenline.plans.warehouse import Warehouse
from screenline.programme import RUN_DATE
from screenline.sources import Input, Sources, open_sources


def store_report(
    sources: Sources, warehouse: Warehouse, profile: Profile, as_of: date
) -> DataFrame:
    """Build and publish a profile's full table, and return it with all columns."""
    table = warehouse.report(profile)
    table.overwrite(
        build_report_rows(warehouse.as_streamed(sources, profile), profile, as_of)
    )
    return table.read()


def flat_current(
    spark: SparkSession,
    data: Input,
    *,
    output_dir: str | None = None,
    as_of: date = RUN_DATE
) -> DataFrame:
    """Build the 89-column report: decoded forms with each patient's previous and next visits."""
    return _store_and_view(spark, data, CURRENT, output_dir, as_of)


def flat_draft(
    spark: SparkSession,
    data: Input,
    *,
    output_dir: str | None = None,
    as_of: date = RUN_DATE
) -> DataFrame:
    """Build the draft revision of the report, which stores the screening method as one code."""
    return _store_and_view(spark, data, DRAFT, output_dir, as_of)


def flat_by_form(
    spark: SparkSession,
    data: Input,
    *,
    output_dir: str | None = None,
    as_of: date = RUN_DATE
) -> DataFrame:
    """Build the earlier, 88-column revision of the report, with viral load and cancer stage."""
    return _store_and_view(spark, data, BY_FORM, output_dir, as_of)


def flat_ungated(
    spark: SparkSession,
    data: Input,
    *,
    output_dir: str | None = None,
    as_of: date = RUN_DATE
) -> DataFrame:
    """Build the first, 74-column revision of the report, which decodes all fields on every form."""
    return _store_and_view(spark, data, UNGATED, output_dir, as_of)


def _store_and_view(
    spark: SparkSession,
    data: Input,
    profile: Profile,
    output_dir: str | None,
    as_of: date,
) -> DataFrame:
    warehouse = Warehouse.at(spark, output_dir)
    return compact_view(
        store_report(open_sources(spark, data), warehouse, profile, as_of), profile
    )
