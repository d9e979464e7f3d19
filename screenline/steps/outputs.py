"""Steps that publish decoded rows as the report table and log the run."""

from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenline.catalog import CURRENT
from screenline.plans.report import build_report_rows
from screenline.plans.tables import store_report
from screenline.plans.warehouse import Warehouse, source_watermark
from screenline.programme import RUN_DATE
from screenline.sources import Input, open_sources


def project_output(
    spark: SparkSession, data: Input, *, as_of: date = RUN_DATE
) -> DataFrame:
    """Return all 89 output columns for a run at the start of ``as_of``, without writing them."""
    run_time = datetime.combine(as_of, time(), UTC)
    return build_report_rows(
        open_sources(spark, data), CURRENT, as_of, run_time=run_time
    )


def write_flat(
    spark: SparkSession, data: Input, *, as_of: date = RUN_DATE
) -> DataFrame:
    """Write the report table to scratch storage and read it back without ``date_created``."""
    stored = store_report(
        open_sources(spark, data), Warehouse.at(spark, None), CURRENT, as_of
    )
    return stored.drop("date_created")


def append_run_log(spark: SparkSession, data: Input) -> DataFrame:
    """Log one sync to a scratch copy of the log; return each table's entry count and watermark."""
    sources = open_sources(spark, data)
    warehouse = Warehouse.at(spark, None)
    warehouse.log().create(sources["flat_log"])
    warehouse.log_run(CURRENT, datetime.now(UTC), source_watermark(sources))
    per_table = warehouse.log().read().groupBy("table_name")
    return per_table.agg(
        F.count("*").alias("log_rows"), F.max("date_updated").alias("watermark")
    )
