"""A forecast of each location's monthly screenings, for staff and supply planning."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from screenline.functions.aggregates import sum_or_zero
from screenline.functions.calendar import whole_months_between
from screenline.operators.encounters import screenings
from screenline.sources import Input, open_sources

SHARE_HALF_LIFE_MONTHS = 24


def screening_volume_forecast(
    spark: SparkSession, data: Input, *, start: date = date(2024, 1, 1), months: int = 5
) -> DataFrame:
    """Forecast up to twelve months from ``start``, alongside actual and prior-year counts.

    Monthly counts per site are noisy, so seasonality and trend are estimated programme-wide: the
    volume in the same month last year, plus average year-over-year growth once two full years of
    history exist. The total is allocated by each site's exponentially weighted share of past
    volume. Only screenings before ``start`` inform the forecast.
    """
    if not 1 <= months <= 12:
        raise ValueError("the forecast covers one to twelve months")
    origin = F.lit(start.replace(day=1))
    month, horizon = F.col("month"), F.col("ahead")
    volumes = (
        screenings(open_sources(spark, data))
        .groupBy(
            "location_id",
            whole_months_between(origin, F.trunc("day", "month")).alias("month"),
        )
        .agg(F.count("*").alias("n"))
    )
    is_past = month < 0
    yoy_change = sum_or_zero("n", month.between(-12, -1)) - sum_or_zero(
        "n", month.between(-24, -13)
    )
    site_stats = (
        volumes.withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(months - 1))))
        .groupBy("location_id", "ahead")
        .agg(
            sum_or_zero("n", month == horizon).alias("actual"),
            sum_or_zero("n", month == horizon - 12).alias("last_year"),
            yoy_change.alias("gain"),
            sum_or_zero(
                F.col("n") * F.pow(2.0, month / SHARE_HALF_LIFE_MONTHS), is_past
            ).alias("weight"),
            F.min(month).alias("opened"),
        )
        .filter("opened < 0")
    )
    programme_window = Window.partitionBy("ahead")
    has_two_years = F.min("opened").over(programme_window) <= -24
    growth = F.when(has_two_years, F.sum("gain").over(programme_window) / 12).otherwise(
        0
    )
    total_volume = F.sum("last_year").over(programme_window) + growth
    site_share = F.try_divide("weight", F.sum("weight").over(programme_window))
    return site_stats.select(
        "location_id",
        F.add_months(origin, "ahead").alias("month_start"),
        "actual",
        "last_year",
        F.greatest(total_volume * site_share, F.lit(0.0)).alias("forecast"),
    )
