"""Coal burnt, energy generated and heat used, per day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantgrid.functions import seconds_to_timestamp
from plantgrid.operators.derive import FEEDS, LOAD
from plantgrid.operators.ordered import DAY_SECONDS, latest_before


def daily_coal(series: DataFrame, calorific: DataFrame, step: int) -> DataFrame:
    """One row per day on which unit load (MW) has a value, from gridded feature series.

    Each grid time with a load stands for ``step`` seconds; a missing feed (t/h) counts as 0.
    ``calorific`` holds lab samples (date, value) in MJ/kg: the latest before the day's end counts, else
    the earliest later one. coal_per_mwh (t/MWh) and heat_rate (MJ/kWh) are NULL without energy.
    """
    hours = step / 3600
    feed = F.when(F.col("feature") != LOAD, F.col("value"))
    by_time = series.where(F.col("feature").isin([LOAD, *FEEDS])).groupBy("date").agg(
        F.max(F.when(F.col("feature") == LOAD, F.col("value"))).alias("load"), F.coalesce(F.sum(feed), F.lit(0.0)).alias("feed")
    )
    days = by_time.where(F.col("load").isNotNull()).groupBy(F.to_date("date").alias("day")).agg(
        (F.sum("load") * hours).alias("energy_mwh"), (F.sum("feed") * hours).alias("coal_t")
    )
    days = days.withColumn("date", seconds_to_timestamp((F.unix_date("day").cast("long") + 1) * DAY_SECONDS))
    found = latest_before(days, calorific).withColumnRenamed("value", "calorific")
    return found.select(
        "day",
        "energy_mwh",
        "coal_t",
        F.try_divide("coal_t", "energy_mwh").alias("coal_per_mwh"),
        "calorific",
        F.try_divide(F.col("coal_t") * F.col("calorific"), F.col("energy_mwh")).alias("heat_rate"),
    )
