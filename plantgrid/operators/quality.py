"""Reports on the quality of series: standstills, drifting sensors, filled gaps, lab samples off the grid."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantgrid.functions import bucket_start, epoch_seconds, nan_to_null
from plantgrid.operators.catalog import sensor_members
from plantgrid.operators.ordered import running_sum, with_previous

HOUR = 3600


def down_periods(readings: DataFrame, gate: float) -> DataFrame:
    """Maximal runs of consecutive clock hours whose median of all values lies below ``gate``.

    end_at is exclusive, so the rows can be used as periods to leave out; max_load is the greatest of
    the run's medians. An hour without values ends a run, and a spike doesn't.
    """
    hours = readings.select(bucket_start("date", HOUR).alias("date"), nan_to_null("value").alias("value"))
    hours = hours.where("value IS NOT NULL").groupBy("date").agg(F.median("value").alias("median"))
    down = hours.where(F.col("median") < gate).withColumn("hour", epoch_seconds("date") / HOUR)
    starts = with_previous(down, [], "date", ["hour"]).withColumn(
        "start", F.when(F.col("prev_hour") == F.col("hour") - 1, 0).otherwise(1)
    )
    runs = running_sum(starts, [], "date", ["start"], suffix="_run")
    return runs.groupBy("start_run").agg(
        F.min("date").alias("start_at"),
        (F.max("date") + F.expr("INTERVAL 1 HOUR")).alias("end_at"),
        F.count("*").alias("hours"),
        F.max("median").alias("max_load"),
    ).drop("start_run")


def middle(values: str) -> str:
    """SQL for the median of an array: the mean of the middle two for an even count."""
    ordered = f"array_sort({values})"
    return f"({ordered}[int((size({values}) - 1) div 2)] + {ordered}[int(size({values}) div 2)]) / 2"


def sensor_drift(series: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per redundant sensor and day, how far it strays from the median of its feature's sensors.

    Only times at which two or more of them have a value count. The members of one time are kept
    together as an array, no longer than the feature's list of members, so each value meets its median
    without a join. ``relative`` is the mean absolute deviation over the feature's scaling range.
    """
    members = sensor_members(catalog).where("members > 1").select("feature_id", "feature", "point")
    together = series.where("value IS NOT NULL").join(members, "point").groupBy("feature_id", "feature", "date").agg(
        F.collect_list(F.struct("point", "value")).alias("found")
    )
    compared = together.where("size(found) > 1").withColumn("level", F.expr(middle("found.value")))
    each = compared.select("feature_id", "feature", F.to_date("date").alias("day"), "level", F.inline("found"))
    off = F.col("value") - F.col("level")
    days = each.groupBy("feature_id", "feature", "point", "day").agg(
        F.count("*").alias("compared"), F.avg(off).alias("mean_deviation"), F.avg(F.abs(off)).alias("mean_abs_deviation")
    )
    ranges = catalog.select(F.col("id").alias("feature_id"), F.when(F.col("max") > F.col("min"), F.col("max") - F.col("min")).alias("range"))
    return days.join(ranges, "feature_id").select(*days.columns, (F.col("mean_abs_deviation") / F.col("range")).alias("relative"))


def filled_gaps(series: DataFrame, step: int, longest: int = HOUR) -> DataFrame:
    """Neighbouring values of a point more than ``longest`` seconds apart, which filling bridges with a stale value."""
    values = series.where("value IS NOT NULL")
    pairs = with_previous(values, ["point"], "date", ["date", "value"])
    apart = epoch_seconds("date") - epoch_seconds("prev_date")
    return pairs.where(apart > longest).select(
        "point",
        F.col("prev_date").alias("gap_start"),
        F.col("date").alias("gap_end"),
        (F.ceil(apart / step) - 1).alias("missing"),
        F.col("prev_value").alias("carried"),
        F.col("value").alias("next_value"),
    )


def samples_on_anchor(samples: DataFrame, names: DataFrame, series: DataFrame, step: int) -> DataFrame:
    """Per lab feature, its samples and how many fall exactly on a grid time of the anchor.

    ``series`` holds the resampled series of the anchor's members. Their grids run from each one's first
    to its last bucket, so the spans decide and no grid is built; there is one per member.
    """
    inside = F.lit(False)
    for span in series.groupBy("point").agg(F.min("date").alias("first"), F.max("date").alias("last")).collect():
        inside = inside | F.col("date").between(span["first"], span["last"])
    on_grid = inside & (F.col("date") == bucket_start("date", step))
    counts = samples.groupBy("feature").agg(F.count("*").alias("samples"), F.count_if(on_grid).alias("on_anchor"))
    found = names.join(counts, "feature", "left").fillna(0, ["samples", "on_anchor"])
    return found.select("feature", "samples", "on_anchor", F.try_divide("on_anchor", "samples").alias("share"))
