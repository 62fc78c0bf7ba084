"""Fusing redundant sensors into one regular series per feature.

Each member point is put on its own dense grid (first to last bucket, forward then
backward filled) and, per feature and grid time, the members present are combined by
the method the catalog's declared member count implies: one member passes through, two
are averaged, three give the median, four or more the mean without one lowest and one
highest value (plain mean when fewer than three are present).

The grid is built partitioned by (feature, day), and the combining aggregate groups by
(feature, day, date), so it runs on that partitioning without another shuffle; a
feature with many members spreads over its days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantgrid.operators.catalog import sensor_members
from plantgrid.operators.resample import DEFAULT_STEP, apply_range_rules, regular_grid


def combine(members_col, count, total, low, high, middle):
    """Fused value from the aggregates of the members present at one time."""
    mean = total / count
    return (
        F.when(count == 0, F.lit(None).cast("double"))
        .when(members_col <= 2, mean)
        .when(members_col == 3, middle)
        .when(count >= 3, (total - low - high) / (count - F.lit(2)))
        .otherwise(mean)
    )


def fuse_grid(grid: DataFrame) -> DataFrame:
    """Combine gridded members (feature, members, _day, date, filled) into (feature, _day, date, value)."""
    v = F.col("filled")
    fused = grid.groupBy("feature", "_day", "date").agg(
        F.first("members").alias("members"),
        F.count(v).alias("n"),
        F.sum(v).alias("s"),
        F.min(v).alias("lo"),
        F.max(v).alias("hi"),
        F.median(F.when(F.col("members") == 3, v)).alias("mid"),
    )
    return fused.select(
        "feature",
        "_day",
        "date",
        combine(F.col("members"), F.col("n"), F.col("s"), F.col("lo"), F.col("hi"), F.col("mid")).alias(
            "value"
        ),
    )


def fuse_features(series: DataFrame, catalog: DataFrame, step: int = DEFAULT_STEP) -> DataFrame:
    """Regular fused series (feature, date, value) of every sensor feature of the catalog."""
    members = sensor_members(catalog)
    tagged = series.join(members, "point").select("feature", "members", "point", "date", "value")
    grid = regular_grid(tagged, step, keys=["feature", "members", "point"], spread=["feature"])
    return fuse_grid(grid).drop("_day")


def latest_features(series: DataFrame, rules: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each sensor feature's newest value, fused from its members' latest ones, however old those are.

    newest_at and oldest_at say how old: the latest and the earliest of the members' buckets. scaled puts the
    value on the catalog's range, as model input; it isn't clipped, and is NULL without a proper range.
    """
    known = apply_range_rules(series.where("date IS NOT NULL AND value IS NOT NULL"), rules)
    last = known.groupBy("point").agg(F.max("date").alias("at"), F.max_by("value", "date").alias("v"))
    fused = last.join(sensor_members(catalog), "point").groupBy("feature_id", "feature", "members").agg(
        combine(F.col("members"), F.count("v"), F.sum("v"), F.min("v"), F.max("v"), F.median("v")).alias("value"),
        F.max("at").alias("newest_at"),
        F.min("at").alias("oldest_at"),
    )
    ranges = catalog.select(F.col("id").alias("feature_id"), F.col("chn").alias("feature"), "min", "max").distinct()
    scaled = F.when(F.col("max") > F.col("min"), (F.col("value") - F.col("min")) / (F.col("max") - F.col("min")))
    return fused.join(ranges, ["feature_id", "feature"]).select(
        "feature_id", "feature", "value", scaled.alias("scaled"), "newest_at", "oldest_at"
    )
