"""Per-point bounds: lookup, the three bounding modes, and out-of-bounds counts.

A point's bounds are the sensor_bounds rows whose name equals the tag exactly; when rows
differ the widest range wins (lowest min, highest max), so a repeated row never doubles
readings. A NULL min or max is an open side; a point without a row is unbounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantgrid.functions import nan_to_null

CLIP, NULL_OUT, DROP = "clip", "null", "drop"


def point_bounds(bounds: DataFrame) -> DataFrame:
    """One row per bounded point: (point, lo, hi, bounded=true)."""
    return bounds.groupBy(F.col("name").alias("point")).agg(
        F.min("min").alias("lo"), F.max("max").alias("hi"), F.lit(True).alias("bounded")
    )


def attach_bounds(df: DataFrame, bounds: DataFrame) -> DataFrame:
    """Add lo, hi and bounded to rows keyed by point (a lookup)."""
    return df.join(point_bounds(bounds), "point", "left").withColumn(
        "bounded", F.coalesce(F.col("bounded"), F.lit(False))
    )


def clip(v, lo, hi):
    """hi above the range, lo below it, NULL stays NULL (no greatest/least: they skip NULLs)."""
    return F.when(v > hi, hi).when(v < lo, lo).otherwise(v)


def outside(v, lo, hi):
    return F.coalesce(v < lo, F.lit(False)) | F.coalesce(v > hi, F.lit(False))


def bound_values(readings: DataFrame, bounds: DataFrame) -> DataFrame:
    """Each reading with its bounds and the clip, null-out and keep/drop results."""
    v, lo, hi = F.col("value"), F.col("lo"), F.col("hi")
    return (
        attach_bounds(readings.withColumn("value", nan_to_null("value")), bounds)
        .select(
            "point",
            "date",
            "value",
            "lo",
            "hi",
            clip(v, lo, hi).alias("clipped"),
            F.when(~outside(v, lo, hi), v).alias("nulled"),
            F.when(v.isNotNull(), ~outside(v, lo, hi)).alias("in_bounds"),
        )
    )


def apply_bounds(readings: DataFrame, bounds: DataFrame, mode: str = CLIP) -> DataFrame:
    """Readings with value bounded in one mode: clip to the range, null it out, or drop the row."""
    v, lo, hi = F.col("value"), F.col("lo"), F.col("hi")
    df = attach_bounds(readings.withColumn("value", nan_to_null("value")), bounds)
    if mode == CLIP:
        df = df.withColumn("value", clip(v, lo, hi))
    elif mode == NULL_OUT:
        df = df.withColumn("value", F.when(~outside(v, lo, hi), v))
    elif mode == DROP:
        df = df.where(v.isNotNull() & ~outside(v, lo, hi))
    else:
        raise ValueError(f"unknown bounding mode {mode!r}")
    return df.drop("lo", "hi", "bounded")


def out_of_bounds_counts(readings: DataFrame, bounds: DataFrame) -> DataFrame:
    """Per point: rows, missing values, values below min and above max, and whether bounded."""
    v = F.col("value")
    return (
        attach_bounds(readings.select("point", nan_to_null("value").alias("value")), bounds)
        .groupBy("point")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(v.isNull()).alias("missing"),
            F.count_if(v < F.col("lo")).alias("below"),
            F.count_if(v > F.col("hi")).alias("above"),
            F.bool_or("bounded").alias("bounded"),
        )
    )
