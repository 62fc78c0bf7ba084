"""Plant reports over a table folder, each a function of (spark, folder).

Those on the unit's behaviour read the continuous readings, whose dense history lets them run at
the native 20 s step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantgrid.operators import catalog as catalog_ops
from plantgrid.operators import quality
from plantgrid.operators.coal import daily_coal
from plantgrid.operators.derive import FEEDS, LOAD
from plantgrid.operators.drift import backtest_feed_line, delivery_drift
from plantgrid.operators.fuse import fuse_features
from plantgrid.operators.output import LOAD_GATE
from plantgrid.operators.resample import DEFAULT_STEP, apply_range_rules, resample_points
from plantgrid.sources import lab, tables


def members_of(catalog: DataFrame, features: list[str]) -> list[str]:
    """The distinct member points of some features (metadata)."""
    members = catalog_ops.sensor_members(catalog).where(F.col("feature").isin(features))
    return [r.point for r in members.select("point").distinct().collect()]


def chosen_series(spark: SparkSession, folder: str, readings: str, points: list[str], step: int) -> DataFrame:
    """Resampled, rule-filtered series of some points; the scan reads only theirs."""
    rows = tables.read_table(spark, folder, readings).where(F.col("point").isin(points))
    return apply_range_rules(resample_points(rows, tables.bounds(spark, folder), step), tables.range_rules(spark, folder))


def load_and_feeds(spark: SparkSession, folder: str, step: int) -> DataFrame:
    """The fused series of unit load and the coal feeders."""
    used = [LOAD, *FEEDS]
    cat = tables.catalog(spark, folder)
    series = chosen_series(spark, folder, tables.CONTINUOUS, members_of(cat, used), step)
    return fuse_features(series, cat.where(F.col("chn").isin(used)), step)


def daily_coal_report(spark: SparkSession, folder: str, step: int = DEFAULT_STEP) -> DataFrame:
    """Per day: energy generated, coal burnt, and the heat used per kilowatt-hour."""
    cat = tables.catalog(spark, folder)
    fused = load_and_feeds(spark, folder, step)
    samples = lab.lab_feature_series(tables.lab_results(spark, folder), cat).where("feature = 'net_calorific'")
    return daily_coal(fused, samples.select("date", "value"), step)


def unit_down_periods(spark: SparkSession, folder: str, gate: float = LOAD_GATE) -> DataFrame:
    """Periods in which the unit stood still or ran below its load gate."""
    points = members_of(tables.catalog(spark, folder), [LOAD])
    rows = tables.read_table(spark, folder, tables.CONTINUOUS).where(F.col("point").isin(points))
    return quality.down_periods(rows, gate)


def redundant_sensor_drift(spark: SparkSession, folder: str, step: int = DEFAULT_STEP) -> DataFrame:
    """Per day, how far each redundant sensor strays from the others of its feature."""
    rows = tables.read_table(spark, folder, tables.CONTINUOUS)
    return quality.sensor_drift(resample_points(rows, tables.bounds(spark, folder), step), tables.catalog(spark, folder))


def filled_gap_report(spark: SparkSession, folder: str, longest: int = quality.HOUR, step: int = DEFAULT_STEP) -> DataFrame:
    """Gaps of more than ``longest`` seconds that filling bridges with a stale value."""
    rows = tables.read_table(spark, folder, tables.CONTINUOUS)
    return quality.filled_gaps(resample_points(rows, tables.bounds(spark, folder), step), step, longest)


def lab_alignment_report(spark: SparkSession, folder: str, step: int = DEFAULT_STEP) -> DataFrame:
    """Per lab feature, how many samples fall exactly on an anchor time, and so reach the wide table."""
    cat = tables.catalog(spark, folder)
    anchor = members_of(cat, [catalog_ops.anchor_name(cat)])
    samples = lab.lab_feature_series(tables.lab_results(spark, folder), cat)
    names = lab.lab_catalog(cat).select(F.col("measure").alias("feature")).distinct()
    return quality.samples_on_anchor(samples, names, chosen_series(spark, folder, tables.READINGS, anchor, step), step)


def backtest_extra_coal_model(spark: SparkSession, folder: str, days: int = 7, step: int = DEFAULT_STEP) -> DataFrame:
    """Per day, how well the line behind extra_coal holds when it is fitted to the days before."""
    return backtest_feed_line(load_and_feeds(spark, folder, step), days)


def delivery_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Points whose values shifted from one month's delivery to the next."""
    return delivery_drift(tables.readings(spark, folder))
