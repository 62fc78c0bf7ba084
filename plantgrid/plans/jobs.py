"""One job per report or stage, each a function of (spark, folder).

``folder`` holds the plant's tables (see plantgrid.sources.tables). Jobs that leave a
table behind write it under a fresh run folder of the shared folder named by
``spark.checkpoint.dir`` and return the written table, read back.

Step. The plant samples every few seconds, so the native grid step is 20 s. Jobs whose
output is a dense grid (every grid time of every series) take ``step`` and default to
an hourly grid, ``GRID_STEP``: on sparse histories a 20 s grid is mostly filled gaps
and grows with the time span rather than with the data. Bucket means without a dense
grid default to the native 20 s. Pass ``step=20`` to run any job at the native step;
the smoothing window is always seven days of rows at the chosen step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantgrid.operators import bounds as bounds_ops
from plantgrid.operators import catalog as catalog_ops
from plantgrid.operators import resample as resample_ops
from plantgrid.operators import stats as stats_ops
from plantgrid.operators.align import align, replace_series, unpivot_wide
from plantgrid.operators.derive import (
    derive_features as derive_table,
    fill_table,
    fit_extra_coal_model as fit_model,
    mill_ratio_means as ratio_means,
    window_rows,
)
from plantgrid.operators.fuse import fuse_features as fuse
from plantgrid.operators.output import (
    final_output as final_table,
    gate_counts as count_gates,
    normalized_stats as scaled_stats,
)
from plantgrid.operators.smooth import centered_moving_average as cma
from plantgrid.plans.points import write_points
from plantgrid.session import run_folder
from plantgrid.sources import exports, lab, sinks, tables

NATIVE_STEP = resample_ops.DEFAULT_STEP
GRID_STEP = 3600


# ---------------------------------------------------------------- raw exports


def point_from_filename(spark: SparkSession, folder: str) -> DataFrame:
    """Point tag of every export file name."""
    return exports.file_points(tables.export_lines(spark, folder))


def convert_exports_to_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Typed readings from the raw export lines, written as Parquet partitioned by point."""
    rows = exports.convert_lines(tables.export_lines(spark, folder))
    out = sinks.write_parquet(rows, f"{run_folder(spark, 'readings')}/readings", ["point"])
    return sinks.read_parquet(spark, out, rows.schema).select(*exports.READINGS_COLUMNS)


def import_export_folder(spark: SparkSession, exports_folder: str) -> DataFrame:
    """Typed readings from a folder of raw export files, the files of each point merged.

    Written as Parquet partitioned by point; ``file_name`` tells where a reading came from.
    """
    rows = exports.convert_lines(exports.read_export_folder(spark, exports_folder))
    out = sinks.write_parquet(rows, f"{run_folder(spark, 'readings')}/readings", ["point"])
    return sinks.read_parquet(spark, out, rows.schema)


def quarantine_bad_export_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that fail a parse check, with the first failing check, written to a quarantine table.

    The good lines go on to conversion: their readings are written beside it.
    """
    lines = tables.export_lines(spark, folder)
    run = run_folder(spark, "quarantine")
    quarantined = exports.quarantined_lines(lines)
    bad = sinks.write_parquet(quarantined, f"{run}/quarantine")
    sinks.write_parquet(exports.convert_lines(exports.good_lines(lines)), f"{run}/readings", ["point"])
    return sinks.read_parquet(spark, bad, quarantined.schema)


# ---------------------------------------------------------------- lab results


def ingest_lab_results(spark: SparkSession, folder: str, readings_table: str | None = None) -> DataFrame:
    """Lab measures as readings of their catalog lab points, appended to a readings table.

    ``readings_table`` is the Parquet table to append to; without it, a new table starts with the
    folder's readings. Returns the appended rows.
    """
    rows = lab.lab_readings(tables.lab_results(spark, folder), tables.catalog(spark, folder))
    rows = rows.select("point", "row_number", "date", "value", "status")
    if readings_table is None:
        readings_table = f"{run_folder(spark, 'lab-readings')}/readings"
        sinks.write_parquet(tables.readings(spark, folder).select(*rows.columns), readings_table)
    rows.write.mode("append").parquet(readings_table)
    return rows


def lab_features(spark: SparkSession, folder: str) -> DataFrame:
    """Sparse series of each catalog lab feature."""
    return lab.lab_feature_series(tables.lab_results(spark, folder), tables.catalog(spark, folder))


def conflicting_lab_samples(spark: SparkSession, folder: str) -> DataFrame:
    return stats_ops.conflicting_lab_samples(tables.lab_results(spark, folder), tables.LAB_MEASURES)


# ---------------------------------------------------------------- reading reports


def describe_points(spark: SparkSession, folder: str) -> DataFrame:
    """Per-point max, min and mean of raw values, rounded, written as one CSV."""
    stats = stats_ops.describe_points(tables.readings(spark, folder))
    out = sinks.write_single_csv(stats, f"{run_folder(spark, 'describe')}/describe.csv")
    return sinks.read_csv(spark, out, "point string, max_value double, min_value double, avg_value double")


def describe_extended(spark: SparkSession, folder: str) -> DataFrame:
    return stats_ops.describe_extended(tables.readings(spark, folder))


def approx_point_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return stats_ops.approx_point_quantiles(tables.readings(spark, folder))


def approx_distinct_values(spark: SparkSession, folder: str) -> DataFrame:
    return stats_ops.approx_distinct_values(tables.readings(spark, folder))


def conflicting_readings(spark: SparkSession, folder: str) -> DataFrame:
    return stats_ops.conflicting_readings(tables.readings(spark, folder))


def dedupe_readings(spark: SparkSession, folder: str) -> DataFrame:
    return stats_ops.dedupe_readings(tables.readings(spark, folder))


def point_coverage_daily(spark: SparkSession, folder: str) -> DataFrame:
    return stats_ops.point_coverage_daily(tables.readings(spark, folder), NATIVE_STEP)


def stuck_sensor_report(spark: SparkSession, folder: str, min_length: int = 30) -> DataFrame:
    return stats_ops.stuck_runs(tables.readings(spark, folder), min_length)


def out_of_bounds_counts(spark: SparkSession, folder: str) -> DataFrame:
    return bounds_ops.out_of_bounds_counts(tables.readings(spark, folder), tables.bounds(spark, folder))


def bound_values(spark: SparkSession, folder: str) -> DataFrame:
    return bounds_ops.bound_values(tables.readings(spark, folder), tables.bounds(spark, folder))


# ---------------------------------------------------------------- catalog


def catalog_points(spark: SparkSession, folder: str) -> DataFrame:
    return catalog_ops.catalog_points(tables.catalog(spark, folder))


def apply_skip_list(spark: SparkSession, folder: str) -> DataFrame:
    return catalog_ops.apply_skip_list(tables.catalog(spark, folder), tables.skip_list(spark, folder))


def check_boundary(spark: SparkSession, folder: str) -> DataFrame:
    """Features whose redundant sensors disagree on bounds; one log message per disagreement."""
    problems = catalog_ops.check_boundary(tables.catalog(spark, folder), tables.bounds(spark, folder))
    catalog_ops.log_boundary_problems(problems)
    return problems


def validate_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return catalog_ops.validate_catalog(tables.catalog(spark, folder), tables.bounds(spark, folder))


def missing_points(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Members without readings; with ``strict`` the run stops when there are any."""
    missing = catalog_ops.missing_points(tables.catalog(spark, folder), tables.readings(spark, folder))
    if strict:
        catalog_ops.require_points(missing)
    return missing


# ---------------------------------------------------------------- resampling


def resampled(spark: SparkSession, folder: str, step: int = NATIVE_STEP) -> DataFrame:
    """Bucket means per point (not written)."""
    return resample_ops.resample_points(tables.readings(spark, folder), tables.bounds(spark, folder), step)


def resample_points(spark: SparkSession, folder: str, step: int = NATIVE_STEP) -> DataFrame:
    """Bounded bucket means per point, written as one series per point."""
    series = resampled(spark, folder, step)
    out = sinks.write_parquet(series, f"{run_folder(spark, 'resample')}/series", ["point"])
    return sinks.read_parquet(spark, out, series.schema).select("point", "date", "value")


def apply_range_rules(spark: SparkSession, folder: str, step: int = NATIVE_STEP) -> DataFrame:
    """Resampled series with rule-listed points filtered to their ranges; listed points written."""
    rules = tables.range_rules(spark, folder)
    filtered = resample_ops.apply_range_rules(resampled(spark, folder, step), rules)
    listed = resample_ops.explode_rules(rules).select("point")
    sinks.write_parquet(
        filtered.join(listed, "point", "left_semi"),
        f"{run_folder(spark, 'range-rules')}/series",
        ["point"],
    )
    return filtered


def exclude_periods(spark: SparkSession, folder: str, step: int = NATIVE_STEP) -> DataFrame:
    return resample_ops.exclude_periods(resampled(spark, folder, step))


def regular_grid(spark: SparkSession, folder: str, step: int = GRID_STEP) -> DataFrame:
    """Dense, filled grid of every point's resampled series."""
    return resample_ops.regular_grid(resampled(spark, folder, step), step).select(
        "point", "date", "value", "filled"
    )


def centered_moving_average(spark: SparkSession, folder: str, step: int = GRID_STEP) -> DataFrame:
    """Each point's filled grid smoothed over seven days of rows, zero-padded at the ends."""
    grid = regular_grid(spark, folder, step).select("point", "date", "filled")
    return cma(grid, ["point"], "date", ["filled"], window_rows(step), suffix="_sm").select(
        "point", "date", "filled", F.col("filled_sm").alias("smoothed")
    )


def lab_points_resampled(spark: SparkSession, folder: str, step: int = GRID_STEP) -> DataFrame:
    """Lab results taken through the sensor route: readings, buckets, dense grid, fill."""
    readings = lab.lab_readings(tables.lab_results(spark, folder), tables.catalog(spark, folder))
    series = resample_ops.resample_points(readings, tables.bounds(spark, folder), step)
    return resample_ops.regular_grid(series, step).select("point", "date", "value", "filled")


def export_points(
    spark: SparkSession, folder: str, step: int = NATIVE_STEP, features: int = 13, points: list[str] | None = None
) -> DataFrame:
    """Wide table of ``points`` in their order, on the first one's times.

    Without ``points``, the members of the first ``features`` catalog features are taken.
    Written as Parquet (points in list order, then date) and as CSV with a header;
    returned unpivoted.
    """
    cat = tables.catalog(spark, folder)
    pts = points or [
        r["point"]
        for r in catalog_ops.catalog_points(cat)
        .where((F.col("feature_id") < features) & (F.col("point") != ""))
        .orderBy("feature_id", "position")
        .select("point")
        .collect()
    ]
    return unpivot_wide(write_points(resampled(spark, folder, step), pts, run_folder(spark, "export-points")), name="point")


# ---------------------------------------------------------------- features


def filtered_series(spark: SparkSession, folder: str, step: int) -> DataFrame:
    return resample_ops.apply_range_rules(resampled(spark, folder, step), tables.range_rules(spark, folder))


def fuse_features(spark: SparkSession, folder: str, step: int = GRID_STEP) -> DataFrame:
    """Regular series of every sensor feature, written one series per feature."""
    fused = fuse(filtered_series(spark, folder, step), tables.catalog(spark, folder), step)
    out = sinks.write_parquet(fused, f"{run_folder(spark, 'features')}/series", ["feature"])
    return sinks.read_parquet(spark, out, fused.schema).select("feature", "date", "value")


def feature_series(spark: SparkSession, folder: str, step: int) -> DataFrame:
    """Fused sensor features with the sparse lab features replacing any series of theirs."""
    cat = tables.catalog(spark, folder)
    fused = fuse(filtered_series(spark, folder, step), cat, step)
    labs = lab.lab_feature_series(tables.lab_results(spark, folder), cat)
    return replace_series(fused, labs)


def wide_table(spark: SparkSession, folder: str, step: int) -> DataFrame:
    cat = tables.catalog(spark, folder)
    names = catalog_ops.feature_names(cat)
    return align(feature_series(spark, folder, step), names, catalog_ops.anchor_name(cat))


def align_features(spark: SparkSession, folder: str, step: int = GRID_STEP) -> DataFrame:
    """The wide table on the anchor's timestamps, written, and returned unpivoted."""
    wide = wide_table(spark, folder, step)
    out = sinks.write_parquet(wide, f"{run_folder(spark, 'wide')}/wide")
    return unpivot_wide(sinks.read_parquet(spark, out, wide.schema))


def describe_features(spark: SparkSession, folder: str, step: int = GRID_STEP) -> DataFrame:
    """Per-feature max, min and mean of the fused series, rounded, written as one CSV."""
    stats = stats_ops.describe_series(feature_series(spark, folder, step))
    out = sinks.write_single_csv(stats, f"{run_folder(spark, 'describe-features')}/describe.csv")
    return spark.read.option("header", True).schema(
        "feature string, max_value double, min_value double, avg_value double"
    ).csv(out)


def feature_coverage(spark: SparkSession, folder: str, step: int = GRID_STEP) -> DataFrame:
    """Share of anchor timestamps at which each feature has a value before filling."""
    wide = wide_table(spark, folder, step)
    names = [c for c in wide.columns if c != "date"]
    one = wide.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(f"`{n}`")).alias(f"_p{i}") for i, n in enumerate(names)])
    long = one.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(n).alias("feature"), F.col("_rows").alias("anchor_rows"), F.col(f"_p{i}").alias("present"))
                    for i, n in enumerate(names)
                ]
            )
        ).alias("r")
    ).select("r.*")
    return long.withColumn(
        "share", F.when(F.col("anchor_rows") > 0, F.col("present") / F.col("anchor_rows"))
    )


def _persisted(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    out = sinks.write_parquet(df, f"{run_folder(spark, name)}/{name}")
    return sinks.read_parquet(spark, out, df.schema)


def filled_wide_table(spark: SparkSession, folder: str, step: int) -> DataFrame:
    return fill_table(_persisted(spark, wide_table(spark, folder, step), "wide"))


def derived_table(spark: SparkSession, folder: str, step: int) -> DataFrame:
    """Filled wide table with ratios and extra coal, persisted (the later stages re-read it)."""
    wide = _persisted(spark, wide_table(spark, folder, step), "wide")
    derived = derive_table(wide, step, persist=lambda df, name: _persisted(spark, df, name))
    return _persisted(spark, derived, "derived")


def derive_features(spark: SparkSession, folder: str, step: int = GRID_STEP) -> DataFrame:
    return unpivot_wide(derived_table(spark, folder, step))


def mill_ratio_means(spark: SparkSession, folder: str, step: int = GRID_STEP) -> DataFrame:
    return ratio_means(filled_wide_table(spark, folder, step))


def fit_extra_coal_model(spark: SparkSession, folder: str, step: int = GRID_STEP) -> DataFrame:
    return fit_model(filled_wide_table(spark, folder, step))


def gate_counts(spark: SparkSession, folder: str, step: int = GRID_STEP) -> DataFrame:
    return count_gates(derived_table(spark, folder, step))


def result_table(spark: SparkSession, folder: str, step: int) -> DataFrame:
    """The gated result, written as Parquet (catalog order) and as CSV sorted by date."""
    cat = tables.catalog(spark, folder)
    names = catalog_ops.feature_names(cat, sensor_only=False)
    result = final_table(derived_table(spark, folder, step), names, without_data=catalog_ops.features_without_data(cat))
    run = run_folder(spark, "result")
    sinks.write_parquet(result, f"{run}/result.parquet")
    stored = sinks.read_parquet(spark, f"{run}/result.parquet", result.schema)
    sinks.write_csv(stored, f"{run}/result.csv", sort_by=["date"])
    return stored


def final_output(spark: SparkSession, folder: str, step: int = GRID_STEP) -> DataFrame:
    return unpivot_wide(result_table(spark, folder, step))


def normalized_stats(spark: SparkSession, folder: str, step: int = GRID_STEP) -> DataFrame:
    return scaled_stats(result_table(spark, folder, step), tables.catalog(spark, folder))


def resample_bounding_modes(spark: SparkSession, folder: str, step: int = NATIVE_STEP) -> DataFrame:
    """Bucket means per point under each bounding mode, side by side.

    clipped_mean bounds values to the point's range, nulled_mean leaves out values
    outside it, and kept_rows counts the readings the drop mode keeps; buckets where the
    modes differ show how much the bounding choice moves a series.
    """
    kept = resample_ops.in_period(tables.readings(spark, folder).select("point", "date", "value"))
    bounded = bounds_ops.bound_values(kept, tables.bounds(spark, folder))
    from plantgrid.functions import bucket_start

    return bounded.groupBy("point", bucket_start("date", step).alias("date")).agg(
        F.avg("clipped").alias("clipped_mean"),
        F.avg("nulled").alias("nulled_mean"),
        F.count_if(F.col("in_bounds")).alias("kept_rows"),
        F.count(F.lit(1)).alias("rows"),
    )
