"""Each job agrees with its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from plantgrid.plans import jobs, reports
from plantgrid.plans import reference_sql as ref
from tests.compare import assert_same_rows, duckdb_rows

# job, reference SQL, key columns, tolerance
CASES = [
    (jobs.point_from_filename, ref.FILE_POINTS_SQL, ["file_name"], 0),
    (jobs.convert_exports_to_readings, ref.CONVERTED_READINGS_SQL, ["file_name", "line_no"], 1e-12),
    (jobs.quarantine_bad_export_lines, ref.QUARANTINED_LINES_SQL, ["file_name", "line_no"], 0),
    (jobs.ingest_lab_results, ref.LAB_READINGS_SQL, ["point", "date", "value"], 1e-12),
    (jobs.lab_features, ref.LAB_FEATURE_SERIES_SQL, ["feature", "date"], 1e-9),
    (jobs.conflicting_lab_samples, ref.CONFLICTING_LAB_SAMPLES_SQL, ["sampled_at", "measure"], 1e-12),
    (jobs.describe_points, ref.POINT_STATISTICS_SQL, ["point"], 1.0001e-4),
    (jobs.describe_extended, ref.EXTENDED_POINT_STATISTICS_SQL, ["point"], 1e-9),
    (jobs.conflicting_readings, ref.CONFLICTING_READINGS_SQL, ["point", "date"], 1e-12),
    (jobs.dedupe_readings, ref.LATEST_READINGS_SQL, ["point", "date"], 0),
    (jobs.point_coverage_daily, ref.DAILY_POINT_COVERAGE_SQL, ["point", "day"], 0),
    (jobs.stuck_sensor_report, ref.STUCK_RUNS_SQL, ["point", "run_start"], 1e-12),
    (jobs.out_of_bounds_counts, ref.OUT_OF_BOUNDS_COUNTS_SQL, ["point"], 0),
    (jobs.bound_values, ref.BOUNDED_VALUES_SQL, None, 0),
    (jobs.catalog_points, ref.CATALOG_MEMBERS_SQL, ["feature_id", "position"], 0),
    (jobs.apply_skip_list, ref.UNSKIPPED_FEATURES_SQL, ["id"], 0),
    (jobs.check_boundary, ref.BOUNDARY_DISAGREEMENTS_SQL, ["feature"], 0),
    (jobs.validate_catalog, ref.CATALOG_PROBLEMS_SQL, ["check", "feature", "point"], 0),
    (jobs.missing_points, ref.MISSING_POINTS_SQL, ["feature", "point"], 0),
    (jobs.resample_points, ref.RESAMPLED_SERIES_SQL, ["point", "date"], 1e-9),
    (jobs.apply_range_rules, ref.RULE_FILTERED_SERIES_SQL, ["point", "date"], 1e-9),
    (jobs.exclude_periods, ref.OUTAGE_FILTERED_SERIES_SQL, ["point", "date"], 1e-9),
    (jobs.regular_grid, ref.DENSE_GRID_SQL, ["point", "date"], 1e-9),
    (jobs.centered_moving_average, ref.SMOOTHED_GRID_SQL, ["point", "date"], 1e-9),
    (jobs.lab_points_resampled, ref.LAB_POINT_GRID_SQL, ["point", "date"], 1e-9),
    (jobs.export_points, ref.EXPORTED_POINTS_SQL, ["point", "date"], 1.0001e-4),
    (jobs.fuse_features, ref.FUSED_FEATURES_SQL, ["feature", "date"], 1e-9),
    (jobs.align_features, ref.ALIGNED_FEATURES_SQL, ["feature", "date"], 1e-9),
    (jobs.describe_features, ref.FEATURE_STATISTICS_SQL, ["feature"], 1.0001e-4),
    (jobs.feature_coverage, ref.FEATURE_COVERAGE_SQL, ["feature"], 1e-12),
    (jobs.derive_features, ref.DERIVED_FEATURES_SQL, ["feature", "date"], 1e-7),
    (jobs.mill_ratio_means, ref.MILL_RATIO_MEANS_SQL, ["mill"], 1e-9),
    (jobs.fit_extra_coal_model, ref.EXTRA_COAL_FIT_SQL, None, 1e-7),
    (jobs.gate_counts, ref.GATE_COUNTS_SQL, ["stage"], 0),
    (jobs.final_output, ref.FINAL_RESULT_SQL, ["feature", "date"], 1.0001e-4),
    (jobs.normalized_stats, ref.NORMALIZED_STATISTICS_SQL, ["feature"], 1e-6),
    (jobs.resample_bounding_modes, ref.BOUNDING_MODE_MEANS_SQL, ["point", "date"], 1e-9),
    (reports.daily_coal_report, ref.DAILY_COAL_SQL, ["day"], 1e-9),
    (reports.unit_down_periods, ref.DOWN_PERIODS_SQL, ["start_at"], 1e-9),
    (reports.redundant_sensor_drift, ref.SENSOR_DRIFT_SQL, ["feature_id", "point", "day"], 1e-9),
    (reports.filled_gap_report, ref.FILLED_GAPS_SQL, ["point", "gap_start"], 1e-9),
    (reports.lab_alignment_report, ref.LAB_ALIGNMENT_SQL, ["feature"], 1e-9),
    (reports.backtest_extra_coal_model, ref.FEED_LINE_BACKTEST_SQL, ["day"], 1e-6),
    (reports.delivery_drift_report, ref.DELIVERY_DRIFT_SQL, ["point", "delivery"], 1e-9),
]


@pytest.mark.parametrize("job,sql,key,tol", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_job_matches_reference(spark, data_root, tables, job, sql, key, tol):
    folder = f"{data_root}/{tables}"
    assert_same_rows(job(spark, folder), duckdb_rows(folder, sql), key, tol)
