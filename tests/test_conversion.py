"""Resumable conversion, merges into the readings table and incremental refresh."""

from __future__ import annotations

import datetime as dt
import pathlib

import pytest
from pyspark.sql import functions as F

from plantgrid.operators import resample as resample_ops
from plantgrid.plans import conversion
from plantgrid.sources import exports, sinks, tables
from tests.compare import assert_same_rows

T = dt.datetime(2020, 2, 1)


def test_conversion_resumes_without_loss_or_repeats(spark, sf001, scratch):
    lines = tables.export_lines(spark, sf001)
    target = f"{scratch}/converted"
    conversion.convert_resumable(lines, target, portions=3, at_most=1)
    first = {r.file_name for r in conversion.converted_readings(spark, target).select("file_name").distinct().collect()}
    everything = exports.convert_lines(lines)
    assert 0 < len(first) < everything.select("file_name").distinct().count()
    # a write that stopped before its end: rows without Spark's _SUCCESS
    unfinished = everything.limit(50).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    unfinished.parquet(f"{target}/unfinished")
    for _ in range(2):
        conversion.convert_resumable(lines, target, portions=2)
    assert len(sinks.finished_writes(spark, target)) == 3
    assert_same_rows(conversion.converted_readings(spark, target), everything.toPandas(), ["file_name", "line_no"], 0)


def _files(store):
    return {p.parent.name: {q.name for q in p.parent.glob("*.parquet")} for p in pathlib.Path(store).glob("day=*/*.parquet")}


def test_merge_replaces_keys_and_leaves_other_days_alone(spark, sf001, scratch):
    readings, store = tables.readings(spark, sf001), f"{scratch}/readings"
    conversion.store_by_day(readings, store)
    before = _files(store)
    new = conversion.new_readings(tables.export_lines(spark, sf001), T)
    days = conversion.merge_readings(store, new, f"{scratch}/merge-1")
    kept = readings.join(new.select("point", "date"), ["point", "date"], "left_anti")
    expected = kept.select(*new.columns).unionByName(new).toPandas()
    assert_same_rows(conversion.stored_readings(spark, store), expected, None, 0)
    after = _files(store)
    same = [day for day in before if before[day] == after[day]]
    assert same and set(before) - set(same) <= {f"day={day}" for day in days}
    conversion.merge_readings(store, new, f"{scratch}/merge-2")
    assert_same_rows(conversion.stored_readings(spark, store), expected, None, 0)
    assert new.groupBy("point", "date").count().where(F.col("count") > 1).count() == 0


def test_merge_that_lost_a_day_is_finished_by_repeating_it(spark, scratch):
    # readings made up for the test: two copies of one reading, a neighbour, and another day
    at = dt.datetime(2019, 5, 1, 10)
    rows = [("p", 1, at, 1.0, "0", T), ("p", 2, at, 2.0, "0", T), ("q", 3, at, 3.0, None, T), ("p", 4, at + dt.timedelta(1), 4.0, "0", T)]
    stored = spark.createDataFrame([*rows, (None, None, None, 5.0, None, T)], conversion.READINGS_SCHEMA)
    new = spark.createDataFrame([("p", 9, at, 9.0, "0", T)], conversion.READINGS_SCHEMA)
    store = f"{scratch}/readings"
    conversion.store_by_day(stored, store)
    assert conversion.merge_readings(store, new, f"{scratch}/merge") == [at.date()]
    # the same store as if the merge had stopped after taking the old day away
    cut = f"{scratch}/cut"
    conversion.store_by_day(stored.where(F.col("date").isNull() | (F.to_date("date") != at.date())), cut)
    conversion.merge_readings(cut, new, f"{scratch}/merge")
    for table in (store, cut):
        assert sorted(r.value for r in conversion.stored_readings(spark, table).collect()) == [3.0, 4.0, 5.0, 9.0]


def test_merged_days_are_stored_compactly(spark, scratch):
    at = dt.datetime(2019, 5, 1, 10)
    stored = spark.createDataFrame([("p", 1, at, 1.0, "0", T), ("q", 2, at, 2.0, "0", T)], conversion.READINGS_SCHEMA)
    conversion.store_by_day(stored, f"{scratch}/readings")
    new = spark.createDataFrame([("p", 9, at, 9.0, "0", T)], conversion.READINGS_SCHEMA)
    conversion.merge_readings(f"{scratch}/readings", new, f"{scratch}/merge")
    files = list(pathlib.Path(scratch).rglob("*.parquet"))
    assert files and all(file.name.endswith(".zstd.parquet") for file in files)
    assert sorted(r.value for r in conversion.stored_readings(spark, f"{scratch}/readings").collect()) == [2.0, 9.0]


def test_incremental_refresh_equals_recompute(spark, sf001, scratch):
    bounds = tables.bounds(spark, sf001)
    readings, series = f"{scratch}/readings", f"{scratch}/series"
    conversion.store_by_day(tables.readings(spark, sf001), readings)
    conversion.store_by_day(resample_ops.resample_points(tables.readings(spark, sf001), bounds), series)
    new = conversion.new_readings(tables.export_lines(spark, sf001), T)
    for i in range(2):
        days = conversion.merge_readings(readings, new, f"{scratch}/merge-{i}")
        merged = conversion.stored_readings(spark, readings)
        conversion.refresh_resampled(series, merged, days, bounds)
        expected = resample_ops.resample_points(merged, bounds).toPandas()
        assert_same_rows(conversion.stored_series(spark, series), expected, ["point", "date"], 1e-12)


def test_daily_means_are_shuffled_once(spark, sf001, scratch):
    readings, bounds = tables.readings(spark, sf001), tables.bounds(spark, sf001)
    days = [dt.date(2019, 5, 1), dt.date(1999, 1, 1)]
    means = resample_ops.resample_days(readings, bounds.where("false"), days)
    found = means.where("date IS NOT NULL")
    assert_same_rows(found.drop("day").select("point", "date", "value"), resample_ops.resample_points(readings, bounds.where("false")).toPandas(), ["point", "date"], 1e-12)
    assert found.where("day != to_date(date)").isEmpty()
    assert sorted(r.day for r in means.where("date IS NULL").collect()) == sorted(days)
    shuffles = [line for line in means._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange hashpartitioning(" in line]
    assert len(shuffles) == 1
    conversion.store_by_day(readings, f"{scratch}/readings")
    sinks.replace_partitions(means, f"{scratch}/series", "day", gathered=True)
    files = [file.parent.name for file in pathlib.Path(f"{scratch}/series").rglob("*.parquet")]
    assert all(files.count(day) <= resample_ops.DAY_PARTS for day in files)


def test_refresh_clears_a_day_left_without_readings(spark, scratch):
    at = dt.datetime(2019, 5, 1, 10)
    series = f"{scratch}/series"
    bounds = spark.createDataFrame([], "name string, min double, max double")
    conversion.store_by_day(spark.createDataFrame([("p", at, 1.0), ("p", at + dt.timedelta(1), 2.0)], conversion.SERIES_SCHEMA), series)
    conversion.refresh_resampled(series, spark.createDataFrame([], conversion.READINGS_SCHEMA), [at.date()], bounds)
    assert [r.value for r in conversion.stored_series(spark, series).collect()] == [2.0]
    with pytest.raises(ValueError):
        conversion.refresh_resampled(series, spark.createDataFrame([], conversion.READINGS_SCHEMA), [at.date()], bounds, step=7)
