"""Hand-computed cases of the plant reports."""

from __future__ import annotations

import datetime as dt

import pytest

from plantgrid.operators import quality, resample, stats
from plantgrid.operators.coal import daily_coal
from plantgrid.operators.ordered import latest_before

T0 = dt.datetime(2018, 1, 1)
SERIES = "feature string, date timestamp_ntz, value double"
POINTS = "point string, date timestamp_ntz, value double"
CATALOG = "id int, chn string, min double, max double, kks string"


def at(hours=0, seconds=0):
    return T0 + dt.timedelta(hours=hours, seconds=seconds)


def test_latest_event_before_each_row(spark):
    rows = spark.createDataFrame([(at(h), h) for h in (0, 5, 24, 30, 100)], "date timestamp_ntz, h int")
    events = spark.createDataFrame([(at(5), 1.0), (at(24), 2.0), (at(29), 3.0)], "date timestamp_ntz, value double")
    got = {r.h: r.value for r in latest_before(rows, events).collect()}
    # an event at a row's own time doesn't lie before it; the first rows take the earliest later one
    assert got == {0: 1.0, 5: 1.0, 24: 1.0, 30: 3.0, 100: 3.0}
    assert {r.value for r in latest_before(rows, events.limit(0)).collect()} == {None}


def test_daily_coal(spark):
    rows = [("unit_load", at(h), v) for h, v in ((1, 100.0), (2, 300.0), (3, None), (25, 0.0), (49, 50.0))]
    rows += [("feeder_a_rate", at(1), 40.0), ("feeder_b_rate", at(1), -1.0), ("feeder_a_rate", at(3), 99.0), ("feeder_f_rate", at(25), 6.0)]
    series = spark.createDataFrame(rows, SERIES)
    samples = spark.createDataFrame([(at(24), 20.0), (at(47), 22.0)], "date timestamp_ntz, value double")
    got = {r.day.day: tuple(r)[1:] for r in daily_coal(series, samples, 3600).collect()}
    assert got[1] == (400.0, 39.0, 39 / 400, 20.0, pytest.approx(39 * 20 / 400))  # a sample at midnight is the next day's
    assert got[2] == (0.0, 6.0, None, 22.0, None)
    assert got[3] == (50.0, 0.0, 0.0, 22.0, 0.0)
    assert {r.calorific for r in daily_coal(series, samples.limit(0), 3600).collect()} == {None}


def test_down_periods(spark):
    medians = {0: 199.0, 1: 0.0, 2: 200.0, 3: 150.0, 5: 150.0, 23: 10.0, 24: 20.0}
    rows = [("p", at(h, s), v) for h, v in medians.items() for s in (0, 60, 3599)]
    rows += [("p", at(1, 5), 9e9), ("p", at(4), None), ("p", at(4), float("nan"))]  # a spike, and an hour without values
    got = quality.down_periods(spark.createDataFrame(rows, POINTS), 200.0).orderBy("start_at").collect()
    assert [tuple(r) for r in got] == [
        (at(0), at(2), 2, 199.0), (at(3), at(4), 1, 150.0), (at(5), at(6), 1, 150.0), (at(23), at(25), 2, 20.0)
    ]


def test_sensor_drift(spark):
    catalog = spark.createDataFrame([(1, "pair", 0.0, 10.0, "a b"), (2, "four", 5.0, 5.0, "c d e f"), (3, "one", 0.0, 1.0, "g g")], CATALOG)
    rows = [("a", at(0), 1.0), ("b", at(0), 3.0), ("a", at(1), 2.0), ("b", at(2), None), ("a", at(2), 7.0), ("g", at(0), 1.0)]
    rows += [(p, at(0), v) for p, v in zip("cdef", (1.0, 2.0, 4.0, 100.0))] + [("c", at(24), 0.0), ("f", at(24), 1.0)]
    got = {(r.point, r.day.day): tuple(r)[4:] for r in quality.sensor_drift(spark.createDataFrame(rows, POINTS), catalog).collect()}
    assert got == {
        ("a", 1): (1, -1.0, 1.0, 0.1), ("b", 1): (1, 1.0, 1.0, 0.1),
        ("c", 1): (1, -2.0, 2.0, None), ("d", 1): (1, -1.0, 1.0, None), ("e", 1): (1, 1.0, 1.0, None), ("f", 1): (1, 97.0, 97.0, None),
        ("c", 2): (1, -0.5, 0.5, None), ("f", 2): (1, 0.5, 0.5, None),
    }


def test_filled_gaps(spark):
    rows = [("p", at(0), 1.0), ("p", at(0, 3600), 2.0), ("p", at(0, 5000), None), ("p", at(0, 7220), 3.0), ("p", at(50), 4.0), ("q", at(9), 1.0)]
    got = quality.filled_gaps(spark.createDataFrame(rows, POINTS), 20).orderBy("gap_start").collect()
    assert [tuple(r) for r in got] == [("p", at(1), at(0, 7220), 180, 2.0, 3.0), ("p", at(0, 7220), at(50), 8638, 3.0, 4.0)]


def test_listed_periods_are_left_out(spark):
    rows = spark.createDataFrame([("p", at(h), float(h)) for h in range(0, 200, 5)], POINTS)
    periods = [(at(10), at(20)), (at(15), at(15)), (at(20), at(72)), (at(90), None), (at(120), at(100)), (at(100), at(101)), (at(100), at(105))]
    table = spark.createDataFrame(periods, "start_at timestamp_ntz, end_at timestamp_ntz")
    got = sorted(r.value for r in resample.exclude_listed_periods(rows, table).collect())
    assert got == [h for h in range(0, 200, 5) if not (10 <= h < 72 or 100 <= h < 105)]
    plan = resample.exclude_listed_periods(rows, table)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_runs_are_joined_from_few_rows_a_day(spark):
    # values made up for the test: one run over midnight, another cut by short runs inside a day
    start = dt.datetime(2018, 1, 1, 12)
    values = [5.0] * 20 + [1.0, 2.0, 3.0] * 2 + [5.0] * 12
    rows = [("p", start + dt.timedelta(hours=i), v) for i, v in enumerate(values)]
    reduced = spark.createDataFrame(rows, "point string, date timestamp_ntz, value double")
    daily = stats.daily_runs(reduced, 10)
    assert sorted(r.length for r in daily.collect()) == [2, 8, 10, 12]
    got = sorted((r.run_start, r.length) for r in stats.joined_runs(daily, 10).collect())
    assert got == [(start, 20), (start + dt.timedelta(hours=26), 12)]


def test_stuck_runs_take_more_tasks_for_more_readings(spark, monkeypatch):
    readings = spark.range(400).selectExpr("'P' AS point", "timestamp_ntz'2018-01-01' + make_dt_interval(0, id) AS date", "double(id div 100) AS value")
    monkeypatch.setattr(stats, "TASK_ROWS", 30)
    runs = stats.stuck_runs(readings)
    assert " 14), REPARTITION_BY_NUM" in runs._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.length, r.value) for r in runs.collect()) == [(100, 0.0), (100, 1.0), (100, 2.0), (100, 3.0)]
