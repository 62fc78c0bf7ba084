"""Hand-computed cases for each stage, on small rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from plantgrid.functions import bucket_start, epoch_seconds, point_from_file_name, round_half_even
from plantgrid.operators import bounds as bounds_ops
from plantgrid.operators import catalog as catalog_ops
from plantgrid.operators import resample as resample_ops
from plantgrid.operators.fuse import fuse_features
from plantgrid.sources import exports

T0 = dt.datetime(2018, 1, 1)
BOUNDS = "name string, min double, max double"
CATALOG = "id int, tpp string, interface string, chn string, min double, max double, mean double, std double, kks string"
FEEDS = [f"feeder_{m}_rate" for m in "abcdef"]
CURRENTS = [f"mill_{m}_current" for m in "abcdef"]


def _at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def test_buckets_of_any_time(spark):
    times = ["2018-01-01 00:00:39.999999", "1969-12-31 23:59:59.5", "1970-01-01 00:00:00", "0001-01-01 00:00:21", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(times)], "i int, t string").withColumn("t", F.col("t").cast("timestamp_ntz"))
    rows = df.select("i", epoch_seconds("t").alias("s"), bucket_start("t", 20).cast("string").alias("b")).orderBy("i").collect()
    assert [r.s for r in rows] == [1514764839, -1, 0, -62135596779, None]
    assert [r.b for r in rows] == ["2018-01-01 00:00:20", "1969-12-31 23:59:40", "1970-01-01 00:00:00", "0001-01-01 00:00:20", None]


def test_excluding_periods_reads_a_bucket_once(spark):
    periods = [("2018-01-01 12:00:00", "2018-01-03"), ("2018-01-05 06:00:00", "2018-01-05 07:00:00")]
    hours = spark.range(24 * 6).select(F.lit("p").alias("point"), (F.lit(T0) + F.expr("make_dt_interval(0, int(id))")).cast("timestamp_ntz").alias("date"))
    kept = resample_ops.exclude_periods(hours, periods, ["2018-01-04"])
    assert kept.count() == 24 * 6 - 36 - 1 - 24
    series = resample_ops.resample_points(hours.withColumn("value", F.lit(1.0)), spark.createDataFrame([], BOUNDS))
    plan = resample_ops.exclude_periods(series)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("timestampadd") <= 2  # for the bucket and for the filter


def test_point_from_file_name(spark):
    df = spark.createDataFrame(
        [("A-B_C_20190101000000-20190102000000.csv", 1, "x"), ("notes.csv", 1, "y")],
        "file_name string, line_no bigint, line string",
    )
    rows = exports.file_points(df).collect()
    assert [(r.file_name, r.point) for r in rows] == [("A-B_C_20190101000000-20190102000000.csv", "A_B_C")]
    assert spark.range(1).select(point_from_file_name(F.lit("a/b-c.csv")).alias("p")).first().p == "a_b_c.csv"


def test_bound_modes(spark):
    values = [-5.0, 0.0, 50.0, 120.0, None, float("nan")]
    readings = spark.createDataFrame(
        [("p", _at(i), v) for i, v in enumerate(values)] + [("free", _at(0), 1e7)],
        "point string, date timestamp_ntz, value double",
    )
    bounds = spark.createDataFrame([("p", 0.0, 100.0), ("p", 0.0, 100.0)], BOUNDS)
    got = bounds_ops.bound_values(readings, bounds).orderBy("point", "date").collect()
    p = [r for r in got if r.point == "p"]
    assert [r.clipped for r in p] == [0.0, 0.0, 50.0, 100.0, None, None]
    assert [r.nulled for r in p] == [None, 0.0, 50.0, None, None, None]
    assert [r.in_bounds for r in p] == [False, True, True, False, None, None]
    free = [r for r in got if r.point == "free"][0]
    assert free.lo is None and free.clipped == 1e7 and free.in_bounds is True
    dropped = bounds_ops.apply_bounds(readings, bounds, bounds_ops.DROP).where(F.col("point") == "p")
    assert sorted(r.value for r in dropped.collect()) == [0.0, 50.0]


def test_operating_period_end_is_midnight(spark):
    end = dt.datetime(2019, 12, 20)
    df = spark.createDataFrame(
        [("p", end, 1.0), ("p", end + dt.timedelta(seconds=1), 2.0), ("p", dt.datetime(2017, 5, 1), 3.0)],
        "point string, date timestamp_ntz, value double",
    )
    kept = resample_ops.in_period(df).orderBy("date").collect()
    assert [r.value for r in kept] == [3.0, 1.0]


def test_bucket_means_and_grid(spark):
    readings = spark.createDataFrame(
        [("p", _at(0), 1.0), ("p", _at(19), 3.0), ("p", _at(20), 10.0), ("p", _at(65), 4.0)],
        "point string, date timestamp_ntz, value double",
    )
    no_bounds = spark.createDataFrame([], BOUNDS)
    series = resample_ops.resample_points(readings, no_bounds, 20, "2000-01-01 00:00:00", "2030-01-01 00:00:00")
    grid = resample_ops.regular_grid(series, 20).orderBy("date").collect()
    assert [r.date for r in grid] == [_at(0), _at(20), _at(40), _at(60)]
    assert [r.value for r in grid] == [2.0, 10.0, None, 4.0]
    assert [r.filled for r in grid] == [2.0, 10.0, 10.0, 4.0]


def test_range_rules_per_point(spark):
    series = spark.createDataFrame(
        [("p", _at(0), 9.0), ("p", _at(20), 10.0), ("p", _at(40), 900.0), ("p", _at(60), None),
         ("q", _at(0), 1.0), ("q", _at(20), 2.0), ("free", _at(0), None)],
        "point string, date timestamp_ntz, value double",
    )
    rules = spark.createDataFrame(
        [(" p,x", 10.0, None, "fill"), ("q", 5.0, None, "drop")], "name string, min double, max double, flag string"
    )
    got = resample_ops.apply_range_rules(series, rules).collect()
    assert sorted((r.point, r.value) for r in got if r.point == "p") == [("p", 10.0), ("p", 900.0)]
    assert not [r for r in got if r.point == "q"], "an emptied point gets no rows back"
    assert [r.value for r in got if r.point == "free"] == [None]


def _catalog(spark, rows):
    return spark.createDataFrame(
        [(i, "plant", chn, chn, 0.0, 100.0, None, None, kks) for i, (chn, kks) in enumerate(rows)], CATALOG
    )


@pytest.mark.parametrize(
    "values,expected",
    [([1.0, 3.0], 2.0), ([1.0, 2.0, 10.0], 2.0), ([1.0, 2.0, 4.0, 100.0], 3.0), ([5.0, 5.0, 5.0, 9.0], 5.0)],
)
def test_fusion_methods(spark, values, expected):
    members = [f"s{i}" for i in range(len(values))]
    cat = _catalog(spark, [("f", " ".join(members))])
    series = spark.createDataFrame(
        [(m, _at(0), v) for m, v in zip(members, values)], "point string, date timestamp_ntz, value double"
    )
    got = fuse_features(series, cat, 20).collect()
    assert [(r.feature, r.value) for r in got] == [("f", pytest.approx(expected))]


def test_fusion_with_fewer_members_present(spark):
    cat = _catalog(spark, [("med", "a b c"), ("trim", "d e f g")])
    series = spark.createDataFrame(
        [("a", _at(0), 1.0), ("b", _at(0), 4.0), ("d", _at(0), 1.0), ("e", _at(0), 5.0)],
        "point string, date timestamp_ntz, value double",
    )
    got = {r.feature: r.value for r in fuse_features(series, cat, 20).collect()}
    assert got == {"med": 2.5, "trim": 3.0}


def test_fused_value_lies_within_members(spark):
    cat = _catalog(spark, [("f", "a b c d e")])
    rows = [(p, _at(20 * i), float((i * 7 + k * 13) % 11)) for k, p in enumerate("abcde") for i in range(30) if (i + k) % 4]
    series = spark.createDataFrame(rows, "point string, date timestamp_ntz, value double")
    grids = resample_ops.regular_grid(series, 20).groupBy("date").agg(F.min("filled").alias("lo"), F.max("filled").alias("hi"))
    fused = fuse_features(series, cat, 20).join(grids, "date").collect()
    assert fused and all(r.lo - 1e-12 <= r.value <= r.hi + 1e-12 for r in fused)


def _wide(spark, rows):
    cols = ["date", "unit_load", *FEEDS, *CURRENTS]
    schema = ", ".join(["date timestamp_ntz"] + [f"{c} double" for c in cols[1:]])
    return spark.createDataFrame(rows, schema)


def test_rounding_half_even(spark):
    df = spark.createDataFrame([(0.00015,), (0.00025,), (1.00005,)], "v double")
    assert [r.r for r in df.select(round_half_even("v").alias("r")).collect()] == [0.0001, 0.0002, 1.0001]


def test_boundary_check(spark):
    cat = _catalog(spark, [("two", "a b"), ("same", "c d"), ("one", "e"), ("unbounded", "f g")])
    bounds = spark.createDataFrame(
        [("a", 0.0, 100.0), ("b", 0.0, 120.0), ("c", 0.0, 10.0), ("c", 0.0, 10.0), ("d", 0.0, 10.0), ("f", 0.0, 1.0)],
        BOUNDS,
    )
    got = {r.feature: (r.members, r.min_differs, r.max_differs) for r in catalog_ops.check_boundary(cat, bounds).collect()}
    assert got == {"two": (2, False, True), "unbounded": (2, True, True)}


def test_catalog_members_and_checks(spark):
    cat = _catalog(spark, [("f", "a  b"), ("g", "b"), ("lab", "LAB.x"), ("ratio_a", None), ("lost", None), ("f", "c")])
    pts = catalog_ops.catalog_points(cat).orderBy("feature_id", "position").collect()
    assert [(r.feature, r.position, r.point, r.members, r.method) for r in pts][:3] == [
        ("f", 0, "a", 3, "median"), ("f", 1, "", 3, "median"), ("f", 2, "b", 3, "median")
    ]
    bounds = spark.createDataFrame([("a", 0.0, 1.0), ("a", 0.0, 2.0), ("b", 0.0, 1.0)], BOUNDS)
    problems = {(r.check, r.feature, r.point) for r in catalog_ops.validate_catalog(cat, bounds).collect()}
    assert problems == {
        ("duplicate_chn", "f", None),
        ("shared_point", "f", "b"),
        ("shared_point", "g", "b"),
        ("no_bounds", "f", "c"),
        ("duplicate_bounds", "f", "a"),
        ("empty_member", "f", ""),
        ("no_members", "lost", None),
    }


def test_missing_points_and_strict_mode(spark):
    cat = _catalog(spark, [("f", "a b"), ("g", "c"), ("lab", "LAB.x")])
    readings = spark.createDataFrame([("a", _at(0), 1.0)], "point string, date timestamp_ntz, value double")
    got = {(r.feature, r.point, r.all_missing) for r in catalog_ops.missing_points(cat, readings).collect()}
    assert got == {("f", "b", False), ("g", "c", True)}
    with pytest.raises(catalog_ops.MissingPointsError):
        catalog_ops.require_points(catalog_ops.missing_points(cat, readings))


def test_export_line_parsing(spark):
    # Export lines made up for the test, with the kinds of damage exports carry.
    lines = [
        ("P.1_20190101000000-20190102000000.csv", 1, "\ufeffrow_number,date,value,status"),
        ("P.1_20190101000000-20190102000000.csv", 2, " 1 , 2019-01-01 00:00:01 , 3.5 , 0 \r"),
        ("P.1_20190101000000-20190102000000.csv", 3, ",2019-01-01 00:00:02,nan,BAD"),
        ("P.1_20190101000000-20190102000000.csv", 4, "3,2019/01/01 00:00:03,1e3,0"),
        ("P.1_20190101000000-20190102000000.csv", 5, "4,2019-02-30 00:00:00,1,0"),
        ("P.1_20190101000000-20190102000000.csv", 6, "5,2019-01-01 00:00:05,,0,extra"),
        ("P.1_20190101000000-20190102000000.csv", 7, ""),
        ("P.1_20190101000000-20190102000000.csv", 8, "x,2019-01-01 00:00:06,2"),
        ("notes01.csv", 1, "1,2019-01-01 00:00:01,3.5,0"),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    conv = {r.line_no: r for r in exports.convert_lines(df).collect()}
    assert sorted(conv) == [2, 3, 4, 5, 6, 8]
    assert (conv[2].point, conv[2].row_number, conv[2].date, conv[2].value, conv[2].status) == (
        "P.1", 1, dt.datetime(2019, 1, 1, 0, 0, 1), 3.5, "0"
    )
    assert conv[3].row_number is None and conv[3].value is None and conv[3].status == "BAD"
    assert conv[4].date is None and conv[4].value == 1000.0
    assert conv[5].date is None
    assert conv[6].value is None and conv[6].status == "0"
    assert conv[8].row_number is None and conv[8].status is None
    bad = {r.line_no: r.reason for r in exports.quarantined_lines(df).collect()}
    assert bad == {3: "value", 4: "date", 5: "date", 6: "fields", 8: "fields"}


def test_export_lines_are_split_once(spark):
    lines = spark.createDataFrame([("P1_20180101000000-20180102000000.csv", 1, "1,2018-01-01 00:00:20,2.5,OK")], "file_name string, line_no long, line string")
    january = exports.convert_lines(lines).where("date >= '2018-01-01' AND date < '2018-02-01'")
    assert january._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1
    assert [(r.point, r.row_number, r.value, r.status) for r in january.collect()] == [("P1", 1, 2.5, "OK")]
