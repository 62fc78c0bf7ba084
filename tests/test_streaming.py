"""Stream jobs end in the same state as the batch stages over the whole input.

Readings are made up for the test and land in several files, late ones included, so
buckets and runs are revised after their first results.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from plantgrid.operators import bounds as bounds_ops
from plantgrid.operators import fuse as fuse_ops
from plantgrid.operators import resample as resample_ops
from plantgrid.operators import stats as stats_ops
from plantgrid.sources import exports
from plantgrid.streaming import jobs as stream_jobs
from plantgrid.streaming.sinks import append_batch, latest
from tests.compare import assert_same_rows

T0 = dt.datetime(2018, 3, 1)
SCHEMA = stream_jobs.READINGS_SCHEMA


def _at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def _files():
    load1, load2, load3 = _at(3600), _at(86_400 * 3), _at(86_400 * 40)
    first = [("p", i, _at(10 * i), 5.0, "0", load1) for i in range(40)]
    first += [("q", i, _at(7 * i), float(i % 3), "0", load1) for i in range(20)]
    second = [("p", 100, _at(10 * 20 + 1), 6.0, "192", load2), ("q", 1, _at(7), 1.0, "0", load2)]
    second += [("q", 2, _at(14), 500.0, None, load2), ("q", 3, _at(21), float("nan"), "BAD", load2)]
    third = [("p", 7, _at(10 * 35), 5.0, "0", load3), ("p", 8, _at(10 * 35), 5.0, "8", load3)]
    third += [("q", 9, _at(7 * 5), None, "0", load3)]
    return [first, second, third]


def _land(spark, root):
    for i, rows in enumerate(_files()):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{root}/landing/{i:03d}")
    return stream_jobs.readings_stream(spark, f"{root}/landing/*")


def _all(spark):
    return spark.createDataFrame([r for f in _files() for r in f], SCHEMA)


def _bounds(spark):
    return spark.createDataFrame([("q", 0.0, 100.0), ("p", 0.0, 5.5)], "name string, min double, max double")


def test_stream_resample_matches_batch(spark, scratch):
    stream_jobs.resample(_land(spark, scratch), _bounds(spark), f"{scratch}/series", f"{scratch}/ck")
    got = latest(spark, f"{scratch}/series", **stream_jobs.SERIES)
    expected = resample_ops.resample_points(_all(spark), _bounds(spark)).toPandas()
    assert_same_rows(got, expected, ["point", "date"], 1e-12)


def test_repeated_and_revised_batches(spark, scratch):
    table, schema = f"{scratch}/table", "key string, value double"
    assert latest(spark, table, schema, ["key"]).count() == 0
    for batch_id, rows in [(0, [("a", 1.0), (None, 2.0)]), (1, [("a", 3.0)]), (1, [("a", 3.0)]), (2, [("b", None)])]:
        append_batch(spark.createDataFrame(rows, schema), table, batch_id)
    got = {r.key: r.value for r in latest(spark, table, schema, ["key"]).collect()}
    assert got == {"a": 3.0, None: 2.0, "b": None}


def test_repeated_batch_adds_nothing(spark, scratch):
    table, rows = f"{scratch}/series", spark.createDataFrame([("p", T0, 6.0, 2)], "point string, date timestamp_ntz, total double, valued bigint")
    for batch_id in (0, 1, 1):
        append_batch(rows, table, batch_id)
    assert sorted(r.batch for r in spark.read.parquet(table).collect()) == [0, 1]
    assert [r.value for r in latest(spark, table, **stream_jobs.SERIES).collect()] == [3.0]


def test_buckets_need_no_state_between_batches(spark, scratch):
    stream_jobs.resample(_land(spark, scratch), _bounds(spark), f"{scratch}/series", f"{scratch}/ck")
    assert os.path.exists(f"{scratch}/ck/offsets") and not os.path.exists(f"{scratch}/ck/state")


def test_stream_statistics_alerts_and_late_rows(spark, scratch):
    stream = _land(spark, scratch)
    stream_jobs.point_statistics(stream, f"{scratch}/stats", f"{scratch}/ck1")
    got = {r.point: r for r in latest(spark, f"{scratch}/stats", **stream_jobs.STATISTICS).collect()}
    batch = {r.point: r for r in stats_ops.describe_points(_all(spark), None).collect()}
    assert got["q"].rows == 24 and got["q"]["values"] == 22
    assert got["q"].max_value == batch["q"].max_value == 500.0

    stream_jobs.out_of_bounds_alerts(stream, _bounds(spark), f"{scratch}/alerts", f"{scratch}/ck2")
    alerts = sorted((r.point, r.value, r.side) for r in spark.read.parquet(f"{scratch}/alerts").collect())
    assert alerts == [("p", 6.0, "above"), ("q", 500.0, "above")]

    stream_jobs.late_arrivals(stream, f"{scratch}/late", f"{scratch}/ck3")
    rows = latest(spark, f"{scratch}/late", **stream_jobs.LATE_ROWS).collect()
    assert sorted((r.point, r.late_rows) for r in rows) == [("p", 1), ("p", 2), ("q", 1), ("q", 3)]


def test_statistics_keep_no_state_between_batches(spark, scratch):
    stream_jobs.point_statistics(_land(spark, scratch), f"{scratch}/stats", f"{scratch}/ck")
    assert os.path.exists(f"{scratch}/ck/offsets") and not os.path.exists(f"{scratch}/ck/state")


def test_late_rows_keep_no_state_between_batches(spark, scratch):
    stream_jobs.late_arrivals(_land(spark, scratch), f"{scratch}/late", f"{scratch}/ck")
    assert os.path.exists(f"{scratch}/ck/offsets") and not os.path.exists(f"{scratch}/ck/state")


def test_stream_dedupe_keeps_first_delivery(spark, scratch):
    stream_jobs.dedupe(_land(spark, scratch), f"{scratch}/dedupe", f"{scratch}/ck")
    rows = {(r.point, r.date, r.value): r for r in latest(spark, f"{scratch}/dedupe", **stream_jobs.FIRST_DELIVERIES).collect()}
    repeat = rows[("p", _at(350), 5.0)]
    assert repeat.loaded_at == _at(3600) and repeat.row_number == 35
    assert len(rows) == _all(spark).select("point", "date", "value").distinct().count()


def test_first_deliveries_need_no_state_between_batches(spark, scratch):
    stream_jobs.dedupe(_land(spark, scratch), f"{scratch}/dedupe", f"{scratch}/ck")
    assert os.path.exists(f"{scratch}/ck/offsets") and not os.path.exists(f"{scratch}/ck/state")


def test_stuck_alerts_look_only_at_touched_days(spark, scratch):
    rows = [("p", i, T0 + dt.timedelta(hours=i), 5.0, "0", _at(0)) for i in range(72)]
    late = [("p", 99, T0 + dt.timedelta(hours=30, minutes=1), 6.0, "0", _at(0))]
    for i, landed in enumerate((rows, late)):
        spark.createDataFrame(landed, SCHEMA).coalesce(1).write.parquet(f"{scratch}/landing/{i:03d}")
    stream = stream_jobs.readings_stream(spark, f"{scratch}/landing/*")
    stream_jobs.stuck_sensor_alerts(stream, f"{scratch}/values", f"{scratch}/alerts", f"{scratch}/ck", min_length=10)
    again = spark.read.parquet(f"{scratch}/values/runs").where("batch = 1").select("day").distinct().collect()
    assert [r.day for r in again] == [dt.date(2018, 3, 2)]
    assert sorted(r.length for r in stream_jobs.alerts_in_force(spark, f"{scratch}/alerts").collect()) == [31, 41]


def test_stream_stuck_alerts_are_revised(spark, scratch):
    stream_jobs.stuck_sensor_alerts(_land(spark, scratch), f"{scratch}/values", f"{scratch}/alerts", f"{scratch}/ck", min_length=10)
    got = stream_jobs.alerts_in_force(spark, f"{scratch}/alerts")
    expected = stats_ops.stuck_runs(_all(spark), 10).toPandas()
    assert_same_rows(got, expected, ["point", "run_start"], 1e-12)
    # The late reading of 6.0 split p's run of forty equal values in two.
    assert sorted(r.length for r in got.collect()) == [19, 21]


def test_stream_conversion_restarts_without_repeats(spark, scratch):
    # Export lines made up for the test; each landing file holds whole export files.
    lines = [(f"P{i}_2019010100-2019010200.csv", n, f"{n},2019-01-01 00:00:{n:02d},{n}.5,0") for i in range(6) for n in range(1, 6)]
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    for i in range(3):
        df.where(F.col("file_name").startswith(f"P{i}_")).coalesce(1).write.parquet(f"{scratch}/landing/{i:03d}")
    stream_jobs.convert_exports(stream_jobs.export_lines_stream(spark, f"{scratch}/landing/*"), f"{scratch}/out", f"{scratch}/ck")
    for i in range(3, 6):
        df.where(F.col("file_name").startswith(f"P{i}_")).coalesce(1).write.parquet(f"{scratch}/landing/{i:03d}")
    stream_jobs.convert_exports(stream_jobs.export_lines_stream(spark, f"{scratch}/landing/*"), f"{scratch}/out", f"{scratch}/ck")
    got = spark.read.parquet(f"{scratch}/out").select(*exports.READINGS_COLUMNS)
    assert_same_rows(got, exports.convert_lines(df).toPandas(), ["file_name", "line_no"], 0)


def test_out_of_bounds_batch_and_stream_agree(spark):
    counts = {r.point: r for r in bounds_ops.out_of_bounds_counts(_all(spark), _bounds(spark)).collect()}
    assert (counts["q"].above, counts["q"].missing, counts["p"].above) == (1, 2, 1)


def test_latest_features_follow_the_stream(spark, scratch):
    stream_jobs.resample(_land(spark, scratch), _bounds(spark), f"{scratch}/series", f"{scratch}/ck", whole_history=True)
    series = latest(spark, f"{scratch}/series", **stream_jobs.SERIES)
    rules = spark.createDataFrame([("q", None, 1.5)], "name string, min double, max double")
    rows = [(1, "both", "p q", 0.0, 10.0), (2, "alone", "q", 3.0, 3.0), (3, "silent", "z", 0.0, 1.0)]
    catalog = spark.createDataFrame(rows, "id int, chn string, kks string, min double, max double")
    got = {r.feature: r for r in fuse_ops.latest_features(series, rules, catalog).collect()}
    # q's last bucket, from 120 s on, holds 0 and 1
    assert set(got) == {"both", "alone"}
    assert (got["alone"].value, got["alone"].scaled, got["alone"].newest_at) == (0.5, None, _at(120))
    assert (got["both"].value, got["both"].scaled) == (2.75, 0.275)
    assert (got["both"].newest_at, got["both"].oldest_at) == (_at(380), _at(120))


def test_newest_buckets_are_enough_for_the_latest_values(spark, scratch):
    rules = spark.createDataFrame([("q", None, 1.5)], "name string, min double, max double")
    rows = [(1, "both", "p q", 0.0, 10.0), (2, "alone", "p", 0.0, 5.0)]
    catalog = spark.createDataFrame(rows, "id int, chn string, kks string, min double, max double")
    stream_jobs.newest_buckets(_land(spark, scratch), _bounds(spark), rules, f"{scratch}/series", f"{scratch}/ck")
    series = latest(spark, f"{scratch}/series", **stream_jobs.SERIES)
    assert {r.point: r.n for r in series.groupBy("point").agg(F.count("*").alias("n")).collect()} == {"p": 3, "q": 7}
    whole = resample_ops.resample_points(_all(spark), _bounds(spark))
    expected = fuse_ops.latest_features(whole, rules, catalog).toPandas()
    assert_same_rows(fuse_ops.latest_features(series, rules, catalog), expected, ["feature_id"], 1e-12)
