"""Approximate reports stay within their error bounds; plans keep the work in the JVM."""

from __future__ import annotations

import datetime as dt
import math
import random

import pandas as pd
from pyspark.sql import functions as F

from plantgrid.functions import nan_to_null
from plantgrid.operators import stats
from plantgrid.plans import jobs
from plantgrid.sources import tables


def _values(spark, folder):
    df = tables.readings(spark, folder).select("point", nan_to_null("value").alias("value"))
    return df.toPandas()


def test_approx_quantiles_rank_error(spark, sf001):
    got = jobs.approx_point_quantiles(spark, sf001).toPandas().set_index("point")
    raw = _values(spark, sf001).dropna()
    for point, values in raw.groupby("point")["value"]:
        v = values.sort_values().to_numpy()
        n = len(v)
        row = got.loc[point]
        assert row["values"] == n
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            assert row[col] in set(v)
            assert (v < row[col]).sum() <= q * n + 0.01 * n and (v <= row[col]).sum() >= q * n - 0.01 * n, (point, q)


def test_exact_quantiles_with_a_coarse_sketch(spark):
    rng = random.Random(1)
    values = [("many", rng.random()) for _ in range(3000)] + [("ties", float(rng.randint(0, 3))) for _ in range(2000)]
    values += [("one", 5.0), ("two", 1.0), ("two", 2.0), ("none", None), ("none", float("nan"))]
    shares = {"first": 0.25, "middle": 0.5, "last": 1.0}
    readings = spark.createDataFrame(values, "point string, value double").withColumn("date", F.lit(None).cast("timestamp_ntz"))
    got = {r.point: tuple(r)[1:] for r in stats.exact_quantiles(readings.repartition(6), shares, accuracy=50).collect()}
    assert "none" not in got and len(got) == 4
    for point, found in got.items():
        ordered = sorted(v for p, v in values if p == point)
        assert found == tuple(ordered[max(math.ceil(share * len(ordered)), 1) - 1] for share in shares.values()), point


def test_approx_distinct_error(spark, sf001):
    got = jobs.approx_distinct_values(spark, sf001).toPandas().set_index("point")
    raw = _values(spark, sf001)
    for point, values in raw.groupby("point")["value"]:
        d = values.dropna().nunique()
        assert got.loc[point, "rows"] == len(values)
        assert abs(got.loc[point, "distinct_values"] - d) <= 0.1 * d + 2


def test_dedupe_is_idempotent(spark, sf001, scratch):
    from plantgrid.operators.stats import dedupe_readings

    once = jobs.dedupe_readings(spark, sf001)
    path = f"{scratch}/once"
    once.write.parquet(path)
    twice = dedupe_readings(spark.read.parquet(path)).toPandas()
    a = once.toPandas().sort_values(["point", "date"]).reset_index(drop=True)
    b = twice[a.columns].sort_values(["point", "date"]).reset_index(drop=True)
    pd.testing.assert_frame_equal(a, b)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_resample_pushes_the_period_to_the_scan(spark, sf001):
    plan = _plan(jobs.resampled(spark, sf001))
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date" in plan
    assert "ReadSchema: struct<point:string,date:timestamp_ntz,value:double>" in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_no_python_in_the_feature_plans(spark, sf001):
    for df in (
        jobs.resampled(spark, sf001),
        jobs.regular_grid(spark, sf001),
        jobs.wide_table(spark, sf001, 3600),
        jobs.describe_extended(spark, sf001),
    ):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_windows_are_partitioned(spark, sf001):
    """Every window of the grid and fill stages has a partition key (key and chunk)."""
    for df in (jobs.regular_grid(spark, sf001), jobs.wide_table(spark, sf001, 3600)):
        plan = _plan(df)
        for line in plan.splitlines():
            if "Window [" in line and "windowspecdefinition" in line:
                assert "windowspecdefinition(_chunk" in line or "windowspecdefinition(point" in line or "windowspecdefinition(feature" in line, line


def test_repeated_delivery_of_a_value_does_not_break_its_run(spark):
    start = dt.datetime(2018, 1, 1)
    rows = [("p", start + dt.timedelta(days=i), 0.1) for i in range(40)]
    readings = spark.createDataFrame(rows + [rows[20]] * 2, "point string, date timestamp_ntz, value double")
    assert [r.repeats for r in stats.repeat_counts(readings).collect()] == [39]
    assert [r.length for r in stats.equal_value_runs(stats.per_date_means(readings), 10).collect()] == [40]
