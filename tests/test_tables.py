"""Written tables and markers: odd point names, stops in the middle of a write, appended rows."""

from __future__ import annotations

from pyspark.sql import functions as F
from plantgrid.plans import jobs
from plantgrid.sources import lab, sinks, tables


def test_point_names_survive_partitioned_tables_and_csv(spark, scratch):
    names = ["", " P ", "P", "007", None]
    rows = spark.createDataFrame([(n, float(i)) for i, n in enumerate(names)], "point string, value double")
    sinks.write_parquet(rows, f"{scratch}/table", ["point"])
    got = sinks.read_parquet(spark, f"{scratch}/table", rows.schema).orderBy("value").collect()
    assert [r.point for r in got] == names
    some = sinks.read_partitions(spark, f"{scratch}/table", rows.schema, "point", ["", "P", None])
    assert sorted(r.value for r in some.collect()) == [0.0, 2.0, 4.0]
    assert "PartitionFilters: [(in_point" in some._jdf.queryExecution().executedPlan().toString()
    sinks.write_single_csv(rows, f"{scratch}/report.csv")
    got = sinks.read_csv(spark, f"{scratch}/report.csv", rows.schema).orderBy("value").collect()
    assert [r.point for r in got] == names


def test_marker_replaces_an_empty_leftover(spark, scratch):
    path = f"{scratch}/stage/_DONE.json"
    assert sinks.read_marker(spark, path) is None
    sinks.write_text(spark, path, "")
    assert sinks.read_marker(spark, path) is None
    sinks.write_marker(spark, path, {"stage": "wide"})
    assert sinks.read_marker(spark, path) == {"stage": "wide"}
    assert [n for n in sinks.list_names(spark, f"{scratch}/stage") if n.endswith(".json")] == ["_DONE.json"]


def test_lab_rows_are_appended_to_the_given_table(spark, sf0001, scratch):
    readings = tables.readings(spark, sf0001).select("point", "row_number", "date", "value", "status")
    sinks.write_parquet(readings, f"{scratch}/readings")
    added = jobs.ingest_lab_results(spark, sf0001, f"{scratch}/readings").count()
    expected = lab.lab_readings(tables.lab_results(spark, sf0001), tables.catalog(spark, sf0001)).count()
    assert added == expected > 0
    assert spark.read.parquet(f"{scratch}/readings").count() == readings.count() + added


def test_export_of_chosen_points(spark, sf001):
    first, second = [r.point for r in jobs.resample_points(spark, sf001).groupBy("point").count().orderBy(F.desc("count")).limit(2).collect()]
    got = jobs.export_points(spark, sf001, points=[second, first])
    assert {r.point for r in got.select("point").distinct().collect()} == {first, second}
    assert got.where(F.col("value").isNotNull() & (F.col("point") == second)).count() > 0
