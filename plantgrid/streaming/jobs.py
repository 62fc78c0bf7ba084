"""Streaming jobs over landing folders of Parquet files.

Readings (or export lines) land as Parquet files in a folder, each file whole, and the
jobs read them with Structured Streaming. Each job runs until the files present have
been consumed (``availableNow``), and a checkpoint keeps its progress and state, so a
restart on the same checkpoint neither skips nor repeats a file. Run them with
``trigger(processingTime=...)`` instead to keep them running.

Results that later readings revise go to a table, whose current rows :func:`plantgrid.streaming.sinks.latest`
gives (each job's schema and keys stand beside it). Jobs write what each micro-batch adds, so that no state grows
with the history or is saved with every micro-batch. Append-only outputs use Spark's exactly-once file sink.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantgrid.functions import bucket_start, epoch_micros, nan_to_null
from plantgrid.operators import bounds as bounds_ops
from plantgrid.operators import resample as resample_ops
from plantgrid.operators.stats import daily_runs, joined_runs, per_date_means
from plantgrid.sources import exports, sinks
from plantgrid.streaming.sinks import append_batch, latest, read_batches

READINGS_SCHEMA = (
    "point string, row_number bigint, date timestamp_ntz, value double, status string, loaded_at timestamp_ntz"
)
LINES_SCHEMA = "file_name string, line_no bigint, line string"

SERIES = {
    "schema": "point string, date timestamp_ntz, total double, valued bigint",
    "keys": ["point", "date"],
    "combined": {"value": "try_divide(sum(total), sum(valued))"},
}
STATISTICS = {
    "schema": "point string, rows bigint, values bigint, max_value double, min_value double, total double, "
    "last_loaded_at timestamp_ntz",
    "keys": ["point"],
    "combined": {
        "rows": "sum(`rows`)",
        "values": "sum(`values`)",
        "max_value": "max(max_value)",
        "min_value": "min(min_value)",
        "avg_value": "try_divide(sum(total), sum(`values`))",
        "last_loaded_at": "max(last_loaded_at)",
    },
}
FIRST_DELIVERIES = {
    "schema": "point string, date timestamp_ntz, value double, row_number bigint, status string, loaded_at timestamp_ntz, earliness bigint",
    "keys": ["point", "date", "value"],
    "combined": {
        "row_number": "max_by(row_number, struct(earliness, status, row_number))",
        "status": "max_by(status, struct(earliness, status, row_number))",
        "loaded_at": "min(loaded_at)",
    },
}
LATE_ROWS = {
    "schema": "point string, load_day date, late_rows bigint, max_delay_hours double, oldest_date timestamp_ntz",
    "keys": ["point", "load_day"],
    "combined": {"late_rows": "sum(late_rows)", "max_delay_hours": "max(max_delay_hours)", "oldest_date": "min(oldest_date)"},
}


def readings_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """Readings files of a landing folder as a stream, oldest file first."""
    return (
        spark.readStream.schema(READINGS_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )


def export_lines_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """Export-line files of a landing folder as a stream."""
    return (
        spark.readStream.schema(LINES_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )


def _run(writer, checkpoint: str):
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def _added(df: DataFrame, reduce: Callable[[DataFrame], DataFrame], target: str, checkpoint: str):
    """Write what each micro-batch adds to the results: its rows, reduced on their own."""
    writer = df.writeStream.foreachBatch(lambda rows, batch_id: append_batch(reduce(rows), target, batch_id))
    return _run(writer, checkpoint)


# ---------------------------------------------------------------- conversion


def convert_exports(lines: DataFrame, target: str, checkpoint: str):
    """Append typed readings of arriving export lines to a Parquet table partitioned by point."""
    rows = sinks.with_folders(exports.convert_lines(lines), ["point"])
    writer = rows.writeStream.format("parquet").outputMode("append").partitionBy("in_point").option("path", target)
    return _run(writer, checkpoint)


# ---------------------------------------------------------------- series and statistics


def resample(readings: DataFrame, bounds: DataFrame, target: str, checkpoint: str,
             step: int = resample_ops.DEFAULT_STEP, whole_history: bool = False):
    """Bucket means per point, revised whenever readings (however late) land in a bucket.

    Only the operating period counts, unless ``whole_history`` is set, as live data needs.
    """
    kept = readings.select("point", "date", "value")
    bounded = bounds_ops.apply_bounds(kept if whole_history else resample_ops.in_period(kept), bounds)

    def sums(rows: DataFrame) -> DataFrame:
        buckets = rows.groupBy("point", bucket_start("date", step).alias("date"))
        return buckets.agg(F.sum("value").alias("total"), F.count("value").alias("valued"))

    return _added(bounded, sums, target, checkpoint)


def newest_buckets(readings: DataFrame, bounds: DataFrame, rules: DataFrame, target: str, checkpoint: str,
                   step: int = resample_ops.DEFAULT_STEP):
    """The bucket means that can be a point's latest value, revised as :func:`resample` does, over the whole history.

    A bucket with a value never loses it again. So of each micro-batch only a point's newest valued bucket can
    count, and readings of older ones are left out before any are shuffled. Range rules may take a newer
    bucket away when its mean changes, so points with rules keep all their buckets.
    """
    ruled = resample_ops.explode_rules(rules).select("point", "listed")

    def sums(rows: DataFrame) -> DataFrame:
        newest = rows.groupBy("point").agg(F.max("date").alias("newest")).join(ruled, "point", "left")
        counts = F.col("listed").isNotNull() | (F.col("date") >= bucket_start("newest", step))
        kept = bounds_ops.apply_bounds(rows.join(F.broadcast(newest), "point").where(counts).select("point", "date", "value"), bounds)
        buckets = kept.groupBy("point", bucket_start("date", step).alias("date"))
        return buckets.agg(F.sum("value").alias("total"), F.count("value").alias("valued"))

    valued = readings.select("point", "date", nan_to_null("value").alias("value")).where("value IS NOT NULL")
    return _added(valued, sums, target, checkpoint)


def point_statistics(readings: DataFrame, target: str, checkpoint: str):
    """Running per-point counts, extremes, mean and latest load time."""

    def statistics(rows: DataFrame) -> DataFrame:
        return rows.groupBy("point").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count("value").alias("values"),
            F.max("value").alias("max_value"),
            F.min("value").alias("min_value"),
            F.sum("value").alias("total"),
            F.max("loaded_at").alias("last_loaded_at"),
        )

    return _added(readings.select("point", nan_to_null("value").alias("value"), "loaded_at"), statistics, target, checkpoint)


def dedupe(readings: DataFrame, target: str, checkpoint: str):
    """One row per distinct (point, date, value): the earliest delivery of that reading.

    Among copies delivered at that earliest time, the greatest status, then row number.
    """
    rows = readings.select("point", "date", "value", "row_number", "status", "loaded_at", (-epoch_micros("loaded_at")).alias("earliness"))

    def first_deliveries(batch: DataFrame) -> DataFrame:
        rank = F.struct("earliness", "status", "row_number")
        first = batch.groupBy("point", "date", "value").agg(F.max_by(F.struct("row_number", "status", "loaded_at", "earliness"), rank).alias("r"))
        return first.select("point", "date", "value", "r.*")

    return _added(rows, first_deliveries, target, checkpoint)


def late_arrivals(readings: DataFrame, target: str, checkpoint: str, hours: float = 24.0):
    """Per point and load day: readings delivered more than ``hours`` after they were recorded."""
    delay = (epoch_micros("loaded_at") - epoch_micros("date")) / F.lit(3_600_000_000.0)
    late = readings.select("point", "date", "loaded_at", delay.alias("delay")).where(F.col("delay") > hours)

    def per_day(rows: DataFrame) -> DataFrame:
        return rows.groupBy("point", F.to_date("loaded_at").alias("load_day")).agg(
            F.count(F.lit(1)).alias("late_rows"),
            F.max("delay").alias("max_delay_hours"),
            F.min("date").alias("oldest_date"),
        )

    return _added(late, per_day, target, checkpoint)


# ---------------------------------------------------------------- alerts


def out_of_bounds_alerts(readings: DataFrame, bounds: DataFrame, target: str, checkpoint: str):
    """One alert per arriving reading outside its point's bounds, appended exactly once."""
    b = bounds_ops.point_bounds(bounds)
    v = nan_to_null("value")
    joined = readings.select("point", "date", v.alias("value"), "loaded_at").join(b, "point")
    alerts = joined.where(F.col("value").isNotNull() & ((F.col("value") < F.col("lo")) | (F.col("value") > F.col("hi"))))
    out = alerts.select(
        "point",
        "date",
        "value",
        F.when(F.col("value") < F.col("lo"), F.col("lo")).otherwise(F.col("hi")).alias("bound"),
        F.when(F.col("value") < F.col("lo"), F.lit("below")).otherwise(F.lit("above")).alias("side"),
        "loaded_at",
    )
    writer = out.writeStream.format("parquet").outputMode("append").option("path", target)
    return _run(writer, checkpoint)


VALUES_SCHEMA = "point string, date timestamp_ntz, value double, day date, batch bigint"
DAILY_RUNS_SCHEMA = "point string, day date, run_start timestamp_ntz, run_end timestamp_ntz, length bigint, value double, opens boolean"
ALERTS_SCHEMA = "point string, run_start timestamp_ntz, run_end timestamp_ntz, length bigint, value double"


def stuck_sensor_alerts(readings: DataFrame, values: str, alerts: str, checkpoint: str, min_length: int = 30):
    """Keep the alerts of stuck sensors in force as readings arrive, late ones included.

    The folder ``values`` holds the readings' values, by day, and the runs that each day of a point adds to its
    series. A micro-batch finds the runs anew only for the days of the points it touched, and puts
    those points' alerts together from the days' runs. It writes them to ``alerts``, with one row that has only the
    point for each of them, so that alerts no longer true end: see :func:`alerts_in_force`.
    """
    arrived, runs, day = f"{values}/readings", f"{values}/runs", ["point", "day"]

    def revise(changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        sinks.replace_partitions(changed.withColumn("batch", F.lit(batch_id).cast("long")), arrived, "day", "batch")
        history = sinks.stored(spark, arrived, VALUES_SCHEMA)
        touched = history.where(F.col("batch") == batch_id).select(*day).distinct()
        days = [r.day for r in touched.select("day").distinct().collect()]
        rows = history.where(F.col("day").isin(days)).join(touched, day, "left_semi")
        append_batch(daily_runs(per_date_means(rows), min_length), runs, batch_id)

        points = touched.select("point").distinct()
        known = read_batches(spark, runs, DAILY_RUNS_SCHEMA).join(points, "point", "left_semi")
        newest = known.withColumn("newest", F.max("batch").over(Window.partitionBy(*day))).where("batch = newest")
        append_batch(joined_runs(newest, min_length).unionByName(points, allowMissingColumns=True), alerts, batch_id)

    valued = readings.select("point", "date", nan_to_null("value").alias("value"), F.to_date("date").alias("day")).where("value IS NOT NULL")
    return _run(valued.writeStream.foreachBatch(revise), checkpoint)


def alerts_in_force(spark: SparkSession, alerts: str) -> DataFrame:
    """Each point's alerts from the latest micro-batch that touched it."""
    rows = read_batches(spark, alerts, ALERTS_SCHEMA)
    alert = F.struct("run_start", "run_end", "length", "value")
    per_batch = rows.groupBy("point", "batch").agg(F.collect_set(F.when(F.col("run_start").isNotNull(), alert)).alias("alerts"))
    last = per_batch.groupBy("point").agg(F.max_by("alerts", "batch").alias("alerts"))
    return last.select("point", F.inline("alerts"))
