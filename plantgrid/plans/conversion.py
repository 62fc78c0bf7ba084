"""Converting exports into stored readings: finished after a stop, merged, and followed by the series.

Converted files, stored readings and series are plain Parquet tables:

* a conversion writes whole export files, a portion of them at a time, each portion as a table of its
  own. Readers take the portions that Spark finished, and a rerun converts the files missing there;
* readings and their bucket means are kept with one partition per calendar day, and a merge
  overwrites only the days for which it brings readings.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantgrid.operators import resample as resample_ops
from plantgrid.operators.ordered import DAY_SECONDS
from plantgrid.session import run_folder
from plantgrid.sources import exports, sinks, tables

CONVERTED_SCHEMA = (
    "file_name string, line_no bigint, point string, row_number bigint, date timestamp_ntz, "
    "value double, status string"
)
READINGS_SCHEMA = "point string, row_number bigint, date timestamp_ntz, value double, status string, loaded_at timestamp_ntz"
SERIES_SCHEMA = "point string, date timestamp_ntz, value double"


# ---------------------------------------------------------------- conversion


def converted_readings(spark: SparkSession, target: str) -> DataFrame:
    """The readings of every export file converted so far, each file whole."""
    portions = sinks.finished_writes(spark, target)
    if not portions:
        return spark.createDataFrame([], CONVERTED_SCHEMA)
    rows = spark.read.schema(CONVERTED_SCHEMA).option("basePath", target).parquet(*portions)
    return rows.select(*exports.READINGS_COLUMNS)


def convert_resumable(lines: DataFrame, target: str, portions: int = 4, at_most: int | None = None) -> None:
    """Convert the export files that ``target`` doesn't hold yet; one conversion at a time.

    The files are written in ``portions``, and a run that stops loses only the one it was writing.
    Every portion reads the lines once, so more of them cost more reading. ``at_most``
    ends the run after so many. Files without ``_`` are never converted.
    """
    done = converted_readings(lines.sparkSession, target).select("file_name").distinct()
    pending = lines.where(exports.is_export_file(F.col("file_name"))).join(done, "file_name", "left_anti")
    if pending.isEmpty():
        return
    for portion in range(portions if at_most is None else min(portions, at_most)):
        files = pending.where(F.pmod(F.xxhash64("file_name"), F.lit(portions)) == portion)
        sinks.write_parquet(exports.convert_lines(files), f"{target}/portion={uuid.uuid4().hex}", ["point"])


# ---------------------------------------------------------------- merging


def new_readings(lines: DataFrame, loaded_at: datetime.datetime) -> DataFrame:
    """Converted export rows to merge: non-null date, one per (point, date), stamped loaded_at.

    Among rows sharing (point, date), the greatest (file_name, line_no) wins.
    """
    rows = exports.convert_lines(lines).where(F.col("date").isNotNull())
    best = rows.groupBy("point", "date").agg(
        F.max_by(F.struct("row_number", "value", "status"), F.struct("file_name", "line_no")).alias("r")
    )
    return best.select(
        "point",
        F.col("r.row_number").alias("row_number"),
        "date",
        F.col("r.value").alias("value"),
        F.col("r.status").alias("status"),
        F.lit(loaded_at).cast("timestamp_ntz").alias("loaded_at"),
    )


def store_by_day(df: DataFrame, store: str) -> None:
    """Start a table with one partition per calendar day of ``date``."""
    sinks.replace_partitions(df.withColumn("day", F.to_date("date")), store, "day")


def stored_readings(spark: SparkSession, store: str) -> DataFrame:
    return sinks.stored(spark, store, f"{READINGS_SCHEMA}, day date").drop("day")


def stored_series(spark: SparkSession, store: str) -> DataFrame:
    return sinks.stored(spark, store, f"{SERIES_SCHEMA}, day date").where("date IS NOT NULL").drop("day")


def _written_once(df: DataFrame, folder: str) -> DataFrame:
    """``df`` as a written table; one that an earlier call finished is taken as it is."""
    spark = df.sparkSession
    if not sinks.finished_writes(spark, folder):
        df.write.option("compression", "zstd").parquet(f"{folder}/{uuid.uuid4().hex}")
    return spark.read.schema(df.schema).parquet(sinks.finished_writes(spark, folder)[0])


def merge_readings(store: str, new: DataFrame, work: str) -> list[datetime.date]:
    """Merge readings, unique by (point, date), into the stored ones; returns the days rewritten.

    Every stored copy with the (point, date) of a new reading gives way to it; all others stay as they
    are. ``work`` is a folder for this merge alone. The merged days are complete there before any
    stored day is overwritten, so a merge that stops midway is finished by calling it again
    with the same folder, and merging the same readings twice changes nothing.
    """
    rows = _written_once(new.withColumn("day", F.to_date("date")), f"{work}/new")
    days = sorted(r.day for r in rows.select("day").distinct().collect())
    if days:
        before = sinks.stored(new.sparkSession, store, f"{READINGS_SCHEMA}, day date").where(F.col("day").isin(days))
        # stored rows of other points pass as they are, still gathered by day; only those of a merged point's day are
        # shuffled, to be compared and gathered again with the new ones
        point_days = F.broadcast(rows.select("point", "day").distinct())
        others = before.join(point_days, ["point", "day"], "left_anti")
        compared = before.join(point_days, ["point", "day"], "left_semi").join(rows.select("point", "date"), ["point", "date"], "left_anti")
        merged = _written_once(rows.unionByName(compared).hint("rebalance", "day").unionByName(others), f"{work}/merged")
        sinks.replace_partitions(merged, store, "day", gathered=True)
    return days


def refresh_resampled(
    series: str, readings: DataFrame, days: list[datetime.date], bounds: DataFrame, step: int = resample_ops.DEFAULT_STEP
) -> None:
    """Bring the stored bucket means of the given days in line with the readings.

    Only those days are read and overwritten; a bucket left without kept readings disappears.
    ``step`` must divide a day, so that no bucket reaches into the next one.
    """
    if DAY_SECONDS % step:
        raise ValueError(f"a step of {step} s doesn't divide a day")
    if not days:
        return
    affected = readings.where(F.to_date("date").isin(days))
    sinks.replace_partitions(resample_ops.resample_days(affected, bounds, days, step), series, "day", gathered=True)


# ---------------------------------------------------------------- jobs


def _now() -> datetime.datetime:
    return datetime.datetime.now().replace(microsecond=0)


def upsert_readings_from_exports(
    spark: SparkSession, folder: str, loaded_at: datetime.datetime | None = None
) -> DataFrame:
    """Store the readings by day and merge the exports into them.

    The export lines are converted, rows without a date dropped, and each (point, date)
    they carry replaces every stored reading with that key; the new rows are stamped
    ``loaded_at`` (the run time by default).
    """
    run = run_folder(spark, "merged-readings")
    store_by_day(tables.readings(spark, folder), f"{run}/readings")
    new = new_readings(tables.export_lines(spark, folder), loaded_at or _now())
    merge_readings(f"{run}/readings", new, f"{run}/merge")
    return stored_readings(spark, f"{run}/readings")


def incremental_resample_after_upsert(
    spark: SparkSession,
    folder: str,
    loaded_at: datetime.datetime | None = None,
    step: int = resample_ops.DEFAULT_STEP,
) -> DataFrame:
    """Bucket means kept current through a merge by refreshing only the days it touches."""
    run, bounds = run_folder(spark, "incremental-resample"), tables.bounds(spark, folder)
    readings, series = f"{run}/readings", f"{run}/series"
    store_by_day(tables.readings(spark, folder), readings)
    sinks.replace_partitions(resample_ops.resample_days(stored_readings(spark, readings), bounds, step=step), series, "day", gathered=True)
    new = new_readings(tables.export_lines(spark, folder), loaded_at or _now())
    days = merge_readings(readings, new, f"{run}/merge")
    refresh_resampled(series, stored_readings(spark, readings), days, bounds, step)
    return stored_series(spark, series)
