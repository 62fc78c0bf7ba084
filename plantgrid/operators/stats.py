"""Per-point and per-feature statistics of readings and series.

Every statistic is a grouped aggregate with map-side partial aggregation, so a hot
point is reduced on each executor before anything is shuffled. NaN is treated as
missing throughout (Spark orders NaN above every number, which would corrupt maxima).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantgrid.functions import nan_to_null, round_half_even
from plantgrid.operators.ordered import with_previous

TASK_ROWS = 500_000


def _values(readings: DataFrame) -> DataFrame:
    return readings.select("point", "date", nan_to_null("value").alias("value"))


def describe_points(readings: DataFrame, places: int | None = 4) -> DataFrame:
    """Max, min and mean of each point's raw values, rounded half-to-even."""
    stats = _values(readings).groupBy("point").agg(
        F.max("value").alias("max_value"),
        F.min("value").alias("min_value"),
        F.avg("value").alias("avg_value"),
    )
    if places is None:
        return stats
    return stats.select("point", *[round_half_even(c, places).alias(c) for c in ("max_value", "min_value", "avg_value")])


def describe_series(series: DataFrame, key: str = "feature", places: int | None = 4) -> DataFrame:
    """Max, min and mean of each key's non-null values, rounded half-to-even."""
    stats = series.groupBy(key).agg(
        F.max("value").alias("max_value"),
        F.min("value").alias("min_value"),
        F.avg("value").alias("avg_value"),
    )
    if places is None:
        return stats
    return stats.select(key, *[round_half_even(c, places).alias(c) for c in ("max_value", "min_value", "avg_value")])


def _date_mean() -> Column:
    """The mean of a date's values; equal values stand for themselves, since a rounded mean could differ from them."""
    least, most = F.min("value"), F.max("value")
    return F.when(least == most, least).otherwise(F.avg("value")).alias("value")


def per_date_means(readings: DataFrame) -> DataFrame:
    """One value per point and date: the mean of that date's non-null values (none: dropped)."""
    return _values(readings).where(F.col("value").isNotNull()).groupBy("point", "date").agg(_date_mean())


def repeat_counts(readings: DataFrame) -> DataFrame:
    """Per point, how many per-date values equal the previous date's value."""
    prev = with_previous(per_date_means(readings), ["point"], "date", ["value"])
    return prev.groupBy("point").agg(F.count_if(F.col("value") == F.col("prev_value")).alias("repeats"))


def exact_quantiles(readings: DataFrame, shares: dict[str, float], accuracy: int = 10_000) -> DataFrame:
    """Per point, the smallest values with at least the given shares of its values at or below them.

    A sketch first brackets each quantile by two values whose ranks lie a few ``accuracy``-ths apart. One
    more pass counts the values below the bracket and each value inside it, and the counts point out the
    quantile. So no task holds more than that sliver of a point's distinct values, however many it has.
    """
    values = _values(readings).where(F.col("value").isNotNull())
    ends = [min(max(share + side * 2 / accuracy, 0.0), 1.0) for share in shares.values() for side in (-1, 1)]
    sketch = values.groupBy("point").agg(F.count("value").alias("n"), F.percentile_approx("value", ends, accuracy).alias("ends"))
    wanted = [
        F.struct(F.lit(name).alias("name"), F.ceil(F.lit(share) * F.col("n")).alias("rank"), F.col("ends")[2 * i].alias("lo"), F.col("ends")[2 * i + 1].alias("hi"))
        for i, (name, share) in enumerate(shares.items())
    ]
    near = values.join(sketch.select("point", F.array(*wanted).alias("wanted")), "point").select("point", "value", F.inline("wanted"))
    # all values below a bracket count as one, which comes first as a NULL
    cell = F.when(F.col("value") >= F.col("lo"), F.col("value"))
    counts = near.where(F.col("value") <= F.col("hi")).groupBy("point", "name", "rank", cell.alias("value")).agg(F.count("*").alias("rows"))
    upto = F.sum("rows").over(Window.partitionBy("point", "name").orderBy("value"))
    reached = counts.withColumn("upto", upto).where(F.col("upto") >= F.col("rank"))
    return reached.groupBy("point").agg(*[F.min(F.when(F.col("name") == name, F.col("value"))).alias(name) for name in shares])


def describe_extended(readings: DataFrame) -> DataFrame:
    """Counts, extremes, mean, sample standard deviation, exact quartiles and repeats.

    The quartiles are the smallest values with at least 25% (75%) of the values at or below them.
    """
    v = F.col("value")
    base = _values(readings).groupBy("point").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(v).alias("values"),
        F.max(v).alias("max_value"),
        F.min(v).alias("min_value"),
        F.avg(v).alias("avg_value"),
        F.stddev_samp(v).alias("stddev"),
    )
    quartiles = exact_quantiles(readings, {"p25": 0.25, "p75": 0.75})
    return base.join(quartiles, "point", "left").join(repeat_counts(readings), "point", "left").select(
        "point",
        "rows",
        "values",
        "max_value",
        "min_value",
        "avg_value",
        "stddev",
        "p25",
        "p75",
        F.coalesce(F.col("repeats"), F.lit(0)).cast("long").alias("repeats"),
    )


def approx_point_quantiles(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and median per point, each one of the point's values.

    One pass with a sketch of bounded size per point; its ranks are off by at most 1 / ``accuracy`` of the
    point's values.
    """
    values = _values(readings).where(F.col("value").isNotNull())
    found = values.groupBy("point").agg(
        F.count("value").alias("values"), F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("q")
    )
    return found.select("point", "values", *[F.col("q")[i].alias(name) for i, name in enumerate(("p25", "p50", "p75"))])


def approx_distinct_values(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Row count and approximate count of distinct non-null values per point (HyperLogLog++)."""
    return _values(readings).groupBy("point").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("value", rsd).alias("distinct_values"),
    )


def conflicting_readings(readings: DataFrame) -> DataFrame:
    """(point, date) pairs reported with two or more distinct values (NULL counts as one)."""
    per_value = (
        readings.select("point", "date", nan_to_null("value").alias("value"), "loaded_at")
        .groupBy("point", "date", "value")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )
    return (
        per_value.groupBy("point", "date")
        .agg(
            F.sum("n").alias("copies"),
            F.count(F.lit(1)).alias("distinct_values"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.min("first_loaded_at").alias("first_loaded_at"),
            F.max("last_loaded_at").alias("last_loaded_at"),
        )
        .where(F.col("distinct_values") >= 2)
        .select(
            "point",
            "date",
            F.col("copies").cast("long"),
            "distinct_values",
            "min_value",
            "max_value",
            "first_loaded_at",
            "last_loaded_at",
        )
    )


def conflicting_lab_samples(lab: DataFrame, measures) -> DataFrame:
    """Lab sample times whose repeated rows disagree on a measure (NULL counts as a value)."""
    present = [m for m in measures if m in lab.columns]
    long = lab.select(
        "sampled_at", *[nan_to_null(F.col(m).cast("double")).alias(m) for m in present]
    ).unpivot("sampled_at", present, "measure", "value")
    per_value = long.groupBy("sampled_at", "measure", "value").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_value.groupBy("sampled_at", "measure")
        .agg(
            F.sum("n").cast("long").alias("copies"),
            F.count(F.lit(1)).alias("distinct"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
        .where(F.col("distinct") >= 2)
        .select("sampled_at", "measure", "copies", "min_value", "max_value")
    )


def dedupe_readings(readings: DataFrame) -> DataFrame:
    """One reading per (point, date): the latest delivery, ties broken by value, row, status.

    NaN and NULL values rank lowest. The kept row is returned unchanged, so running the
    job on its own output changes nothing.
    """
    cols = ["point", "date", "row_number", "value", "status", "loaded_at"]
    rank = F.struct(
        F.col("loaded_at").alias("k1"),
        nan_to_null("value").alias("k2"),
        F.col("row_number").alias("k3"),
        F.col("status").alias("k4"),
        F.col("value").alias("k5"),
    )
    return (
        readings.select(*cols)
        .groupBy("point", "date")
        .agg(F.max_by(F.struct(*[F.col(c) for c in cols if c not in ("point", "date")]), rank).alias("r"))
        .select("point", "date", "r.row_number", "r.value", "r.status", "r.loaded_at")
    )


def point_coverage_daily(readings: DataFrame, step: int = 20) -> DataFrame:
    """Per point and day: readings, valued readings, filled buckets, first and last times."""
    from plantgrid.functions import bucket_start

    v = nan_to_null("value")
    return (
        readings.select("point", "date", v.alias("value"))
        .groupBy("point", F.to_date("date").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count("value").alias("valued"),
            F.count_distinct(F.when(F.col("value").isNotNull(), bucket_start("date", step))).alias("buckets"),
            F.min("date").alias("first_at"),
            F.max("date").alias("last_at"),
        )
    )


def stuck_runs(readings: DataFrame, min_length: int = 30) -> DataFrame:
    """Runs of at least min_length consecutive dates on which a point reports one value.

    The readings are dealt once, by point and day, to as many tasks as keep each of them at about ``TASK_ROWS``,
    so that a task's memory doesn't grow with the table. Means and runs are then found where the rows are.
    """
    rows = _values(readings).where(F.col("value").isNotNull()).withColumn("day", F.to_date("date"))
    dealt = rows.repartition(1 + readings.count() // TASK_ROWS, "point", "day")
    return equal_value_runs(dealt.groupBy("point", "day", "date").agg(_date_mean()), min_length)


def equal_value_runs(reduced: DataFrame, min_length: int = 30) -> DataFrame:
    """Maximal runs of equal consecutive values in (point, date, value) rows, unique per date."""
    return joined_runs(daily_runs(reduced, min_length), min_length)


def daily_runs(reduced: DataFrame, min_length: int = 30) -> DataFrame:
    """The runs inside each day of a point that matter for its whole series.

    These are the day's first and last run, which may go on in other days, and all of at least ``min_length``
    dates. ``opens`` marks the first one. Rows that have their ``day`` already keep it, and with it their place.
    """
    daily = reduced if "day" in reduced.columns else reduced.withColumn("day", F.to_date("date"))
    day = ["point", "day"]
    in_day = Window.partitionBy(*day).orderBy("date")
    before = F.lag("value").over(in_day)
    starts = daily.withColumn("_start", (before.isNull() | (F.col("value") != before)).cast("long"))
    runs = starts.withColumn("_run", F.sum("_start").over(in_day)).groupBy(*day, "_run").agg(
        F.min("date").alias("run_start"),
        F.max("date").alias("run_end"),
        F.count(F.lit(1)).alias("length"),
        F.first("value").alias("value"),
    )
    opens = F.col("_run") == 1
    closes = F.lead("_run").over(Window.partitionBy(*day).orderBy("_run")).isNull()
    kept = runs.withColumns({"opens": opens, "_closes": closes}).where(F.col("opens") | F.col("_closes") | (F.col("length") >= min_length))
    return kept.select(*day, "run_start", "run_end", "length", "value", "opens")


def joined_runs(daily: DataFrame, min_length: int = 30) -> DataFrame:
    """Put together the runs of :func:`daily_runs` that go on from one day to the next with rows."""
    in_order = Window.partitionBy("point").orderBy("run_start")
    before = F.lag("value").over(in_order)
    starts = daily.withColumn("_start", (~F.col("opens") | before.isNull() | (F.col("value") != before)).cast("long"))
    return (
        starts.withColumn("_run", F.sum("_start").over(in_order))
        .groupBy("point", "_run")
        .agg(
            F.min("run_start").alias("run_start"),
            F.max("run_end").alias("run_end"),
            F.sum("length").alias("length"),
            F.first("value").alias("value"),
        )
        .where(F.col("length") >= min_length)
        .select("point", "run_start", "run_end", "length", "value")
    )
