"""Resampling: bounded bucket means per point, dense grids, range rules and outage periods.

Bucket means are one grouped aggregate over all points (map-side partial sums, then a
shuffle by point and bucket), so a hot point is pre-aggregated on every executor.
Dense grids are expanded from the sparse buckets: each bucket fills the grid times up
to the next bucket with its carried value, cut into day-sized pieces so no expansion
builds more than a day of rows at once, and the pieces are spread over the cluster
before they are expanded.
"""

from __future__ import annotations

import datetime
import functools
import operator
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantgrid.functions import bucket_start, epoch_seconds, seconds_to_timestamp
from plantgrid.operators.bounds import CLIP, apply_bounds
from plantgrid.operators.ordered import DAY_SECONDS, forward_fill, next_in_order
from plantgrid.sources.sinks import with_every_day

DEFAULT_STEP = 20
DAY_PARTS = 4  # tasks, and so files, that a day's means may be spread over
OPERATING_START = "2017-05-01 00:00:00"
OPERATING_END = "2019-12-20 00:00:00"

# Known outage periods of the unit, each excluded from its first instant up to but not
# including its end, and whole days excluded for other reasons.
OUTAGE_PERIODS = (
    ("2017-06-11", "2017-07-11"),
    ("2018-03-22", "2018-04-14"),
    ("2018-05-08", "2018-05-24"),
    ("2018-07-25", "2018-09-25"),
    ("2019-04-30", "2019-05-19"),
)
EXCLUDED_DAYS = ("2017-09-23", "2017-10-05", "2019-01-20")


def _ts(text: str):
    return F.lit(text).cast("timestamp_ntz")


def in_period(df: DataFrame, start: str = OPERATING_START, end: str = OPERATING_END) -> DataFrame:
    """Rows with start <= date <= end, both ends inclusive (a date-only end is its midnight)."""
    return df.where(F.col("date").between(_ts(start), _ts(end)))


def resample_points(
    readings: DataFrame,
    bounds: DataFrame,
    step: int = DEFAULT_STEP,
    start: str = OPERATING_START,
    end: str = OPERATING_END,
    mode: str = CLIP,
) -> DataFrame:
    """Bound each reading, keep the operating period and average each point's step buckets.

    One row per point and bucket holding a kept reading; date is the bucket start and
    value the mean of its non-null bounded values (NULL if none).
    """
    kept = in_period(readings.select("point", "date", "value"), start, end)
    bounded = apply_bounds(kept, bounds, mode)
    return bounded.groupBy("point", bucket_start("date", step).alias("date")).agg(
        F.avg("value").alias("value")
    )


def resample_days(readings: DataFrame, bounds: DataFrame, days: Sequence[datetime.date] = (), step: int = DEFAULT_STEP) -> DataFrame:
    """The bucket means of :func:`resample_points` with their ``day``, for tables with one partition per day.

    Readings are shuffled once, to a few tasks for each day, and the day's means can be stored from there. Each of
    ``days`` has a row without point and date besides, so that a day left without readings can be emptied.
    """
    bounded = apply_bounds(in_period(readings.select("point", "date", "value")), bounds)
    rows = bounded.withColumn("date", bucket_start("date", step)).withColumn("day", F.to_date("date"))
    if days:
        rows = with_every_day(rows, days)
    dealt = rows.withColumn("part", F.pmod(F.xxhash64("point", "date"), F.lit(DAY_PARTS))).repartition("day", "part")
    return dealt.groupBy("day", "part", "point", "date").agg(F.avg("value").alias("value")).drop("part")


def regular_grid(
    series: DataFrame,
    step: int = DEFAULT_STEP,
    keys: Sequence[str] = ("point",),
    spread: Sequence[str] | None = None,
) -> DataFrame:
    """Dense grid of each key's series from its first to its last bucket, with fills.

    Returns keys, date, value (the bucket's value or NULL where there is none) and
    filled (forward fill, then the earliest value for a leading gap), plus ``_day``, the
    epoch day of the grid time. Rows are hash-partitioned by ``spread`` + ``_day``
    (default: the keys), so a later grouping by those columns needs no shuffle.
    """
    keys = list(keys)
    spread = list(spread) if spread is not None else keys
    filled = forward_fill(series.withColumn("filled", F.col("value")), keys, "date", ["filled"], keep_chunk=True)
    with_next = next_in_order(filled, keys, "date", "_next")
    s0 = epoch_seconds("date")
    s1 = F.coalesce(epoch_seconds("_next"), s0 + F.lit(step))
    spans = with_next.select(
        *[c for c in filled.columns if c not in ("date", "_chunk")],
        s0.alias("_s0"),
        s1.alias("_s1"),
    )
    day = F.lit(DAY_SECONDS)
    pieces = spans.withColumn(
        "_day",
        F.explode(F.sequence(F.floor(F.col("_s0") / day), F.floor((F.col("_s1") - 1) / day))),
    )
    # First grid time inside this day's piece of the span, and the piece's exclusive end.
    lo = F.greatest(F.col("_s0"), F.col("_day") * day)
    first = F.col("_s0") + F.ceil((lo - F.col("_s0")) / F.lit(step)) * F.lit(step)
    last_excl = F.least(F.col("_s1"), (F.col("_day") + 1) * day)
    pieces = (
        pieces.withColumn("_p0", first)
        .withColumn("_p1", last_excl)
        .where(F.col("_p0") < F.col("_p1"))
        .repartition(*spread, "_day")
    )
    slots = pieces.withColumn(
        "_slot", F.explode(F.sequence(F.col("_p0"), F.col("_p1") - 1, F.lit(step)))
    )
    return slots.select(
        *keys,
        seconds_to_timestamp("_slot").alias("date"),
        F.when(F.col("_slot") == F.col("_s0"), F.col("value")).alias("value"),
        F.col("filled"),
        F.col("_day"),
        *[c for c in spread if c not in keys],
    )


def explode_rules(rules: DataFrame) -> DataFrame:
    """One row per point named by a rule, with the combined range of all its rules."""
    return (
        rules.select(
            F.explode(F.split("name", ",")).alias("point"),
            F.col("min").alias("rule_lo"),
            F.col("max").alias("rule_hi"),
        )
        .withColumn("point", F.trim("point"))
        .groupBy("point")
        .agg(
            F.max("rule_lo").alias("rule_lo"),
            F.min("rule_hi").alias("rule_hi"),
            F.lit(True).alias("listed"),
        )
    )


def apply_range_rules(series: DataFrame, rules: DataFrame) -> DataFrame:
    """Filter the series of rule-listed points to their rules' ranges.

    A listed point keeps only rows with (min NULL or value >= min) and (max NULL or
    value <= max) for every rule naming it; a NULL value fails any non-null bound, so a
    point whose rows all fail has no rows at all. The flag has no effect. Other points
    pass unchanged.
    """
    v, lo, hi = F.col("value"), F.col("rule_lo"), F.col("rule_hi")
    passes = (lo.isNull() | (v >= lo)) & (hi.isNull() | (v <= hi))
    return (
        series.join(explode_rules(rules), "point", "left")
        .where(F.col("listed").isNull() | passes)
        .select(*series.columns)
    )


def exclude_periods(
    series: DataFrame,
    periods: Sequence[tuple[str, str]] = OUTAGE_PERIODS,
    days: Sequence[str] = EXCLUDED_DAYS,
) -> DataFrame:
    """Drop rows whose date lies in any [start, end) period or on any excluded day.

    The periods are a short parameter list, so no join is needed. All their whole days are looked up as
    one set, which reads the date once: Spark moves the filter below a preceding aggregate, where
    every mention of the date would compute the bucket of each reading again.
    """
    d, whole, edges = F.col("date"), {datetime.date.fromisoformat(day) for day in days}, []
    for start, end in ((datetime.datetime.fromisoformat(s), datetime.datetime.fromisoformat(e)) for s, e in periods):
        first = start.date() + datetime.timedelta(days=start.time() > datetime.time.min)
        if first >= end.date():
            edges += [(start, end)]
            continue
        whole |= {first + datetime.timedelta(days=n) for n in range((end.date() - first).days)}
        bounds = [datetime.datetime.combine(day, datetime.time.min) for day in (first, end.date())]
        edges += [(s, e) for s, e in ((start, bounds[0]), (bounds[1], end)) if s < e]
    hits = [F.to_date(d).isin(sorted(whole))] if whole else []
    hits += [(d >= _ts(str(s))) & (d < _ts(str(e))) for s, e in edges]
    return series.where(~functools.reduce(operator.or_, hits)) if hits else series


def exclude_listed_periods(series: DataFrame, periods: DataFrame) -> DataFrame:
    """Drop rows whose date lies in any period of a table with start_at and end_at (exclusive).

    For lists too long for :func:`exclude_periods`. Every period is dealt to the days it touches, so rows
    meet only those of their own day. Periods may overlap; one with a missing or reversed end holds nothing.
    """
    known = periods.where(F.col("start_at") < F.col("end_at")).select("start_at", "end_at")
    last = F.to_date(F.col("end_at") - F.expr("INTERVAL 1 MICROSECOND"))
    daily = known.withColumn("_day", F.explode(F.sequence(F.to_date("start_at"), last)))
    rows = series.withColumn("_day", F.to_date("date"))
    inside = (rows["_day"] == daily["_day"]) & (rows["date"] >= daily["start_at"]) & (rows["date"] < daily["end_at"])
    return rows.join(daily, inside, "left_anti").select(*series.columns)
