"""Shifts over time: values that change between deliveries, and a fitted line that stops holding."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantgrid.functions import nan_to_null
from plantgrid.operators.derive import FEEDS, LOAD

CELLS = 256
STRIDE = 16


def _value_counts(readings: DataFrame) -> DataFrame:
    """How often each value stands in each point's deliveries, a delivery being a calendar month of load times."""
    values = readings.select("point", F.trunc("loaded_at", "month").alias("delivery"), nan_to_null("value").alias("value"))
    return values.where("delivery IS NOT NULL AND value IS NOT NULL").groupBy("point", "delivery", "value").agg(F.count("*").alias("n"))


def _with_cells(counts: DataFrame) -> DataFrame:
    """Add ``cell``, how many of its point's cuts lie below a value.

    Every 16th cut is compared first, then only those up to the next: few comparisons, which Spark compiles,
    instead of a search through the whole array for every value.
    """
    places = [i / CELLS for i in range(1, CELLS)]
    cuts = counts.groupBy("point").agg(F.percentile_approx("value", places, 10 * CELLS).alias("cuts"))
    below = lambda place: F.when(F.get("q.cuts", place) < F.col("c.value"), 1).otherwise(0)
    joined = counts.alias("c").join(F.broadcast(cuts).alias("q"), F.col("c.point").eqNullSafe(F.col("q.point")))
    coarse = joined.select("c.*", "q.cuts", (sum(below(F.lit(i)) for i in range(STRIDE - 1, CELLS - 1, STRIDE)) * STRIDE).alias("from"))
    fine = lambda place: F.when(F.get("cuts", place) < F.col("value"), 1).otherwise(0)
    return coarse.select(*counts.columns, (F.col("from") + sum(fine(F.col("from") + i) for i in range(STRIDE - 1))).alias("cell"))


def delivery_drift(readings: DataFrame) -> DataFrame:
    """Compare each point's values with those of its delivery before: medians, and the distance of the distributions.

    The distance is the greatest difference between the two shares of values up to any number: 0 for equal
    distributions, 1 for no overlap. A point's first delivery has no row; missing values don't count.

    Both distributions come from running counts over the values in order. A point's values are cut into cells
    at sketched quantiles, which need not be exact: the cells only split the work, so that no task
    orders a whole point.
    """
    counts = _value_counts(readings)
    by_month = Window.partitionBy("point").orderBy("delivery")
    months = counts.groupBy("point", "delivery").agg(F.sum("n").alias("rows"))
    pairs = months.select(
        "point",
        "delivery",
        "rows",
        F.lag("delivery").over(by_month).alias("previous"),
        F.lag("rows").over(by_month).alias("previous_rows"),
    ).where("previous IS NOT NULL")

    # every delivery's counts serve twice: in its own comparison, and as the one before in the next
    p, c = pairs.alias("p"), _with_cells(counts).alias("c")
    same_point = F.col("p.point").eqNullSafe(F.col("c.point"))
    sides = F.explode(F.array(F.struct("p.*", F.col("delivery").alias("month")), F.struct("p.*", F.col("previous").alias("month"))))
    p = p.select(sides.alias("side")).select("side.*").alias("p")
    both = c.join(F.broadcast(p), same_point & (F.col("p.month") == F.col("c.delivery")))
    own = F.col("p.month") == F.col("p.delivery")
    merged = both.groupBy(
        "p.point", "p.delivery", "p.previous", "p.rows", "p.previous_rows", "c.value", "c.cell"
    ).agg(F.sum(F.when(own, F.col("c.n")).otherwise(0)).alias("now"), F.sum(F.when(own, 0).otherwise(F.col("c.n"))).alias("then"))

    pair = ["point", "delivery"]
    up_to = Window.partitionBy(*pair).orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    before = merged.groupBy(*pair, "cell").agg(F.sum("now").alias("now"), F.sum("then").alias("then")).select(
        *pair, "cell", *[F.coalesce(F.sum(side).over(up_to), F.lit(0)).alias(f"{side}_before") for side in ("now", "then")]
    )
    m, b = merged.alias("m"), before.alias("b")
    same_cell = F.col("m.point").eqNullSafe(F.col("b.point")) & (F.col("m.delivery") == F.col("b.delivery")) & (F.col("m.cell") == F.col("b.cell"))
    in_cell = Window.partitionBy(*pair, "cell").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = m.join(b, same_cell).select("m.*", "now_before", "then_before").select(
        *pair, "previous", "rows", "previous_rows", "value",
        (F.col("now_before") + F.sum("now").over(in_cell)).alias("now"),
        (F.col("then_before") + F.sum("then").over(in_cell)).alias("then"),
    )
    return running.groupBy(*pair, "previous", "rows", "previous_rows").agg(
        F.min(F.when(2 * F.col("now") >= F.col("rows"), F.col("value"))).alias("median"),
        F.min(F.when(2 * F.col("then") >= F.col("previous_rows"), F.col("value"))).alias("previous_median"),
        F.max(F.abs(F.col("now") / F.col("rows") - F.col("then") / F.col("previous_rows"))).alias("distance"),
    ).select("point", "delivery", "previous", "rows", "previous_rows", "median", "previous_median", "distance")


def backtest_feed_line(series: DataFrame, days: int = 7) -> DataFrame:
    """Test the line of total feed on unit load on each day, fitted to the ``days`` calendar days before it.

    ``series`` are gridded feature series; the times at which the load and all feeds have a value count.
    bias and rmse are those of feed minus line over the day. Without two different loads
    in the days before there is no line, and its columns are NULL.
    """
    value = lambda feature: F.max(F.when(F.col("feature") == feature, F.col("value")))
    feeds = sum((value(feed) for feed in FEEDS[1:]), value(FEEDS[0]))
    times = series.where(F.col("feature").isin([LOAD, *FEEDS])).groupBy("date").agg(value(LOAD).alias("x"), feeds.alias("y"))
    times = times.where("x IS NOT NULL AND y IS NOT NULL").select(F.to_date("date").alias("day"), "x", "y")
    later = F.explode(F.sequence(F.date_add("day", 1), F.date_add("day", days))).alias("day")
    two_loads = F.min("x") < F.max("x")
    lines = times.select(later, "x", "y").groupBy("day").agg(
        F.count("*").alias("fitted_rows"),
        F.when(two_loads, F.regr_slope("y", "x")).alias("slope"),
        F.when(two_loads, F.regr_intercept("y", "x")).alias("intercept"),
    )
    error = F.col("y") - (F.col("slope") * F.col("x") + F.col("intercept"))
    tested = times.join(lines, "day", "left").groupBy("day", "fitted_rows", "slope", "intercept").agg(
        F.count("*").alias("rows"), F.avg(error).alias("bias"), F.sqrt(F.avg(error * error)).alias("rmse")
    )
    return tested.select(
        "day",
        F.coalesce("fitted_rows", F.lit(0)).alias("fitted_rows"),
        "rows",
        "slope",
        "intercept",
        "bias",
        F.greatest("rmse", F.abs("bias")).alias("rmse"),  # equal errors may round to less than their mean
    )
