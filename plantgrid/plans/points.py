"""The table of chosen points: their resampled series side by side, without fusion or filling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantgrid.functions import round_half_even
from plantgrid.operators.align import align
from plantgrid.sources import sinks


def write_points(series: DataFrame, points: Sequence[str], target: str) -> DataFrame:
    """Write ``points`` in their order, then date, on the first one's times; repeated names count once.

    Values are rounded to four places. ``target`` gets the table as Parquet and as CSV by date.
    """
    points = list(dict.fromkeys(points))
    wide = align(series.where(F.col("point").isin(points)), points, points[0], key="point")
    rounded = wide.select(*[round_half_even(F.col(f"`{p}`")).alias(p) for p in points], "date")
    sinks.write_parquet(rounded, f"{target}/points.parquet")
    sinks.write_csv(rounded, f"{target}/points.csv", sort_by=["date"])
    return sinks.read_parquet(series.sparkSession, f"{target}/points.parquet", rounded.schema)
