"""Scalar column expressions.

All of them are built-in Spark expressions, so they stay inside whole-stage codegen.
Timestamps are plant wall-clock time without a zone (TIMESTAMP_NTZ); epoch arithmetic
reads them as UTC, independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str



def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: ColumnOrName) -> Column:
    """NaN becomes NULL, so every later comparison and aggregate treats it as missing."""
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def round_half_even(c: ColumnOrName, places: int = 4) -> Column:
    """Round a double half-to-even on its scaled value, the way NumPy rounds."""
    scale = float(10**places)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def epoch_seconds(c: ColumnOrName) -> Column:
    """Whole seconds since 1970-01-01 00:00:00, reading the wall-clock time as UTC.

    One difference instead of a sum over day, hour, minute and second: filters repeat this expression
    wherever they mention a bucket, and long ones are no longer compiled. It counts from the
    year 1, so that fractions are cut off downwards before 1970 too.
    """
    since = _col(c).cast("timestamp_ntz") - F.lit("0001-01-01 00:00:00").cast("timestamp_ntz")
    return since.cast("interval second").cast("long") - F.lit(62_135_596_800)


def epoch_micros(c: ColumnOrName) -> Column:
    """Microseconds since 1970-01-01 00:00:00, reading the wall-clock time as UTC."""
    c = _col(c).cast("timestamp_ntz")
    whole = (
        F.unix_date(F.to_date(c)).cast("long") * F.lit(86_400)
        + F.hour(c) * F.lit(3_600)
        + F.minute(c) * F.lit(60)
    ) * F.lit(1_000_000)
    return whole + (F.extract(F.lit("SECOND"), c) * F.lit(1_000_000)).cast("long")


def seconds_to_timestamp(c: ColumnOrName) -> Column:
    """Inverse of epoch_seconds: a TIMESTAMP_NTZ holding that wall-clock time."""
    return F.timestamp_add("SECOND", _col(c), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def bucket_start(c: ColumnOrName, step: int) -> Column:
    """Start of the step-second bucket holding the time, counted from 1970-01-01 00:00:00."""
    s = epoch_seconds(c)
    return seconds_to_timestamp(s - F.pmod(s, F.lit(step)))


def day_of(c: ColumnOrName) -> Column:
    """Calendar day of a wall-clock time."""
    return F.to_date(_col(c))


def point_from_file_name(c: ColumnOrName, marker: str = "_20") -> Column:
    """Point tag of an export file: text before the first marker, '-' and '/' turned into '_'."""
    return F.translate(F.substring_index(_col(c), marker, 1), "-/", "__")
