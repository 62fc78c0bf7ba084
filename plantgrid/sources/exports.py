"""Split CSV exports: from raw lines to typed readings.

An export file is named ``<tag>_<yyyyMMddHHmmss>-<yyyyMMddHHmmss>.csv`` and holds lines
``row_number,date,value,status``. Files whose name has no ``_`` are not exports (notes,
manifests) and are skipped. Lines are cleaned (trailing CR, leading byte-order mark,
surrounding spaces), split on commas, and each field is typed; a field that is missing,
empty or doesn't parse becomes NULL. The same checks, in a fixed order, give the reason a
line is quarantined.

Everything is a column expression over the line, so conversion is one narrow map over
the export lines with no shuffle, whatever the number of files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantgrid.functions import point_from_file_name

# Text formats the export fields must follow.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
HEADER_FIRST_FIELD = "row_number"

# Reasons a line is quarantined, in the order they are checked.
REASONS = ("fields", "row_number", "date", "value")

READINGS_COLUMNS = ["file_name", "line_no", "point", "row_number", "date", "value", "status"]


def is_export_file(file_name: Column) -> Column:
    return F.instr(file_name, "_") > 0


def clean_line(line: Column) -> Column:
    """Strip a trailing CR, then a leading byte-order mark, then surrounding spaces.

    Hardly any line has the first two, so plain searches spare the others the patterns.
    """
    no_cr = F.when(F.contains(line, F.lit("\r")), F.regexp_replace(line, "\r$", "")).otherwise(line)
    no_bom = F.when(F.startswith(no_cr, F.lit("\ufeff")), F.regexp_replace(no_cr, "^\\x{FEFF}", "")).otherwise(no_cr)
    return F.trim(no_bom)


def _field(fields: Column, i: int) -> Column:
    """A split line's field, trimmed here since Spark doesn't compile a function over the whole array."""
    return F.trim(F.try_element_at(fields, F.lit(i + 1)))


def parse_row_number(text: Column) -> Column:
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def parse_date(text: Column) -> Column:
    return F.when(text.rlike(DATE_PATTERN), text.try_cast("timestamp_ntz"))


def parse_value(text: Column) -> Column:
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def parse_status(text: Column) -> Column:
    return F.when(text != "", text)


def _prepared(lines: DataFrame) -> DataFrame:
    """Export lines of export files, cleaned and split; empty and header lines dropped.

    As an exploded column the fields are split once per line; otherwise Spark splits it again for every
    column and filter that mentions one of them.
    """
    return (
        lines.where(is_export_file(F.col("file_name")))
        .withColumn("_clean", clean_line(F.col("line")))
        .where(F.col("_clean") != "")
        .withColumn("_fields", F.explode(F.array(F.split("_clean", ",", -1))))
        .where(_field(F.col("_fields"), 0) != HEADER_FIRST_FIELD)
    )


def convert_lines(lines: DataFrame, marker: str = "_20") -> DataFrame:
    """Typed readings from export lines: one row per data line, nothing removed or sorted.

    Lines numbered within their file (``line_no``) keep their number.
    """
    f = F.col("_fields")
    return _prepared(lines).select(
        *[c for c in ("file_name", "line_no") if c in lines.columns],
        point_from_file_name(F.col("file_name"), marker).alias("point"),
        parse_row_number(_field(f, 0)).alias("row_number"),
        parse_date(_field(f, 1)).alias("date"),
        parse_value(_field(f, 2)).alias("value"),
        parse_status(_field(f, 3)).alias("status"),
    )


def line_problem(fields: Column) -> Column:
    """The first failing check of a split line, or NULL when the line is good."""
    rn, dt, val = _field(fields, 0), _field(fields, 1), _field(fields, 2)
    return (
        F.when(F.size(fields) != 4, F.lit("fields"))
        .when((rn != "") & ~rn.rlike(INTEGER_PATTERN), F.lit("row_number"))
        .when(parse_date(dt).isNull(), F.lit("date"))
        .when((val != "") & ~val.rlike(DECIMAL_PATTERN), F.lit("value"))
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Data lines of export files with ``reason`` set for bad lines and NULL for good ones."""
    return _prepared(lines).withColumn("reason", line_problem(F.col("_fields")))


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """Bad lines with their original text and the first reason they fail."""
    return (
        classify_lines(lines)
        .where(F.col("reason").isNotNull())
        .select("file_name", "line_no", "line", "reason")
    )


def good_lines(lines: DataFrame) -> DataFrame:
    """Lines that pass every check, in the export-lines shape, for conversion."""
    return classify_lines(lines).where(F.col("reason").isNull()).select("file_name", "line_no", "line")


def file_points(lines: DataFrame, marker: str = "_20") -> DataFrame:
    """One row per export file name with the point tag its name carries."""
    return (
        lines.select("file_name")
        .where(is_export_file(F.col("file_name")))
        .distinct()
        .select("file_name", point_from_file_name(F.col("file_name"), marker).alias("point"))
    )


def read_export_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The raw export files of a folder as lines with their file name, in no order.

    Files without ``_`` in the name are left out. Only a newline ends a line, so a carriage return
    stays with its line for the conversion to strip, and quotation marks are plain text.
    """
    lines = spark.read.option("lineSep", "\n").option("pathGlobFilter", "*_*").text(folder)
    # Spark gives the name as part of a URL, in which a plus sign stands for itself; few names need decoding
    given = F.col("_metadata.file_name")
    name = F.when(F.contains(given, F.lit("%")), F.url_decode(F.replace(given, F.lit("+"), F.lit("%2B")))).otherwise(given)
    return lines.select(name.alias("file_name"), F.col("value").alias("line"))
