"""Writing stage outputs: Parquet tables, CSV twins and completion markers.

A Spark write commits its files only when the job finishes, and a marker written after
it records that the output is complete. Readers trust an output only when its marker
exists, so a stop in the middle of a write never exposes a partial table.
"""

from __future__ import annotations

import datetime
import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

#: Spark setting for the files that a task may write to at once, and how many it may have open.
WRITERS, OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters", 40


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly inside a folder; empty when it doesn't exist."""
    fs, hpath = _hadoop_path(spark, folder)
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file whole or not at all: under another name first, then renamed."""
    folder, name = path.rsplit("/", 1)
    fs, draft = _hadoop_path(spark, f"{folder}/.{name}.{uuid.uuid4().hex}")
    out = fs.create(draft, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    rename = getattr(hadoop, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    context = hadoop.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(fs.makeQualified(draft), fs.makeQualified(hadoop.Path(path)), options)


def read_text(spark: SparkSession, path: str) -> str:
    fs, hpath = _hadoop_path(spark, path)
    stream = fs.open(hpath)
    try:
        jvm = spark.sparkContext._jvm
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def write_marker(spark: SparkSession, path: str, payload: dict) -> None:
    write_text(spark, path, json.dumps(payload, sort_keys=True))


def read_marker(spark: SparkSession, path: str) -> dict | None:
    """The marker's content; None when there is none, or only an empty file."""
    text = read_text(spark, path) if path_exists(spark, path) else ""
    return json.loads(text) if text else None


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write a new Parquet table; with partition_by, one folder per partition value.

    Before a partitioned write the rows are rebalanced on the partition columns: files
    are written per partition value, and adaptive execution splits a hot value over
    several tasks and merges small ones, so one point never lands in a single task.
    """
    if partition_by:
        df = with_folders(df.hint("rebalance", *partition_by), partition_by)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*[f"in_{c}" for c in partition_by])
    writer.parquet(path)
    return path


def with_folders(df: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``in_<column>``, the text to name partition folders by.

    Folder names can't tell an empty text from NULL, so the column itself stays in the files.
    """
    return df.withColumns({f"in_{c}": F.concat(F.lit("_"), F.col(c)) for c in columns})


def read_parquet(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a table written here; with its schema, an empty table reads back as empty."""
    reader = spark.read
    if schema is None:
        return reader.parquet(path)
    return reader.schema(schema).parquet(path).select([f"`{c}`" for c in schema.fieldNames()])


def replace_partitions(df: DataFrame, path: str, *partitions: str, gathered: bool = False) -> None:
    """Overwrite exactly the partitions that ``df`` has rows for.

    Rows are shuffled to gather each partition in few tasks, unless they are ``gathered`` like that already.
    Those are written without sorting them first: a task keeps the files of several partitions open.
    """
    spark = df.sparkSession
    rows, before = df if gathered else df.hint("rebalance", *partitions), spark.conf.get(WRITERS)
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "zstd")
    if gathered:
        spark.conf.set(WRITERS, OPEN_FILES)
    try:
        writer.partitionBy(*partitions).parquet(path)
    finally:
        spark.conf.set(WRITERS, before)


def stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table of a store; empty before its first write."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def stored_days(spark: SparkSession, path: str, schema: str, days: Sequence[datetime.date]) -> DataFrame:
    """The given days of a table with one partition per ``day``; other folders aren't even listed.

    The table must hold at least one of them.
    """
    folders = ",".join(str(day) for day in days)
    return spark.read.schema(schema).option("basePath", path).parquet(f"{path}/day={{{folders}}}")


def days_with(spark: SparkSession, path: str, partition: str) -> list[datetime.date]:
    """The days of such a table that hold the given inner partition, as its folder is named."""
    fs, pattern = _hadoop_path(spark, f"{path}/day=*/{partition}")
    found = fs.globStatus(pattern) or []
    return sorted(datetime.date.fromisoformat(str(s.getPath().getParent().getName()).removeprefix("day=")) for s in found)


def with_every_day(df: DataFrame, days: list[datetime.date]) -> DataFrame:
    """``df`` with an empty row for each day, so that a day left without rows is overwritten too."""
    each = F.explode(F.array(*[F.lit(day) for day in days]).cast("array<date>"))
    empty = df.sparkSession.range(0, 1, 1, 1).select(each.alias("day"))
    return df.unionByName(empty, allowMissingColumns=True)


def finished_writes(spark: SparkSession, folder: str) -> list[str]:
    """The tables inside a folder that were written to the end; Spark adds ``_SUCCESS`` last."""
    paths = [f"{folder}/{name}" for name in list_names(spark, folder)]
    return [path for path in paths if path_exists(spark, f"{path}/_SUCCESS")]


def read_partitions(spark: SparkSession, path: str, schema: StructType, column: str, values: Sequence[str | None]) -> DataFrame:
    """The rows with the given values of a partition column; only their folders are read."""
    folder = f"in_{column}"
    df = spark.read.schema(StructType([*schema.fields, StructField(folder, StringType())])).parquet(path)
    wanted = F.col(folder).isin([f"_{v}" for v in values if v is not None])
    if None in values:
        wanted = wanted | F.col(folder).isNull()
    return df.where(wanted).select([f"`{c}`" for c in schema.fieldNames()])


def write_csv(df: DataFrame, path: str, sort_by: list[str] | None = None) -> str:
    """A CSV twin with a header; with sort_by the files are range-partitioned and sorted,
    so reading the part files in name order gives the rows in that order."""
    if sort_by:
        df = df.repartitionByRange(*sort_by).sortWithinPartitions(*sort_by)
    _csv_writer(df).csv(path)
    return path


def _csv_writer(df: DataFrame):
    """Texts keep their outer spaces."""
    options = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    return df.write.mode("errorifexists").options(**options)


def write_single_csv(df: DataFrame, path: str) -> str:
    """One CSV file with a header, for small reports such as per-point statistics."""
    _csv_writer(df.repartition(1)).csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema, **options) -> DataFrame:
    """Read a CSV with a header and the given columns; an empty text ("") stays apart from a missing one."""
    empty = "\u0001"
    df = spark.read.options(header=True, emptyValue=empty, **options).schema(schema).csv(path)
    texts = [c for c, kind in df.dtypes if kind == "string"]
    return df.withColumns({c: F.when(F.col(c) == empty, "").otherwise(F.col(c)) for c in texts})
