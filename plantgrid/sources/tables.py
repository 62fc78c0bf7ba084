"""Loading the plant's tables from a folder of Parquet files.

Each table is one Parquet dataset ``<folder>/<name>.parquet``. Reads are lazy, so
column pruning and filters reach the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

READINGS = "sensor_readings"
EXPORT_LINES = "export_lines"
LAB_RESULTS = "lab_results"
CATALOG = "feature_catalog"
BOUNDS = "sensor_bounds"
RANGE_RULES = "range_rules"
SKIP_LIST = "skip_list"
CONTINUOUS = "continuous_readings"

# The six lab measures, as lab_results names its columns.
LAB_MEASURES = (
    "moisture",
    "ash",
    "volatiles",
    "net_calorific",
    "flyash_combustible",
    "slag_combustible",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of the folder, as stored."""
    return spark.read.parquet(table_path(folder, name))


def readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, READINGS)


def export_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, EXPORT_LINES)


def lab_results(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LAB_RESULTS)


def catalog(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CATALOG)


def bounds(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, BOUNDS)


def range_rules(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, RANGE_RULES)


def skip_list(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, SKIP_LIST)


@dataclass(frozen=True)
class PlantTables:
    """What the feature-table run reads, wherever it comes from; ``name`` tells one source from another."""

    name: str
    readings: DataFrame
    lab_results: DataFrame
    catalog: DataFrame
    bounds: DataFrame
    range_rules: DataFrame


def plant_tables(spark: SparkSession, folder: str, readings_table: str = READINGS) -> PlantTables:
    """The run's inputs from a folder of Parquet tables; ``readings_table`` names the readings to use."""
    return PlantTables(
        name=table_path(folder, readings_table),
        readings=read_table(spark, folder, readings_table),
        lab_results=lab_results(spark, folder),
        catalog=catalog(spark, folder),
        bounds=bounds(spark, folder),
        range_rules=range_rules(spark, folder),
    )
