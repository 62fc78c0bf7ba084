"""The plant's raw files: split CSV exports, lab results and metadata.

A project folder holds ``exports/`` with the raw export files, and ``lab_results.csv``,
``feature_catalog.csv``, ``sensor_bounds.csv`` and ``range_rules.csv``, each a file or a folder of part
files with a header. Commas separate fields, single spaces those of the range rules, whose names are
comma-separated lists of points. An empty field is missing: an open bound, or a feature without members.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantgrid.sources import exports, sinks, tables

EXPORTS = "exports"
DATE_FORMAT = "yyyy-MM-dd HH:mm:ss"
SCHEMAS = {
    tables.LAB_RESULTS: "sampled_at timestamp_ntz, " + ", ".join(f"{m} double" for m in tables.LAB_MEASURES),
    tables.CATALOG: "id int, tpp string, interface string, chn string, min double, max double, mean double, std double, kks string",
    tables.BOUNDS: "name string, min double, max double",
    tables.RANGE_RULES: "name string, min double, max double, flag string",
}
SEPARATORS = {tables.RANGE_RULES: " "}


def read_table_file(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One of the small tables, with its fixed columns and types."""
    options = {"sep": SEPARATORS.get(name, ","), "timestampNTZFormat": DATE_FORMAT}
    return sinks.read_csv(spark, f"{folder.rstrip('/')}/{name}.csv", SCHEMAS[name], **options)


def project_files(spark: SparkSession, folder: str) -> tables.PlantTables:
    """The feature-table run's inputs from a project folder of raw files."""
    return tables.PlantTables(
        name=folder,
        readings=exports.convert_lines(exports.read_export_folder(spark, f"{folder.rstrip('/')}/{EXPORTS}")),
        lab_results=read_table_file(spark, folder, tables.LAB_RESULTS),
        catalog=read_table_file(spark, folder, tables.CATALOG),
        bounds=read_table_file(spark, folder, tables.BOUNDS),
        range_rules=read_table_file(spark, folder, tables.RANGE_RULES),
    )


def read_point_list(spark: SparkSession, path: str) -> list[str]:
    """The points named by a list's second column, in file order (one small CSV file)."""
    return [r.point for r in sinks.read_csv(spark, path, "name string, point string").collect() if r.point]
