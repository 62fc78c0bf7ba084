"""Coal lab assays as readings and as sparse lab features.

The catalog lists each lab measure as a feature whose member tag starts with ``LAB.``
and whose name is a lab_results column. Lab results reach the feature table by two
routes: as ordinary readings (bucketed and filled like any sensor), or as sparse lab
features that keep their own sample times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantgrid.functions import nan_to_null
from plantgrid.sources.tables import LAB_MEASURES

LAB_PREFIX = "LAB."


def lab_catalog(catalog: DataFrame, measures: tuple[str, ...] = LAB_MEASURES) -> DataFrame:
    """Catalog rows of lab features: kks starts with ``LAB.`` and chn is a lab measure."""
    return catalog.where(
        F.col("kks").startswith(LAB_PREFIX) & F.col("chn").isin(list(measures))
    ).select(F.col("id").alias("feature_id"), F.col("chn").alias("measure"), F.col("kks").alias("point"))


def _long_lab(lab: DataFrame, measures: tuple[str, ...]) -> DataFrame:
    present = [m for m in measures if m in lab.columns]
    return lab.unpivot("sampled_at", present, "measure", "value")


def lab_readings(
    lab: DataFrame, catalog: DataFrame, measures: tuple[str, ...] = LAB_MEASURES
) -> DataFrame:
    """Each lab measure of each sample as a reading of its catalog lab point.

    status is the text '0' and row_number is NULL, the shape of converted readings.
    Repeated samples give repeated rows and values are kept as they are.
    """
    feats = lab_catalog(catalog, measures)
    return (
        _long_lab(lab, measures)
        .join(feats, "measure")
        .select(
            "point",
            F.lit(None).cast("bigint").alias("row_number"),
            F.col("sampled_at").alias("date"),
            F.col("value").cast("double").alias("value"),
            F.lit("0").alias("status"),
        )
    )


def lab_feature_series(
    lab: DataFrame, catalog: DataFrame, measures: tuple[str, ...] = LAB_MEASURES
) -> DataFrame:
    """Sparse series of each lab feature: the mean of a sample time's non-null values."""
    feats = lab_catalog(catalog, measures)
    return (
        _long_lab(lab, measures)
        .withColumn("value", nan_to_null(F.col("value").cast("double")))
        .where(F.col("value").isNotNull())
        .join(feats, "measure")
        .groupBy(F.col("measure").alias("feature"), F.col("sampled_at").alias("date"))
        .agg(F.avg("value").alias("value"))
    )
