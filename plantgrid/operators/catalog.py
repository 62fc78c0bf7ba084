"""The feature catalog: member points, fusion methods, skip list and consistency checks.

The catalog has one row per feature of the wide table, in output order. ``kks`` lists
the feature's member points separated by single spaces; NULL marks a derived feature.
The member count decides how redundant sensors are combined. All catalog tables are
metadata (one row per feature or point), so they are small, and Spark chooses how to join them.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantgrid.sources.lab import LAB_PREFIX

_log = logging.getLogger(__name__)

ANCHOR_ID = 0
# Features computed by derivation rather than read from sensors, and the epoch column.
DERIVED = ("extra_coal", "ratio_a", "ratio_b", "ratio_c", "ratio_d", "ratio_e", "ratio_f", "date")


def method_for(members):
    """Fusion method implied by a member count."""
    return (
        F.when(members == 1, F.lit("identity"))
        .when(members == 2, F.lit("mean"))
        .when(members == 3, F.lit("median"))
        .when(members >= 4, F.lit("trimmed_mean"))
    )


def catalog_points(catalog: DataFrame) -> DataFrame:
    """One row per element of each feature's kks, empty elements and repeats kept."""
    parts = F.split(F.col("kks"), " ", -1)
    return (
        catalog.where(F.col("kks").isNotNull())
        .select(
            F.col("id").alias("feature_id"),
            F.col("chn").alias("feature"),
            F.posexplode(parts).alias("position", "point"),
            F.size(parts).alias("members"),
            F.col("kks").startswith(LAB_PREFIX).alias("lab"),
        )
        .withColumn("method", method_for(F.col("members")))
        .select("feature_id", "feature", "position", "point", "members", "method", "lab")
    )


def sensor_members(catalog: DataFrame) -> DataFrame:
    """Distinct (feature, point) pairs of sensor features, with the declared member count."""
    return (
        catalog_points(catalog)
        .where(~F.col("lab") & (F.col("point") != ""))
        .select("feature_id", "feature", "point", "members")
        .distinct()
    )


def apply_skip_list(catalog: DataFrame, skip: DataFrame) -> DataFrame:
    """Catalog features (id, chn) not named by any skip-list row."""
    names = skip.select(F.col("chn_name").alias("chn")).distinct()
    return catalog.join(names, "chn", "left_anti").select("id", "chn")


def check_boundary(catalog: DataFrame, bounds: DataFrame) -> DataFrame:
    """Features with two or more members whose members' bounds disagree.

    A member's bounds come from its exact-name rows (lowest min, highest max); a member
    with no row has NULL bounds, and NULL differs from every number.
    """
    from plantgrid.operators.bounds import point_bounds

    members = catalog_points(catalog).where(F.col("members") >= 2)
    joined = members.join(point_bounds(bounds), "point", "left")

    def differs(c):
        return (F.count_distinct(c) + F.max(F.col(c).isNull().cast("int"))) > 1

    return (
        joined.groupBy("feature")
        .agg(
            F.first("members").alias("members"),
            differs("lo").alias("min_differs"),
            differs("hi").alias("max_differs"),
        )
        .where(F.col("min_differs") | F.col("max_differs"))
        .select("feature", F.col("members").cast("int"), "min_differs", "max_differs")
    )


def log_boundary_problems(problems: DataFrame) -> int:
    """Log one message per disagreement; the report holds at most one row per feature."""
    count = 0
    for row in problems.toLocalIterator():
        if row["min_differs"]:
            _log.error("min value is not unique for feature %s", row["feature"])
            count += 1
        if row["max_differs"]:
            _log.error("max value is not unique for feature %s", row["feature"])
            count += 1
    return count


def validate_catalog(catalog: DataFrame, bounds: DataFrame) -> DataFrame:
    """One row per problem: duplicate names, shared or unbounded members, empty members..."""
    pts = catalog_points(catalog)
    real = pts.where(F.col("point") != "")
    null_point = F.lit(None).cast("string")

    dup_chn = (
        catalog.groupBy("chn")
        .count()
        .where(F.col("count") > 1)
        .select(F.lit("duplicate_chn").alias("check"), F.col("chn").alias("feature"), null_point.alias("point"))
    )
    shared = (
        real.groupBy("point")
        .agg(F.count_distinct("feature").alias("n"), F.collect_set("feature").alias("features"))
        .where(F.col("n") > 1)
        .select(F.lit("shared_point").alias("check"), F.explode("features").alias("feature"), "point")
    )
    bound_rows = bounds.groupBy(F.col("name").alias("point")).agg(F.count(F.lit(1)).alias("n"))
    with_rows = real.join(bound_rows, "point", "left")
    no_bounds = with_rows.where(F.col("n").isNull() & ~F.col("point").startswith(LAB_PREFIX)).select(
        F.lit("no_bounds").alias("check"), "feature", "point"
    )
    dup_bounds = with_rows.where(F.col("n") > 1).select(
        F.lit("duplicate_bounds").alias("check"), "feature", "point"
    )
    empty = pts.where(F.col("point") == "").select(F.lit("empty_member").alias("check"), "feature", "point")
    no_members = catalog.where(F.col("kks").isNull() & ~F.col("chn").isin(list(DERIVED))).select(
        F.lit("no_members").alias("check"), F.col("chn").alias("feature"), null_point.alias("point")
    )
    return (
        dup_chn.unionByName(shared)
        .unionByName(no_bounds)
        .unionByName(dup_bounds)
        .unionByName(empty)
        .unionByName(no_members)
        .distinct()
    )


def missing_points(catalog: DataFrame, readings: DataFrame) -> DataFrame:
    """Sensor-feature members with no readings, and whether the whole feature has none."""
    members = (
        catalog_points(catalog).where(~F.col("lab")).select("feature", "point").distinct()
    )
    present = readings.select("point").distinct().withColumn("present", F.lit(True))
    joined = members.join(present, "point", "left").withColumn(
        "present", F.coalesce(F.col("present"), F.lit(False))
    )
    per_feature = joined.groupBy("feature").agg(F.bool_or("present").alias("any_present"))
    return (
        joined.where(~F.col("present"))
        .join(per_feature, "feature")
        .select("feature", "point", (~F.col("any_present")).alias("all_missing"))
    )


class MissingPointsError(RuntimeError):
    """Raised in strict mode when listed points have no data."""


def require_points(missing: DataFrame) -> None:
    """Strict mode: stop the run when any listed point or feature has no readings."""
    count = missing.count()
    if count:
        rows = missing.orderBy("feature", "point").limit(20).collect()
        listed = ", ".join(f"{r['feature']}:{r['point']}" for r in rows)
        more = f" and {count - len(rows)} more" if count > len(rows) else ""
        raise MissingPointsError(f"{count} points without readings: {listed}{more}")


def feature_names(catalog: DataFrame, sensor_only: bool = True) -> list[str]:
    """Feature names in catalog id order (metadata: one row per feature)."""
    df = catalog.where(F.col("kks").isNotNull()) if sensor_only else catalog
    return [r["chn"] for r in df.select("id", "chn").orderBy("id").collect()]


def features_without_data(catalog: DataFrame) -> list[str]:
    """Features that have neither member points nor a derivation."""
    rows = catalog.where(F.col("kks").isNull() & ~F.col("chn").isin(list(DERIVED)))
    return [r["chn"] for r in rows.select("chn").distinct().collect()]


def anchor_name(catalog: DataFrame) -> str:
    return catalog.where(F.col("id") == ANCHOR_ID).select("chn").first()["chn"]
