"""k-means over whole-number vectors, in Spark's own expressions.

Components are scaled and rounded down to whole numbers, so sums and distances are exact and the
result is the same however the rows are split. The centroids enter each round's plan as a literal; a
row's distances to all of them are one expression, and the least (distance, number) is its
cluster. New centroids are column sums, added up on every executor before anything is shuffled, so
a cluster may hold any share of the rows. Only centroids and totals, a row each, reach the driver.

Vectors that are null, of another length, or hold null or non-finite components are left out.
Repeated rows count each on their own. With fewer vectors than clusters there are as many
centroids as vectors. A distance beyond 64 bits stops the run with Spark's overflow error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantgrid.llm.texts import written


def whole_vectors(vectors: DataFrame, components: int = 64, scale: int = 256) -> DataFrame:
    """vec_id, ``v``, the components times ``scale`` rounded down, and ``square``, the sum of their squares."""
    finite = "forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"
    whole = vectors.where(f"size(embedding) = {components} AND {finite}").select(
        "vec_id", F.expr(f"transform(embedding, x -> floor(double(x) * {scale}))").alias("v")
    )
    return whole.withColumn("square", F.expr("aggregate(v, 0L, (sum, x) -> sum + x * x)"))


def nearest(centroids: list[list[int]]) -> Column:
    """The struct (distance, cluster) of the nearest centroid; ties go to the smaller number."""
    # Spark folds each cast into one literal array, which plans faster than a literal for every component
    literal = ", ".join(f"CAST(split('{','.join(map(str, centroid))}', ',') AS ARRAY<BIGINT>)" for centroid in centroids)
    length = ", ".join(f"{sum(x * x for x in centroid)}L" for centroid in centroids)
    # |v - c|^2 = |v|^2 + |c|^2 - 2 vc takes one product per component and is as exact
    product = "aggregate(zip_with(v, centroid, (x, y) -> x * y), 0L, (sum, xy) -> sum + xy)"
    distance = f"square + array({length})[i] - 2 * {product}"
    return F.expr(f"array_min(transform(array({literal}), (centroid, i) -> struct({distance} AS distance, i AS cluster)))")


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> list[list[int]]:
    """The vectors whose ids come first in the order of a seeded hash."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    return [row.v for row in vectors.orderBy(order.asc_nulls_last(), "v").limit(clusters).select("v").collect()]


def moved(vectors: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Every centroid at the mean of its vectors, rounded down; empty ones stay."""
    sums = [F.expr(f"sum(v[{i}])") for i in range(len(centroids[0]))]
    placed = vectors.select(nearest(centroids)["cluster"].alias("cluster"), "v")
    found = placed.groupBy("cluster").agg(F.count("*").alias("rows"), *sums).collect()
    means = {row.cluster: [total // row.rows for total in row[2:]] for row in found}
    return [means.get(i, centroid) for i, centroid in enumerate(centroids)]


def cluster_vectors(
    vectors: DataFrame, clusters: int = 40, rounds: int = 5, seed: int = 2, components: int = 64, scale: int = 256
) -> tuple[DataFrame, DataFrame]:
    """The vectors as (vec_id, cluster, distance), and the clusters as (cluster, centroid, rows, inertia).

    ``distance`` is squared; ``inertia`` is its sum over a cluster.
    """
    whole = written(whole_vectors(vectors, components, scale), "whole-vectors")
    spark, centroids = vectors.sparkSession, first_centroids(whole, clusters, seed)
    if not centroids:
        return spark.createDataFrame([], "vec_id bigint, cluster int, distance bigint"), spark.createDataFrame(
            [], "cluster int, centroid array<bigint>, rows bigint, inertia bigint"
        )
    for _ in range(rounds):
        centroids = moved(whole, centroids)
    placed = written(whole.select("vec_id", nearest(centroids).alias("nearest")), "clustered-vectors")
    placed = placed.select("vec_id", "nearest.cluster", "nearest.distance")
    totals = {row.cluster: row for row in placed.groupBy("cluster").agg(F.count("*").alias("rows"), F.sum("distance").alias("inertia")).collect()}
    rows = [(i, c, totals[i].rows, totals[i].inertia) if i in totals else (i, c, 0, 0) for i, c in enumerate(centroids)]
    return placed, spark.createDataFrame(rows, "cluster int, centroid array<bigint>, rows bigint, inertia bigint")
