"""Results of micro-batches that later ones revise.

Every micro-batch writes rows for the keys it changes to one Parquet table, as a partition of its own. They
are either the keys' new values, of which readers take the latest, or what the micro-batch adds
to them (a sum and a count, say), which readers put together. The second needs no state between
micro-batches, however many keys there are. A micro-batch repeated after a restart replaces its own rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantgrid.sources import sinks


def append_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write a micro-batch's rows to the table, in place of those of an earlier attempt."""
    rows = df.withColumn("batch", F.lit(batch_id).cast("long"))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(table)


def read_batches(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """All rows appended so far, with the number of their micro-batch in ``batch``."""
    return sinks.stored(spark, table, f"{schema}, batch bigint")


def latest(
    spark: SparkSession, table: str, schema: str, keys: Sequence[str], combined: Mapping[str, str] | None = None
) -> DataFrame:
    """The current row of every key: that of the latest micro-batch that had one.

    With ``combined``, the rows are what each micro-batch adds, and it gives the aggregate behind each column.
    """
    rows = read_batches(spark, table, schema)
    if combined:
        return rows.groupBy(*keys).agg(*[F.expr(how).alias(column) for column, how in combined.items()])
    values = [c for c in rows.columns if c not in (*keys, "batch")]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("newest"))
    return newest.select(*keys, *[f"newest.{c}" for c in values])
