"""Order-dependent operations that never put a whole series into one task.

A window partitioned by point alone sends every reading of a point to one task, and
one point can hold a third of all rows; a window over a wide table with no key runs in
a single task. Here every ordered operation works in two levels instead:

1. rows are split into time chunks (one day by default) and the window runs per
   (key, chunk), so a task holds at most one chunk of one key;
2. each chunk is reduced to a one-row summary (its last value, its sum, its row count),
   a window over the small summary table carries state from chunk to chunk, and the
   carry is joined back on (key, chunk), which the big side is already partitioned by.

The summary has one row per key and chunk, so its size follows the time span, not the
number of readings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantgrid.functions import epoch_seconds

CHUNK = "_chunk"
DAY_SECONDS = 86_400


def with_chunk(df: DataFrame, order: str, chunk_seconds: int = DAY_SECONDS) -> DataFrame:
    """Add the time chunk of each row: epoch seconds of ``order`` divided by the chunk length.

    A chunk column already present (kept by an earlier ordered operation with the same
    chunk length) is reused, so the next window runs on the same partitioning.
    """
    if CHUNK in df.columns:
        return df
    return df.withColumn(CHUNK, F.floor(epoch_seconds(F.col(order)) / F.lit(chunk_seconds)))


def _in_chunk(keys: Sequence[str], order: str) -> Window:
    return Window.partitionBy(*keys, CHUNK).orderBy(order)


def _over_chunks(keys: Sequence[str]):
    return Window.partitionBy(*keys).orderBy(CHUNK) if keys else Window.orderBy(CHUNK)


def _last_non_null(c: str, order: str) -> Column:
    return F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order)))


def _first_non_null(c: str, order: str) -> Column:
    return F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order)))


def forward_fill(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    columns: Sequence[str],
    backward: bool = True,
    chunk_seconds: int = DAY_SECONDS,
    keep_chunk: bool = False,
) -> DataFrame:
    """Carry the latest earlier non-null value forward in ``order`` within each key.

    With ``backward`` the leading gap then takes the key's earliest non-null value,
    which is what a backward fill after a forward fill does. A value is NULL only when
    its key has no non-null value at all. With ``keep_chunk`` the chunk column stays in
    the output for a following ordered operation.
    """
    keys, columns = list(keys), list(columns)
    data = with_chunk(df, order, chunk_seconds)
    w_run = _in_chunk(keys, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = data.select(
        *[c for c in data.columns if c not in columns],
        *[F.last(F.col(c), ignorenulls=True).over(w_run).alias(c) for c in columns],
    )
    summary = data.groupBy(*keys, CHUNK).agg(
        *[_last_non_null(c, order).alias(f"_last_{c}") for c in columns],
        *[_first_non_null(c, order).alias(f"_first_{c}") for c in columns],
    )
    before = _over_chunks(keys).rowsBetween(Window.unboundedPreceding, -1)
    whole = _over_chunks(keys).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    carries = summary.select(
        *keys,
        CHUNK,
        *[F.last(f"_last_{c}", ignorenulls=True).over(before).alias(f"_carry_{c}") for c in columns],
        *(
            [F.first(f"_first_{c}", ignorenulls=True).over(whole).alias(f"_lead_{c}") for c in columns]
            if backward
            else []
        ),
    )
    joined = local.join(carries, [*keys, CHUNK], "left")
    out = []
    for c in df.columns:
        if c in columns:
            parts = [F.col(c), F.col(f"_carry_{c}")] + ([F.col(f"_lead_{c}")] if backward else [])
            out.append(F.coalesce(*parts).alias(c))
        elif c != CHUNK:
            out.append(F.col(c))
    if keep_chunk:
        out.append(F.col(CHUNK))
    return joined.select(*out)


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    columns: Sequence[str],
    chunk_seconds: int = DAY_SECONDS,
) -> DataFrame:
    """Add ``prev_<c>`` for each column: its value on the previous row of the key in order.

    The first row of each key gets NULL. Rows must be unique on (keys, order).
    """
    keys, columns = list(keys), list(columns)
    data = with_chunk(df, order, chunk_seconds)
    w = _in_chunk(keys, order)
    local = data.select(
        "*",
        F.lag(order).over(w).alias("_prev_order"),
        *[F.lag(c).over(w).alias(f"_lag_{c}") for c in columns],
    )
    summary = data.groupBy(*keys, CHUNK).agg(
        *[F.max_by(F.col(c), F.col(order)).alias(f"_end_{c}") for c in columns]
    )
    carries = summary.select(
        *keys,
        CHUNK,
        *[F.lag(f"_end_{c}").over(_over_chunks(keys)).alias(f"_carry_{c}") for c in columns],
    )
    joined = local.join(carries, [*keys, CHUNK], "left")
    return joined.select(
        *df.columns,
        *[
            F.when(F.col("_prev_order").isNull(), F.col(f"_carry_{c}"))
            .otherwise(F.col(f"_lag_{c}"))
            .alias(f"prev_{c}")
            for c in columns
        ],
    )


def running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    columns: Sequence[str],
    chunk_seconds: int = DAY_SECONDS,
    suffix: str = "_cum",
) -> DataFrame:
    """Add ``<c><suffix>``: the sum of the column over all rows of the key up to this one.

    NULLs add nothing. Rows must be unique on (keys, order).
    """
    keys, columns = list(keys), list(columns)
    data = with_chunk(df, order, chunk_seconds)
    w_run = _in_chunk(keys, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = data.select(
        "*", *[F.sum(F.coalesce(F.col(c), F.lit(0))).over(w_run).alias(f"_loc_{c}") for c in columns]
    )
    summary = data.groupBy(*keys, CHUNK).agg(
        *[F.sum(F.coalesce(F.col(c), F.lit(0))).alias(f"_tot_{c}") for c in columns]
    )
    before = _over_chunks(keys).rowsBetween(Window.unboundedPreceding, -1)
    carries = summary.select(
        *keys,
        CHUNK,
        *[F.coalesce(F.sum(f"_tot_{c}").over(before), F.lit(0)).alias(f"_carry_{c}") for c in columns],
    )
    joined = local.join(carries, [*keys, CHUNK], "left")
    return joined.select(
        *df.columns,
        *[(F.col(f"_loc_{c}") + F.col(f"_carry_{c}")).alias(f"{c}{suffix}") for c in columns],
    )


def with_row_index(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    name: str = "row_index",
    chunk_seconds: int = DAY_SECONDS,
    total: str | None = None,
) -> DataFrame:
    """Add the 0-based position of each row within its key in order (rows unique on order).

    With ``total`` also add the key's row count under that name.
    """
    keys = list(keys)
    data = with_chunk(df, order, chunk_seconds)
    local = data.select("*", (F.row_number().over(_in_chunk(keys, order)) - 1).alias("_local"))
    summary = data.groupBy(*keys, CHUNK).agg(F.count(F.lit(1)).alias("_n"))
    before = _over_chunks(keys).rowsBetween(Window.unboundedPreceding, -1)
    whole = _over_chunks(keys).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    carries = summary.select(
        *keys,
        CHUNK,
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        *([F.sum("_n").over(whole).alias(total)] if total else []),
    )
    joined = local.join(carries, [*keys, CHUNK], "left")
    return joined.select(
        *df.columns,
        (F.col("_offset") + F.col("_local")).cast("long").alias(name),
        *([F.col(total).cast("long")] if total else []),
    )


def next_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    name: str = "next_order",
    chunk_seconds: int = DAY_SECONDS,
) -> DataFrame:
    """Add the ``order`` value of the next row of the key (NULL on the last row)."""
    keys = list(keys)
    data = with_chunk(df, order, chunk_seconds)
    local = data.select("*", F.lead(order).over(_in_chunk(keys, order)).alias("_lead"))
    summary = data.groupBy(*keys, CHUNK).agg(F.min(order).alias("_start"))
    carries = summary.select(
        *keys, CHUNK, F.lead("_start").over(_over_chunks(keys)).alias("_next_start")
    )
    joined = local.join(carries, [*keys, CHUNK], "left")
    cols = [c for c in df.columns if c != CHUNK]
    return joined.select(*cols, F.coalesce(F.col("_lead"), F.col("_next_start")).alias(name))


def latest_before(df: DataFrame, events: DataFrame, order: str = "date", value: str = "value") -> DataFrame:
    """Add ``value``: that of the latest event before each row's time, else of the earliest later one.

    ``events`` holds (order, value) with distinct times; one at a row's very time counts as later. NULL
    only if there is no event. This is an as-of join without a join on time: rows and events are put in
    one order and the events' values carried forward, chunk by chunk.
    """
    at = F.struct(F.col(order).alias("time"), F.col("_event"))
    rows = df.withColumns({"_event": F.lit(False), value: F.lit(None).cast(events.schema[value].dataType)})
    both = rows.unionByName(events.select(order, value).withColumn("_event", F.lit(True)), allowMissingColumns=True)
    both = with_chunk(both, order).withColumn("_at", at)
    return forward_fill(both, [], "_at", [value]).where(~F.col("_event")).select(*df.columns, value)
