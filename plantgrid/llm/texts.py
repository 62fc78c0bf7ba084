"""Shared helpers: tables written between steps, and texts as flat byte arrays for numpy.

Operators that leave Spark's own expressions work on Arrow batches inside tasks. A batch's
texts are viewed as one byte array with document offsets, so words, shingles and windows
are hashed for many documents in a few vectorised passes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from plantgrid.session import run_folder

#: Bytes of text handled in one vectorised pass; a single longer text is a pass of its own.
PASS_BYTES = 1 << 19

#: Spark setting that deletes the shuffle files of a finished query.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: Spark setting for the rows sent to a Python worker at once, and how many whole texts may go together.
BATCH, TEXTS = "spark.sql.execution.arrow.maxRecordsPerBatch", 2000

#: Odd multiplier of the polynomial hashes, and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)

_powers: dict[int, np.ndarray] = {}


def load(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the cluster's shared folder and read back, so later steps read
    results instead of repeating work, also after an executor is lost. The step's own shuffle
    files, which nothing reads any more, go at once. Python workers get smaller batches than usual, since
    rows hold whole texts."""
    spark = df.sparkSession
    path, before = run_folder(spark, name), {key: spark.conf.get(key) for key in (CLEANUP, BATCH)}
    rows = int(before[BATCH])
    spark.conf.set(CLEANUP, "true")
    spark.conf.set(BATCH, min(rows, TEXTS) if rows > 0 else TEXTS)
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    return spark.read.schema(df.schema).parquet(path)


def passes(column: pa.Array, limit: int = PASS_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Slices of a text column as (first row, row count, bytes, offsets); null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    rows = len(column)
    if not rows:
        return
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + rows + 1]
    flat = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < rows:
        last = max(first + 1, int(np.searchsorted(at, at[first] + limit, "right")) - 1)
        last = min(last, rows)
        yield first, last - first, flat[at[first] : at[last]], at[first : last + 1] - at[first]
        first = last


def powers(base: int, count: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below at least ``count``."""
    held = _powers.get(base)
    if held is None or len(held) < count:
        steps = np.full(max(count, PASS_BYTES + 4096), base, np.uint64)
        steps[0] = 1
        held = np.multiply.accumulate(steps)
        if count <= PASS_BYTES + 4096:
            _powers[base] = held
    return held


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running sums from which :func:`span_hashes` takes the hash of any span in O(1)."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(data))[: len(data)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans [start, end); equal spans hash alike anywhere."""
    back = powers(INVERSE, len(sums))
    return mixed((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))


def word_spans(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte spans of maximal runs of word bytes, and for each document its first word.

    ``is_word`` is a table of 256 booleans. Words never cross documents.
    """
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = is_word[data]
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def lower_table() -> np.ndarray:
    """Byte table that lower-cases A-Z and leaves all else."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table
