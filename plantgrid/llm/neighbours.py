"""Nearest neighbours by inner product, found through randomly rotated one-bit codes.

Every vector is rotated at random and kept as the signs of its components, with its length and
the inner product of its direction with the signs. From these, the inner product with a query is
estimated with a known error; only vectors that could still be among the nearest are compared
exactly, in double precision on the original components.

Vectors take no part if they are null, zero, of another size than most, or hold null or
non-finite components. A vec_id that several rows share is one query; as candidates its rows
count one by one, but never for their own vec_id. With fewer candidates than asked for, all are
returned. Columns other than vec_id and embedding are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantgrid.llm.texts import written

INDEX = "vec_id bigint, embedding array<double>, code binary, length double, fit double"
FOUND = "query_id bigint, vec_id bigint, score double"
#: Candidates taken in a task's first step, all compared exactly, and at most in one step; each step doubles.
FIRST_ROWS, ROWS = 64, 1024


def usable(vectors: DataFrame) -> DataFrame:
    """Rows with a finite, non-zero vector of the most frequent size."""
    rows = vectors.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>"))
    sound = "vec_id is not null and forall(embedding, x -> x is not null and abs(x) < double('infinity')) and exists(embedding, x -> x != 0)"
    rows = rows.where(sound)
    sizes = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return rows.where(F.size("embedding") == (sizes[0] if sizes else 0))


def rotation(size: int, seed: int = 0) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))[0]


def matrix(column: pa.Array, rows: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def build_index(vectors: DataFrame) -> DataFrame:
    """The usable vectors with their codes, written to the shared folder."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            whole = matrix(batch.column("embedding"), batch.num_rows)
            largest = np.abs(whole).max(1, keepdims=True)
            length = largest[:, 0] * np.linalg.norm(whole / largest, axis=1)
            turned = (whole / length[:, None]) @ rotation(whole.shape[1])
            codes = np.packbits(turned > 0, axis=1)
            fit = np.abs(turned).sum(1) / np.sqrt(whole.shape[1])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(length), pa.array(fit)],
                ["vec_id", "embedding", "code", "length", "fit"],
            )

    return written(usable(vectors).mapInArrow(encode, INDEX), "vector-index")


def best(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` largest scores of each query, ties to smaller ids."""
    order = np.lexsort((ids, -scores, query))
    first = np.searchsorted(query[order], query[order])
    return order[np.arange(len(order)) - first < count]


def search_block(index: DataFrame, ids: np.ndarray, queries: np.ndarray, count: int, deviations: float) -> DataFrame:
    """For one block of queries, the nearest vectors within each task's part of the index."""
    shared = index.sparkSession.sparkContext.broadcast((ids, queries))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, queries = shared.value
        size = queries.shape[1]
        lengths = np.linalg.norm(queries, axis=1)
        # for a query of length one, product with (signs, error) is the highest likely score
        turned = np.column_stack([queries @ rotation(size) / lengths[:, None], np.full(len(ids), deviations)]).astype(np.float32)
        # the exact score that ``count`` held candidates reach; an estimate could be too high for all copies of a vector
        reach = np.full(len(ids), -np.inf, np.float32)
        rows = FIRST_ROWS
        held = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        for batch in batches:
            at = 0
            while at < batch.num_rows:
                part = batch.slice(at, rows)
                at, rows = at + rows, min(2 * rows, ROWS)
                own, vectors = part.column("vec_id").to_numpy(), matrix(part.column("embedding"), part.num_rows)
                length, fit = part.column("length").to_numpy(), part.column("fit").to_numpy()
                bits = np.frombuffer(b"".join(part.column("code").to_pylist()), np.uint8).reshape(len(own), -1)
                signs = np.unpackbits(bits, axis=1, count=size) * 2.0 - 1.0
                error = length * (np.sqrt(np.maximum(1 - fit**2, 0)) / fit / np.sqrt(max(size - 1, 1)) + 1e-5)
                codes = np.column_stack([signs * (length / fit / np.sqrt(size))[:, None], error]).astype(np.float32)
                highest = turned @ codes.T
                query, row = np.nonzero(highest >= reach[:, None])
                other = ids[query] != own[row]
                query, row = query[other], row[other]
                for first in range(0, len(query), 1 << 16):
                    q, r = query[first : first + (1 << 16)], row[first : first + (1 << 16)]
                    scores = np.einsum("ij,ij->i", vectors[r], queries[q])
                    high = scores >= reach[q] * lengths[q] - 1e-5 * np.abs(scores)
                    held = [np.append(a, b) for a, b in zip(held, (q[high], own[r[high]], scores[high]))]
                keep = best(*held, count)
                held = [column[keep] for column in held]
                full = np.flatnonzero(np.bincount(held[0], minlength=len(ids)) == count)
                last = np.searchsorted(held[0], full, "right") - 1
                reach[full] = np.maximum(reach[full], held[2][last] / lengths[full] - 1e-6 * np.abs(held[2][last] / lengths[full]))
        yield pa.RecordBatch.from_arrays([pa.array(ids[held[0]]), pa.array(held[1]), pa.array(held[2])], ["query_id", "vec_id", "score"])

    return index.mapInArrow(scan, FOUND)


def nearest(index: DataFrame, queries: DataFrame, count: int = 20, block: int = 4096, deviations: float = 4.0) -> DataFrame:
    """The ``count`` nearest vectors of every query row of the index: query_id, rank, vec_id, score.

    Queries are taken in blocks of about ``block`` vectors, each sent to all parts of the index.
    ``deviations`` widens the error bounds: 4 finds practically all true neighbours; 2 takes fewer
    exact comparisons, but can miss a vector with all its copies.
    """
    asked = queries.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    blocks = -(-asked.count() // block)
    found = []
    for number in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number).orderBy("vec_id").collect()
        if rows:
            ids, vectors = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], float)
            found.append(search_block(index, ids, vectors, count, deviations))
    if not found:
        return index.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
