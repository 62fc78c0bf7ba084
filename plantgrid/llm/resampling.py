"""Importance resampling: choose raw documents that look like a target collection.

Two generative models over hashed word and word-pair counts are fitted, one to the target
documents and one to the whole raw corpus. A document's log weight is the log ratio of its
probabilities under both. Adding Gumbel noise and keeping the largest sums draws a sample
without replacement in proportion to the weights.

Words are runs of letters and digits, with A-Z lower-cased, and runs of other signs. The noise
derives from doc_id, so a repeated or recovered run draws the same sample; repeated rows are
drawn together. Null and wordless texts have weight 0 before noise. Without target documents
every weight is 0 and the sample is uniform.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantgrid.llm.texts import lower_table, mixed, passes, prefix_hashes, span_hashes, word_spans, written

BUCKETS = 1 << 14
LOWER = lower_table()
WORD = np.array([b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 for b in range(256)])
SIGN = ~WORD & (np.arange(256) > 32)


def grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bucket and the document of every word and every pair of neighbouring words."""
    data = LOWER[data]
    spans = [word_spans(data, offsets, kind)[:2] for kind in (WORD, SIGN)]
    starts, ends = (np.concatenate(side) for side in zip(*spans))
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], ends[order]
    hashes = span_hashes(prefix_hashes(data), starts, ends)
    docs = np.searchsorted(offsets, starts, "right") - 1
    pairs = mixed(hashes[:-1] * np.uint64(3) + hashes[1:])[docs[:-1] == docs[1:]]
    pair_docs = docs[:-1][docs[:-1] == docs[1:]]
    return (np.concatenate([hashes, pairs]) % np.uint64(BUCKETS)).astype(np.int64), np.concatenate([docs, pair_docs])


def log_ratio(docs: DataFrame, target: DataFrame, sample: int = 50_000) -> np.ndarray:
    """Per bucket, the log of its share in the target over its share in all documents.

    The raw model counts every document. The target model counts at most ``sample`` documents
    whose doc_id is in ``target``, so the list of ids has a bounded size.
    """
    ids = target.where("doc_id is not null").select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    marked = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    marked = marked.join(F.broadcast(ids.withColumn("wanted", F.lit(True))), "doc_id", "left").select("text", "wanted")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, wanted = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            flags = batch.column("wanted").fill_null(False).to_numpy(zero_copy_only=False)
            for row, rows, data, offsets in passes(batch.column("text")):
                bucket, doc = grams(data, offsets)
                raw += np.bincount(bucket, minlength=BUCKETS)
                wanted += np.bincount(bucket[flags[row : row + rows][doc]], minlength=BUCKETS)
        full = np.flatnonzero(raw)
        yield pa.RecordBatch.from_pydict({"bucket": full, "raw": raw[full], "wanted": wanted[full]})

    counts = marked.mapInArrow(count, "bucket bigint, raw bigint, wanted bigint").groupBy("bucket").agg(F.sum("raw"), F.sum("wanted"))
    raw, wanted = np.ones(BUCKETS), np.ones(BUCKETS)
    for bucket, n, m in counts.collect():  # at most BUCKETS rows
        raw[bucket] += n
        wanted[bucket] += m
    if wanted.sum() == BUCKETS:
        return np.zeros(BUCKETS)
    return np.log(wanted / wanted.sum()) - np.log(raw / raw.sum())


def gumbel(seed: int) -> Column:
    """Standard Gumbel noise from doc_id."""
    uniform = (F.xxhash64("doc_id", F.lit(seed)).bitwiseAND((1 << 52) - 1) + 0.5) / float(1 << 52)
    return -F.log(-F.log(uniform))


def weigh(docs: DataFrame, ratio: np.ndarray, seed: int = 0) -> DataFrame:
    """Per document: doc_id, log_weight and the noisy ``draw`` by which it is ranked."""
    shared = docs.sparkSession.sparkContext.broadcast(ratio)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = np.zeros(batch.num_rows)
            for row, rows, data, offsets in passes(batch.column("text")):
                bucket, doc = grams(data, offsets)
                weights[row : row + rows] = np.bincount(doc, shared.value[bucket], rows)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(weights)], ["doc_id", "log_weight"])

    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = texts.mapInArrow(run, "doc_id bigint, log_weight double")
    return found.withColumn("draw", F.col("log_weight") + gumbel(seed))


def largest(weighed: DataFrame, size: int, cells: int = 4096) -> DataFrame:
    """The ``size`` rows with the largest draws; rows that tie with the last one stay too.

    The cut is found by counting draws in ever finer cells, so no row is sorted or collected.
    """
    if size <= 0:
        return weighed.limit(0)
    low, high, rows = weighed.agg(F.min("draw"), F.max("draw"), F.count("draw")).first()
    above = 0  # rows beyond the current cells
    while rows and size < above + rows and low < high:
        width = (high - low) / cells
        cell = F.least(F.floor((F.col("draw") - low) / width), F.lit(cells - 1))
        inside = weighed.where(F.col("draw").between(low, high)).groupBy(cell.alias("cell"))
        found = inside.agg(F.count("draw"), F.min("draw"), F.max("draw")).orderBy(F.desc("cell")).collect()
        for _, count, least, most in found:
            if above + count >= size:
                break
            above += count
        if (least, most) == (low, high):
            break
        low, high, rows = least, most, count
    return weighed.where(F.col("draw") >= low) if rows else weighed


def resample(docs: DataFrame, target: DataFrame, size: int, seed: int = 0) -> DataFrame:
    """``size`` documents drawn by their likeness to the target: doc_id, log_weight and draw."""
    return largest(written(weigh(docs, log_ratio(docs, target), seed), "document-weights"), size)
