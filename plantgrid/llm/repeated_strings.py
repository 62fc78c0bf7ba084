"""Removal of every byte covered by a long string that also starts elsewhere in the corpus.

All strings of ``length`` bytes are grouped by hashes, step by step, and only as far as ties
last. The first key is the least hash among a string's inner ``GRAM``-byte pieces and
its place; neighbouring strings share it, so one row stands for a whole range of starts. The
second key is the hash of the text around that range: equal ranges are repeated as a whole. Only where
ranges agree in the first key but not in the second are single strings compared, one range
for each distinct surrounding. Strings of equal hash are the repeats.

Texts are UTF-8 bytes; null is empty; strings never cross documents. Strings are judged on the
input, overlaps count, and repeated rows repeat each other's strings. Rest texts are bytes,
since a cut may fall inside a character. Columns other than doc_id and text are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantgrid.llm.texts import mixed, passes, prefix_hashes, span_hashes, written

GRAM = 200
#: Bytes of text in one vectorised pass; every byte takes some 150 bytes of working memory.
PASS = 1 << 18
RANGES = "doc_id bigint, version bigint, first bigint, last bigint, piece bigint, around bigint"
RESULT = "doc_id bigint, n_bytes bigint, removed array<struct<start:bigint,end:bigint>>, rest binary"
RANGE_NAMES = ["doc_id", "version", "first", "last", "piece", "around"]
SPAN_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[: len(values) - (width - reach)], values[width - reach :])


def string_ranges(docs: DataFrame, length: int) -> DataFrame:
    """Ranges of string starts with a common least piece: document, first and last start, both keys."""
    gram = min(GRAM, length)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, rows, data, offsets in passes(batch.column("text"), PASS):
                if len(data) < length:
                    continue
                sums = prefix_hashes(data)
                at = np.arange(len(data) - gram + 1)
                pieces = span_hashes(sums, at, at + gram)
                low = np.uint64((1 << len(data).bit_length()) - 1)
                least = sliding_least((pieces & ~low) | at.astype(np.uint64), length - gram + 1)
                chosen = (least & low).astype(np.int64)
                doc = np.repeat(np.arange(rows), np.diff(offsets))[: len(chosen)]
                start = np.flatnonzero(np.arange(len(chosen)) + length <= offsets[1:][doc])
                if not len(start):
                    continue
                new = np.ones(len(start), bool)
                new[1:] = (np.diff(start) > 1) | (np.diff(chosen[start]) != 0) | (np.diff(doc[start]) != 0)
                first = start[new]
                last = start[np.append(np.flatnonzero(new)[1:], len(start)) - 1]
                piece = pieces[chosen[first]]
                around = span_hashes(sums, first, last + length) + mixed((chosen[first] - first).astype(np.uint64) + piece)
                owner = doc[first]
                ids = batch.select(["doc_id", "version"]).slice(row, rows).take(pa.array(owner))
                columns = [first - offsets[owner], last - offsets[owner], piece.view(np.int64), around.view(np.int64)]
                yield pa.RecordBatch.from_arrays([ids.column("doc_id"), ids.column("version"), *map(pa.array, columns)], RANGE_NAMES)

    return written(docs.mapInArrow(run, RANGES), "string-ranges")


def same_document(one: DataFrame, other: DataFrame):
    return one["doc_id"].eqNullSafe(other["doc_id"]) & (one["version"] == other["version"])


def single_strings(docs: DataFrame, ranges: DataFrame, length: int) -> DataFrame:
    """Every string of some ranges: its hash, document and start, and whether its range is without copies."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, (text, wanted) in enumerate(zip(batch.column("text"), batch.column("wanted").to_pylist())):
                sums = prefix_hashes(np.frombuffer(text.as_buffer(), np.uint8))
                start = np.concatenate([np.arange(r["first"], r["last"] + 1) for r in wanted])
                alone = np.repeat([r["alone"] for r in wanted], [r["last"] - r["first"] + 1 for r in wanted])
                ids = batch.select(["doc_id", "version"]).slice(i, 1).take(pa.array(np.zeros(len(start), np.int64)))
                string = span_hashes(sums, start, start + length).view(np.int64)
                yield pa.RecordBatch.from_arrays([ids.column("doc_id"), ids.column("version"), pa.array(start), pa.array(string), pa.array(alone)], ["doc_id", "version", "first", "string", "alone"])

    lists = ranges.groupBy("doc_id", "version").agg(F.collect_list(F.struct("first", "last", (F.col("copies") == 1).alias("alone"))).alias("wanted"))
    joined = docs.join(lists, same_document(docs, lists)).select(docs["doc_id"], docs["version"], "text", "wanted")
    return joined.mapInArrow(run, "doc_id bigint, version bigint, first bigint, string bigint, alone boolean")


def shared(rows: DataFrame, key: str) -> DataFrame:
    """The keys that stand in more than one row, written so that Spark can split a frequent key when they are joined."""
    return written(rows.groupBy(key).agg(F.count("*").alias("rows")).where("rows > 1").select(key), f"shared-{key}")


def repeated_starts(docs: DataFrame, length: int) -> DataFrame:
    """Ranges of starts whose strings also start elsewhere: doc_id, version, first and last."""
    ranges = string_ranges(docs, length)
    ranges = written(ranges.join(shared(ranges, "piece"), "piece", "left_semi"), "shared-ranges")
    example = F.min(F.struct("doc_id", "version", "first", "last", "piece")).alias("example")
    kinds = ranges.groupBy("around").agg(F.count("*").alias("copies"), example)
    kinds = written(kinds.select("around", "copies", "example.*"), "string-kinds")
    tied = kinds.join(shared(kinds, "piece"), "piece", "left_semi")
    # ranges with copies go as a whole; their strings only show which others repeat
    strings = written(single_strings(docs, tied, length), "tied-strings")
    single = strings.where("alone").join(shared(strings, "string"), "string", "left_semi")
    whole = ranges.join(kinds.where("copies > 1").select("around"), "around", "left_semi")
    columns = ["doc_id", "version", "first"]
    return whole.select(*columns, "last").union(single.select(*columns, F.col("first").alias("last")))


def cut_repeated_strings(docs: DataFrame, length: int = 400) -> DataFrame:
    """Per document: doc_id, n_bytes, the removed byte spans, and the rest."""
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    docs = docs.withColumn("version", F.xxhash64("text"))
    found = repeated_starts(docs, length).groupBy("doc_id", "version")
    found = written(found.agg(F.collect_list(F.struct("first", "last")).alias("found")), "repeated-starts")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, spans, rests = [], [], []
            for text, ranges in zip(batch.column("text"), batch.column("found").to_pylist()):
                data = np.frombuffer(text.as_buffer(), np.uint8)
                change = np.zeros(len(data) + 1, np.int64)
                for r in ranges or ():
                    change[r["first"]] += 1
                    change[r["last"] + length] -= 1
                gone = np.cumsum(change)[:-1] > 0
                edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]])))
                sizes.append(len(data))
                spans.append([{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()])
                rests.append(data[~gone].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(spans, SPAN_TYPE), pa.array(rests, pa.binary())],
                ["doc_id", "n_bytes", "removed", "rest"],
            )

    # what repeats grows with the corpus, so it is never sent to every executor
    joined = docs.join(found.hint("merge"), same_document(docs, found), "left")
    return joined.select(docs["doc_id"], "text", "found").mapInArrow(run, RESULT)
