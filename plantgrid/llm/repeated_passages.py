"""Removal of word passages that also stand in an earlier document, found by difference-cover anchors.

A passage is ``words`` consecutive words. It goes when the same words also stand in a document with
a smaller doc_id; overlaps count, and passages are judged on the input.

Anchors are short runs of words that begin at places of a difference cover: modulo 7, the
places 0, 1 and 3 show every difference. Wherever two equal passages stand, some shift below 7 moves
both onto the cover, so they share an anchor, and fewer than half of all places are compared. Anchors
are counted by hash; only around those of several documents are whole passages hashed, extending
up to 6 words to the left and the rest to the right. Each passage's least doc_id decides. Nothing
is listed in pairs, and a frequent passage is reduced on every executor before it is shuffled.

Words are separated by ASCII white space and compared as they are. A null or wordless text has no
words. Rows that share a doc_id don't remove each other's words; a row without doc_id neither loses
words nor takes any. Columns other than doc_id and text are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantgrid.llm.texts import passes, prefix_hashes, span_hashes, word_spans, written

#: Every difference modulo PERIOD is one between two places of COVER.
PERIOD, COVER = 7, (0, 1, 3)
WORD = np.array([not (b == 32 or 9 <= b <= 13) for b in range(256)])
#: Bytes of text in one vectorised pass.
PASS = 1 << 20


class Runs:
    """Hashes of runs of words in the texts of a pass."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        starts, ends, self.first = word_spans(data, offsets, WORD)
        self.sums = prefix_hashes(span_hashes(prefix_hashes(data), starts, ends))
        self.counts = np.diff(self.first)
        self.doc = np.repeat(np.arange(len(self.counts)), self.counts)
        self.place = np.arange(len(starts)) - self.first[self.doc]

    def starting(self, length: int) -> np.ndarray:
        """Where runs of ``length`` words begin that lie within their document."""
        return np.flatnonzero(self.place + length <= self.counts[self.doc])

    def hashes(self, starts: np.ndarray, length: int) -> np.ndarray:
        return span_hashes(self.sums, starts, starts + length).view(np.int64)

    def anchors(self, words: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of the anchors of all documents that hold a passage."""
        length = words - PERIOD + 1
        starts = self.starting(length)
        on_cover = np.isin(self.place[starts] % PERIOD, COVER) & (self.counts[self.doc[starts]] >= words)
        return starts[on_cover], self.hashes(starts[on_cover], length)


def distinct(owner: np.ndarray, hashes: np.ndarray, ids: pa.Array, name: str) -> pa.RecordBatch:
    """Each document's distinct hashes, with its doc_id."""
    order = np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    new = np.ones(len(owner), bool)
    new[1:] = (np.diff(owner) != 0) | (hashes[1:] != hashes[:-1])
    return pa.RecordBatch.from_arrays([ids.take(pa.array(owner[new])), pa.array(hashes[new])], ["doc_id", name])


def anchors_of(docs: DataFrame, words: int) -> DataFrame:
    """doc_id and anchor, each once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, rows, data, offsets in passes(batch.column("text"), PASS):
                runs = Runs(data, offsets)
                starts, hashes = runs.anchors(words)
                yield distinct(runs.doc[starts], hashes, batch.column("doc_id").slice(row, rows), "anchor")

    return written(docs.mapInArrow(run, "doc_id bigint, anchor bigint"), "passage-anchors")


def passages_around(docs: DataFrame, anchors: DataFrame, words: int) -> DataFrame:
    """doc_id and passage for every passage that holds one of its document's given anchors, each once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in enumerate(batch.column("text")):
                data = np.frombuffer(text.as_buffer(), np.uint8)
                runs = Runs(data, np.array([0, len(data)]))
                starts, hashes = runs.anchors(words)
                near = np.zeros(len(runs.doc) + 1, np.int64)
                wanted = starts[np.isin(hashes, batch.column("anchors")[i].values.to_numpy())]
                np.add.at(near, np.maximum(wanted - PERIOD + 1, 0), 1)
                np.add.at(near, wanted + 1, -1)
                found = runs.starting(words)
                found = found[np.cumsum(near)[found] > 0]
                yield distinct(np.zeros(len(found), np.int64), runs.hashes(found, words), batch.column("doc_id").slice(i, 1), "passage")

    lists = anchors.groupBy("doc_id").agg(F.collect_list("anchor").alias("anchors"))
    joined = docs.join(lists.hint("merge"), "doc_id").select("doc_id", "text", "anchors")
    return written(joined.mapInArrow(run, "doc_id bigint, passage bigint"), "passages")


def first_holders(rows: DataFrame, key: str) -> DataFrame:
    """The keys that several documents hold, with the least doc_id; written, so that Spark can split a frequent key when they are joined."""
    found = rows.groupBy(key).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    return written(found.where("first < last").select(key, "first"), f"shared-{key}s")


def earlier_passages(docs: DataFrame, words: int) -> DataFrame:
    """doc_id and ``passages``, the hashes of its passages that a document with a smaller doc_id holds."""
    anchors = anchors_of(docs, words)
    shared = written(anchors.join(first_holders(anchors, "anchor"), "anchor").select("doc_id", "anchor"), "shared-anchor-places")
    passages = passages_around(docs, shared, words)
    repeated = passages.join(first_holders(passages, "passage"), "passage").where("doc_id > first")
    return written(repeated.groupBy("doc_id").agg(F.collect_list("passage").alias("passages")), "earlier-passages")


def cut_repeated_passages(docs: DataFrame, words: int = 13) -> DataFrame:
    """Per document: doc_id, n_words, n_removed, and text, the words that stay, joined by single spaces."""
    if words < PERIOD:
        raise ValueError(f"a passage must have at least {PERIOD} words")
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    found = earlier_passages(docs.where("doc_id IS NOT NULL"), words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, texts = [], [], []
            for text, passages in zip(batch.column("text"), batch.column("passages")):
                raw = text.as_buffer().to_pybytes()
                kept = raw.split()
                counts.append(len(kept))
                if passages.is_valid:
                    runs = Runs(np.frombuffer(raw, np.uint8), np.array([0, len(raw)]))
                    starts = runs.starting(words)
                    starts = starts[np.isin(runs.hashes(starts, words), passages.values.to_numpy())]
                    change = np.bincount(starts, minlength=len(kept) + 1) - np.bincount(starts + words, minlength=len(kept) + 1)
                    kept = [kept[i] for i in np.flatnonzero(np.cumsum(change)[:-1] == 0).tolist()]
                removed.append(counts[-1] - len(kept))
                texts.append(b" ".join(kept))
            columns = [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "text"])

    # what repeats grows with the corpus, so it is never sent to every executor
    joined = docs.join(found.hint("merge"), "doc_id", "left").select("doc_id", "text", "passages")
    return joined.mapInArrow(run, "doc_id bigint, n_words bigint, n_removed bigint, text string")
