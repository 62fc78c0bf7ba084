"""Toxicity scores from a multiple-instance model: documents are labelled, sentences are scored.

A sentence's probability is a logistic function of its words; a document is toxic when any of
its sentences is, so its probability is the noisy-or 1 - prod(1 - p). Training on document
labels through that formula teaches the model which sentences are to blame.

A sentence without any telling word has probability 0, so long texts gather no suspicion.
A word counts with itself and with its first 4, 5 and 6 bytes, which catches inflected forms.
Sentences end at ``.``, ``!``, ``?`` or a line break; A-Z are lower-cased.

The model is fitted on a bounded sample of the labelled documents and scores every whole
text. Null and wordless texts have no sentence and score 0. Without any labelled document of
either class the model knows no toxic word and every score is 0. Repeated rows score alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantgrid.llm.texts import lower_table, passes, prefix_hashes, span_hashes, word_spans

BITS = 20
PREFIXES = (4, 5, 6)
LOWER = lower_table()
WORD = np.array([b >= 128 or 97 <= b <= 122 for b in range(256)])
STOP = np.isin(np.arange(256), [ord(c) for c in ".!?\n"])
SENTENCES = "array<struct<start:bigint,end:bigint,score:double>>"
SENTENCE_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))


@dataclass
class Words:
    """The words of some documents: byte spans, features, and sentences as runs of words."""

    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray  # one row per word
    first: np.ndarray  # first word of each sentence
    doc: np.ndarray  # document of each sentence


def words_in(data: np.ndarray, offsets: np.ndarray) -> Words:
    data = LOWER[data]
    starts, ends, first_word = word_spans(data, offsets, WORD)
    sums = prefix_hashes(data)
    spans = [ends] + [np.minimum(starts + size, ends) for size in PREFIXES]
    features = np.stack([span_hashes(sums, starts, end) for end in spans], 1)
    # a whole word and an equal beginning of another one are different features
    features[:, 1:] ^= np.uint64(0x5555555555555555)
    doc = np.searchsorted(first_word, np.arange(len(starts)), "right") - 1
    stops = np.cumsum(STOP[data]) if len(data) else np.zeros(0, np.int64)
    sentence = stops[starts] + doc
    first = np.flatnonzero(np.diff(sentence, prepend=-1)) if len(starts) else np.zeros(0, np.int64)
    return Words(starts, ends, (features >> np.uint64(64 - BITS)).astype(np.int32), first, doc[first])


def softplus(z: np.ndarray) -> np.ndarray:
    return np.logaddexp(0.0, z)


def telling(texts: pa.Array, toxic: np.ndarray, evidence: float) -> np.ndarray:
    """Features whose presence speaks for toxic documents: a likelihood-ratio test of presence
    against label with a statistic of at least ``evidence``."""
    counts = np.zeros((2, 1 << BITS), np.int64)
    for start, _, data, offsets in passes(texts):
        words = words_in(data, offsets)
        doc = np.repeat(words.doc, np.diff(np.append(words.first, len(words.starts))))
        pairs = np.unique((doc[:, None] << BITS) | words.features)
        for label in (0, 1):
            of_label = toxic[start + (pairs >> BITS)] == label
            counts[label] += np.bincount(pairs[of_label] & ((1 << BITS) - 1), minlength=1 << BITS)
    (good, bad), all_bad, all_good = counts, toxic.sum(), (~toxic).sum()

    def part(count: np.ndarray, expected: np.ndarray) -> np.ndarray:
        return np.where(count > 0, count * np.log(np.maximum(count, 1e-9) / np.maximum(expected, 1e-9)), 0.0)

    share = (bad + good) / len(toxic)
    ratio = part(bad, all_bad * share) + part(good, all_good * share)
    ratio += part(all_bad - bad, all_bad * (1 - share)) + part(all_good - good, all_good * (1 - share))
    return (2 * ratio >= evidence) & (bad * all_good > good * all_bad)


def fit(texts: list[str], toxic: np.ndarray, evidence: float = 16.0, steps: int = 300, rate: float = 0.1, decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Feature weights and bias that make the noisy-or of sentences agree with the labels.

    Only features with enough ``evidence`` of their own take part; among a million features,
    coincidences would otherwise explain the labels too.
    """
    weights, column = np.zeros(1 << BITS, np.float32), pa.array(texts, pa.string())
    if toxic.all() or not toxic.any():
        return weights, -np.inf
    chosen = telling(column, toxic, evidence)
    features, sentences, docs, count = [], [], [], 0
    for start, _, data, offsets in passes(column):
        words = words_in(data, offsets)
        sentence = np.repeat(np.arange(len(words.first)), np.diff(np.append(words.first, len(words.starts))))
        word, prefix = np.nonzero(chosen[words.features])
        features.append(words.features[word, prefix])
        sentences.append(sentence[word] + count)
        docs.append(words.doc + start)
        count += len(words.first)
    doc = np.concatenate(docs)
    used, feature = np.unique(np.concatenate(features), return_inverse=True)
    hit, group = np.unique(np.concatenate(sentences), return_inverse=True)  # sentences with a telling feature
    doc = doc[hit]
    share = np.where(toxic, 0.5 / toxic.sum(), 0.5 / (~toxic).sum())
    values, mean, square = np.append(np.zeros(len(used)), -2.0), np.zeros(len(used) + 1), np.zeros(len(used) + 1)
    for step in range(1, steps + 1):
        z = np.clip(values[-1] + np.bincount(group, values[feature], len(hit)), -40, 40)
        clean = np.bincount(doc, softplus(z), len(toxic))  # minus the log-probability of no toxic sentence
        pull = np.where(toxic, -1.0 / np.expm1(np.clip(clean, 1e-6, 500)), 1.0) * share
        slope = pull[doc] / (1.0 + np.exp(-z))
        gradient = np.append(np.bincount(feature, slope[group], len(used)), slope.sum()) + decay * values
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        values -= rate * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    weights[used] = values[:-1]
    return weights, float(values[-1])


def train(docs: DataFrame, labels: DataFrame, sample: int = 6000, longest: int = 40_000) -> tuple[np.ndarray, float]:
    """A model from at most ``sample`` labelled documents, half of them toxic if there are as many.

    Documents of more than ``longest`` characters are left out of the fit, which bounds its memory.
    """
    known = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    order = F.xxhash64("doc_id")
    chosen = known.where("toxic = 1").orderBy(order, "doc_id").limit(sample // 2)
    chosen = chosen.union(known.where("toxic = 0").orderBy(order, "doc_id").limit(sample // 2))
    texts = docs.where(F.length("text") <= longest).select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows: pd.DataFrame = texts.orderBy("doc_id", "text").limit(sample).toPandas()
    return fit(rows["text"].tolist(), rows["toxic"].to_numpy() == 1)


def score_toxicity(docs: DataFrame, model: tuple[np.ndarray, float]) -> DataFrame:
    """Every row as struct ``document``, with ``score`` (0 to 1) and its offending ``sentences``.

    Those are the sentences with a probability of at least one half, as code-point spans of the text.
    """
    weights, bias = model
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = shared.value
        for batch in batches:
            scores = np.zeros(batch.num_rows)
            blamed: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            for row, count, data, offsets in passes(pc.struct_field(batch.column("document"), "text")):
                words = words_in(data, offsets)
                if not len(words.first):
                    continue
                z = np.add.reduceat(weights[words.features].sum(1, dtype=np.float64), words.first)
                z = np.where(z == 0, -np.inf, z + bias)
                scores[row : row + count] = -np.expm1(-np.bincount(words.doc, softplus(z), count))
                last = np.append(words.first[1:], len(words.starts)) - 1
                for s in np.flatnonzero(z >= 0):
                    base = offsets[words.doc[s]]
                    text = data[base : words.ends[last[s]]]
                    points = np.cumsum((text & 0xC0) != 0x80)
                    start = int(points[words.starts[words.first[s]] - base]) - 1
                    blamed[row + words.doc[s]].append(
                        {"start": start, "end": int(points[-1]), "score": float(1 / (1 + np.exp(-z[s])))}
                    )
            yield pa.RecordBatch.from_arrays(
                [batch.column("document"), pa.array(scores), pa.array(blamed, SENTENCE_TYPE)], ["document", "score", "sentences"]
            )

    rows = docs.select(F.struct("*").alias("document"))
    kind = rows.schema["document"].dataType.simpleString()
    return rows.mapInArrow(run, f"document {kind}, score double, sentences {SENTENCES}")
