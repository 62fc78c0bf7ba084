from __future__ import annotations

import random
import re
from collections import Counter
from math import log

import pytest
from pyspark.sql import functions as F

from plantgrid.llm.resampling import BUCKETS, largest, log_ratio, resample, weigh


def test_weights_match_counts_of_words_and_pairs(spark, docs_of):
    rng = random.Random(2)
    rows = [(i, "".join(rng.choice(["Aa", "b", "é!", " ", "\n", "--", "7"]) for _ in range(rng.randint(0, 12)))) for i in range(60)]
    wanted = {i for i, _ in rows if i % 3 == 0}

    def grams(text):
        words = re.findall(r"[a-z0-9\x80-\U0010ffff]+|[^a-z0-9\x80-\U0010ffff\s]+", text.replace("A", "a"))
        return words + list(zip(words, words[1:]))

    raw, target = Counter(), Counter()
    for i, text in rows:
        raw.update(grams(text))
        target.update(grams(text) if i in wanted else [])
    share = lambda counts, gram: log(counts[gram] + 1) - log(sum(counts.values()) + BUCKETS)
    docs = docs_of(rows)
    ids = spark.createDataFrame([(i,) for i in wanted], "doc_id bigint")
    got = {r.doc_id: r.log_weight for r in weigh(docs, log_ratio(docs, ids)).collect()}
    for i, text in rows:
        assert got[i] == pytest.approx(sum(share(target, g) - share(raw, g) for g in grams(text)), abs=1e-6)


def test_cut_keeps_exactly_the_largest(spark):
    rng = random.Random(3)
    values = [rng.choice([rng.gauss(0, 1), 1e9, rng.random() * 1e-9]) for _ in range(500)]
    frame = spark.createDataFrame([(v,) for v in values], "draw double")
    for size in (0, 1, 17, 250, 499, 500, 900):
        got = sorted((r[0] for r in largest(frame, size, cells=5).collect()), reverse=True)
        cut = sorted(values, reverse=True)[min(size, 500) - 1] if size else None
        assert got == sorted((v for v in values if size and v >= cut), reverse=True)


def test_odd_rows_and_likeness(spark, docs_of):
    good, bad = "the cat sat on the mat " * 5, "$$$ buy !!! now ### " * 5
    rows = [(i, good if i % 2 else bad) for i in range(200)] + [(500, None), (501, ""), (None, good), (1, good)]
    docs = docs_of(rows).withColumn("draw", F.lit(1))
    target = spark.createDataFrame([(i,) for i in range(1, 99, 2)] + [(None,)], "doc_id bigint")
    drawn = [r.doc_id for r in resample(docs, target, 100).collect()]
    assert 100 <= len(drawn) <= 101 and sum(i is None or i % 2 == 1 for i in drawn) >= 98
    assert len(resample(docs, target.limit(0), 50).collect()) in (50, 51)
    assert resample(docs.limit(0), target, 5).count() == 0
