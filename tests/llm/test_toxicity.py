"""The texts and the insults in them are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from plantgrid.llm.jobs import held_out
from plantgrid.llm.toxicity import fit, score_toxicity, train


def corpus(count, seed):
    rng = random.Random(seed)
    calm = [f"w{rng.randint(0, 10**9):x}" for _ in range(400)]
    rows = []
    for i in range(count):
        sentences = [" ".join(rng.choice(calm) for _ in range(rng.randint(1, 9))) for _ in range(rng.randint(1, 12))]
        toxic = rng.random() < 0.25
        if toxic:
            at = rng.randrange(len(sentences))
            sentences[at] = f"été {rng.choice(['Stinker', 'grumbl' + rng.choice(['er', 'ing', 'ed'])])} {sentences[at]}"
        rows.append((i, ". ".join(sentences), int(toxic)))
    return rows


def test_held_out_documents_and_offending_sentences(spark, docs_of):
    rows = corpus(900, 1)
    docs, labels = docs_of(r[:2] for r in rows), spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id bigint, toxic int")
    model = train(docs, labels.where(~held_out()))
    found = {r.document.doc_id: r for r in score_toxicity(docs, model).where(held_out_of("document.doc_id")).collect()}
    truth = {r[0]: r for r in rows if r[0] in found}
    right = sum((found[i].score >= 0.7) == bool(truth[i][2]) for i in found)
    assert len(found) > 250 and right / len(found) > 0.98
    for i, row in found.items():
        for s in row.sentences:
            part = row.document.text[s.start : s.end]
            assert "Stinker" in part or "grumbl" in part, part
            assert "." not in part


def held_out_of(column):
    return F.crc32(F.col(column).cast("string").cast("binary")) % 3 == 1


def test_odd_rows(docs_of):
    model = fit(["bad word here"] * 20 + ["fine text there"] * 40, np.array([True] * 20 + [False] * 40))
    rows = [(1, None), (2, ""), (3, " ... "), (4, "such a bad thing"), (4, "such a bad thing"), (None, "fine " * 100_000)]
    docs = docs_of(rows).withColumn("score", F.lit("own"))
    found = score_toxicity(docs, model)
    got = [(r.document.doc_id, round(r.score)) for r in found.collect()]
    assert sorted(got, key=str) == [(1, 0), (2, 0), (3, 0), (4, 1), (4, 1), (None, 0)]
    assert {r.document.score for r in found.collect()} == {"own"}
    assert score_toxicity(docs.limit(0), model).count() == 0
    untrained = fit(["a b"], np.array([True]))
    assert {r.score for r in score_toxicity(docs, untrained).collect()} == {0.0}
