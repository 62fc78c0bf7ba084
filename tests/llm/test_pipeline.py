from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline


def test_every_stage_takes_effect(spark, scratch):
    rng = random.Random(2)
    some = lambda n: " ".join(f"w{chr(97 + rng.randrange(26))}{chr(97 + rng.randrange(26))}{chr(97 + rng.randrange(26))}" for _ in range(n))
    clean = [(i, some(40)) for i in range(60)]
    toxic = [(i, f"{some(20)}. vilesnarl {some(10)}") for i in range(100, 141)]  # an insult made up for the test
    question = some(12)
    odd = [(300, clean[0][1] + " more"), (301, f"{some(20)} {question} {some(20)}"), (302, None), (303, ""), clean[5]]
    docs = spark.createDataFrame(clean + toxic + odd, "doc_id bigint, text string").selectExpr("*", "length(text) AS n_chars", "1 AS score")
    docs.write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, 0) for i, _ in clean] + [(i, 1) for i, _ in toxic[:-1]]
    spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([("q", question)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, scratch).collect()
    # toxic ones, the near copy of document 0 and the one with the question are gone
    assert Counter(r.doc_id for r in packed) == Counter([*range(60), 5, 302, 303])
    assert {r.length for r in packed if r.doc_id >= 300} == {1}
