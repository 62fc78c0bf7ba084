from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from plantgrid.llm.decontaminate import drop_contaminated, find_benchmark_text, hit_words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_hand(text, items, window):
    own, hit, found = words(text), set(), set()
    for item, body in items:
        ws = words(body)
        size = min(window, len(ws))
        grams = {tuple(ws[i : i + size]) for i in range(len(ws) - size + 1)} if ws else set()
        for i in range(len(own) - size + 1 if ws else 0):
            if tuple(own[i : i + size]) in grams:
                hit |= set(range(i, i + size))
                found.add(str(item))
    return len(own), len(hit), sorted(found)


def cases():
    rng = random.Random(4)
    vocab = ["a", "B", "été", "x1", "Ünd", "a-b", "c", "日本"]
    text = lambda n: "".join(rng.choice(vocab) + rng.choice([" ", "  ", ", ", "\n", "\x85"]) for _ in range(n))
    items = [(i, text(rng.randint(1, 9))) for i in range(12)] + [(20, None), (21, " ,. "), (22, "a"), (22, "a")]
    docs = [(i, text(rng.randint(0, 60))) for i in range(60)] + [(100, None), (101, ""), (102, "A"), (102, "A")]
    docs.append((103, text(20_000)))
    return docs, items


def test_hits_match_brute_force_in_one_and_in_many_passes(spark, docs_of):
    docs, items = cases()
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    expected = sorted((i, *by_hand(t, items, 4)) for i, t in docs)
    for block_bytes in (1 << 20, 40):
        found = find_benchmark_text(docs_of(docs), benchmark, 4, block_bytes)
        ids = F.array_sort(F.array_distinct("hits.item"))
        got = sorted(map(tuple, found.select("doc_id", "n_words", hit_words(), ids).collect()))
        assert got == expected


def test_spans_point_into_the_original_text(spark, docs_of):
    text = "Ça va — THE  quick, brown\tfox; été"
    benchmark = spark.createDataFrame([(7, "the quick brown fox")], "item_id bigint, text string")
    (row,) = find_benchmark_text(docs_of([(1, text)]), benchmark).collect()
    assert [text[h.start : h.end] for h in row.hits] == ["THE  quick, brown\tfox"]


def test_drop_keeps_clean_rows_and_clashing_columns(spark, docs_of):
    benchmark = spark.createDataFrame([(7, "one two three")], "item_id bigint, text string")
    docs = docs_of([(1, "say One, two three!"), (2, "one two"), (3, None)]).withColumn("hits", F.lit("x"))
    kept = drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == [(2, "one two", "x"), (3, None, "x")]
    assert drop_contaminated(docs, benchmark.limit(0)).count() == 3
    assert drop_contaminated(docs.limit(0), benchmark).count() == 0
