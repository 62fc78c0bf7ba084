from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from plantgrid.llm.near_duplicates import drop_near_duplicates, link_near_duplicates


def brute_force(rows, size=5, percent=80):
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    group = list(range(len(rows)))

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                group[top(i)] = top(j)
    least = {}
    for i, (doc, _) in enumerate(rows):
        least[top(i)] = min(least.get(top(i), doc), doc)
    return sorted((doc, len(sets[i]), least[top(i)]) for i, (doc, _) in enumerate(rows))


def corpus():
    rng = random.Random(6)
    word = lambda: f"w{rng.randint(0, 3000)}"
    passage = [word() for _ in range(30)]
    rows = []
    for base in range(12):
        text = [word() for _ in range(rng.randint(3, 160))] + (passage if base % 2 else [])
        for _ in range(rng.randint(1, 25)):
            copy = list(text)
            for _ in range(rng.randint(0, 5)):
                copy[rng.randrange(len(copy))] = word()
            rows.append(" ".join(copy))
    rows += [None, "", " \t", "One", "one", "one two", "É é", "é É", "x " * 50_000, "x " * 40_000]
    rng.shuffle(rows)
    return list(enumerate(rows)) + [(3, rows[3])]


def test_groups_match_brute_force(docs_of):
    rows = corpus()
    got = link_near_duplicates(docs_of(rows)).collect()
    assert sorted(map(tuple, got)) == brute_force(rows)


def test_one_of_each_group_stays(docs_of):
    rows = corpus()
    docs = docs_of(rows).withColumn("size", F.lit(1))
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(doc for doc, _, group in brute_force(rows) if doc == group)
    assert link_near_duplicates(docs.limit(0)).count() == 0
