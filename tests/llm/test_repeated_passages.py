from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from plantgrid.llm.repeated_passages import COVER, PERIOD, cut_repeated_passages


def brute_force(rows, size):
    texts = [(doc, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for doc, text in rows]
    first = {}
    for doc, words in texts:
        for i in range(len(words) - size + 1):
            if doc is not None:
                key = tuple(words[i : i + size])
                first[key] = min(first.get(key, doc), doc)
    out = []
    for doc, words in texts:
        gone = set()
        for i in range(len(words) - size + 1):
            if doc is not None and first[tuple(words[i : i + size])] < doc:
                gone |= set(range(i, i + size))
        out.append((doc, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return sorted(out, key=str)


def test_the_cover_shows_every_difference():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


@pytest.mark.parametrize("size", [7, 13, 30])
def test_matches_brute_force(docs_of, size):
    rng = random.Random(size)
    some = lambda n: [rng.choice(["a", "A", "é", "b c", "d"]) + str(rng.randint(0, 30)) for _ in range(n)]
    passages = [some(rng.randint(size - 2, 3 * size)) for _ in range(8)]
    rows = []
    for i in range(120):
        parts = [rng.choice([some(rng.randint(0, size)), rng.choice(passages)]) for _ in range(rng.randint(0, 6))]
        rows.append((i, rng.choice([" ", "\n", " \t"]).join(w for part in parts for w in part)))
    rows += [(200, None), (201, ""), (202, " \n"), (203, "x " * 5000), (204, "x " * 4000), (205, rows[7][1]), (-1, rows[9][1])]
    rows += [(206, " ".join(passages[0])), (206, " ".join(passages[0])), (206, " ".join(passages[1])), (None, " ".join(passages[2]))]
    docs = docs_of(rows).withColumn("anchor", F.lit(1))
    assert sorted(map(tuple, cut_repeated_passages(docs, size).collect()), key=str) == brute_force(rows, size)
    assert cut_repeated_passages(docs.limit(0), size).count() == 0
