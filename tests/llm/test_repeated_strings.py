from __future__ import annotations

import random
from collections import Counter

import pytest

from plantgrid.llm.repeated_strings import cut_repeated_strings


def brute_force(rows, length):
    texts = [(doc, (text or "").encode()) for doc, text in rows]
    seen = Counter(t[i : i + length] for _, t in texts for i in range(len(t) - length + 1))
    out = []
    for doc, t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        out.append((doc, len(t), gone.count(1), bytes(b for b, g in zip(t, gone) if not g)))
    return sorted(out, key=str)


@pytest.mark.parametrize("length", [8, 150, 400])
def test_matches_brute_force(docs_of, length):
    rng = random.Random(length)
    part = lambda n: "".join(rng.choice("abcdé ") for _ in range(n))
    passages = [part(rng.randint(length // 2, 3 * length)) for _ in range(6)]
    rows = []
    for i in range(60):
        text = "".join(rng.choice([part(rng.randint(0, length)), rng.choice(passages)]) for _ in range(rng.randint(0, 5)))
        if text and i % 3 == 0:
            at = rng.randrange(len(text))
            text = text[:at] + "X" + text[at + 1 :]
        rows.append((i, text))
    rows += [(100, None), (101, ""), (102, "z" * (length + 50)), (103, rows[4][1]), (104, passages[0]), (104, passages[0]), (None, passages[1])]
    found = cut_repeated_strings(docs_of(rows), length).collect()
    got = [(r.doc_id, r.n_bytes, sum(s.end - s.start for s in r.removed), bytes(r.rest)) for r in found]
    assert sorted(got, key=str) == brute_force(rows, length)
    assert cut_repeated_strings(docs_of(rows).limit(0), length).count() == 0
