"""All credentials in these texts are made up for the tests."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from plantgrid.llm.secrets import CLEAR, find_secrets, listed

ASSIGN = re.compile(
    r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|passwd|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)


def clear_spans(text):
    text = text or ""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found)


def test_clear_spans_match_regular_expressions(docs_of):
    rng = random.Random(3)
    parts = ["secret=", "TOKEN : '", "password", "=", ": ", "abc", "tokenx", " ", "é𝒳", "AKIA", "ABCDEFGH12345678", "0123456789abcdef", "0a", "\n", '"']
    rows = [(i, "".join(rng.choice(parts) for _ in range(rng.randint(0, 40)))) for i in range(300)]
    rows += [(900, None), (901, ""), (902, rows[5][1]), (902, rows[5][1]), (903, "x" * 200_000 + " secret=abcdefg")]
    clear = F.filter("spans", lambda s: s["kind"] < len(CLEAR))
    got = [(r[0], [tuple(s) for s in r[1]]) for r in find_secrets(docs_of(rows)).select("doc_id", clear).collect()]
    assert sorted(got) == sorted((i, clear_spans(t)) for i, t in rows)


def test_weak_parts_need_a_complement_in_scope(docs_of):
    blob = "aB3" * 12
    far = " word" * 100
    rows = [
        (1, f"user: alice {blob}"),
        (2, f"user: alice {far} {blob}"),
        (3, "user: alice https://host.example/x"),
        (4, f"https://host.example/x {blob}"),
        (5, f"secret={blob}"),
        (6, f"user=bob secret={blob}"),
    ]
    got = dict(find_secrets(docs_of(rows)).select("doc_id", listed(F.col("spans"))).collect())
    assert got == {
        1: "login:0:11,random:12:48",
        2: "",
        3: "",
        4: "endpoint:0:22,random:23:59",
        5: "assign:0:43",
        6: "login:0:8,assign:9:52",
    }
    assert find_secrets(docs_of(rows).limit(0)).count() == 0


def test_token_in_the_middle_of_a_long_address(docs_of):
    before, blob = "https://host.example/x?" + "k&" * 500, "aB3" * 12
    text = before + blob + "&k" * 500
    got = find_secrets(docs_of([(1, text)])).select(listed(F.col("spans"))).first()[0]
    assert got == f"endpoint:0:{len(text)},random:{len(before)}:{len(before) + len(blob)}"
