from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from plantgrid.llm.middles import fill_in_middle, restored

PATTERNS = {"line": r"[^\n]*\n|[^\n]+", "sentence": r"[^\n.!?]*[\n.!?]|[^\n.!?]+"}


def by_hand(doc, text, seed, share, suffix_first, unit):
    text = text or ""
    units = re.findall(PATTERNS[unit], text)
    digest = hashlib.sha256(f"{seed}:{'' if doc is None else doc}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    first, second = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:first]), "".join(units[first:second]), "".join(units[second:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= share:
        return doc, len(units), "plain", None, None, text
    if h[3] % 100 < suffix_first:
        form, output = "spm", f"<S>{suffix}<P>{prefix}<M>{middle}"
    else:
        form, output = "psm", f"<P>{prefix}<S>{suffix}<M>{middle}"
    return doc, len(units), form, len(prefix), len(middle), output


def corpus():
    rng = random.Random(3)
    piece = lambda: rng.choice(["a", "é", "𝄞", "\n", "\n\n", ".", "?!", "<", "<P", ">", "\r", "'", "\\"])
    rows = [(i, "".join(piece() for _ in range(rng.randint(0, 40)))) for i in range(200)]
    rows += [(300, None), (301, ""), (302, "x<M>y\nz"), (None, "a\nb\nc"), (303, "\n"), (304, "line\n" * 60_000), (304, "other\n")]
    return rows


@pytest.mark.parametrize("unit", ["line", "sentence"])
@pytest.mark.parametrize("share", [100, 60])
def test_matches_plain_cutting(docs_of, unit, share):
    rows = corpus()
    found = fill_in_middle(docs_of(rows), 7, share, 50, unit)
    got = found.select("document.doc_id", "units", "form", "prefix_chars", "middle_chars", "output", restored().alias("restored"), "document.text").collect()
    assert sorted((tuple(r)[:6] for r in got), key=str) == sorted((by_hand(*row, 7, share, 50, unit) for row in rows), key=str)
    assert all(r.restored == (r.text or "") for r in got)
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_other_columns_and_marks(docs_of):
    docs = docs_of([(1, "a\nb\nc"), (1, "a\nb\nc")]).withColumn("form", F.lit(1)).withColumn("cuts", F.lit(2))
    marks = ("[it's]", "[\\]", "[m]")
    found = fill_in_middle(docs, marks=marks)
    assert found.select("document.*").columns == docs.columns
    got = found.select("output", restored(marks=marks).alias("restored")).collect()
    assert got[0] == got[1] and got[0].restored == "a\nb\nc" and "[m]" in got[0].output
    assert fill_in_middle(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        fill_in_middle(docs, marks=("aba", "c", "d"))
