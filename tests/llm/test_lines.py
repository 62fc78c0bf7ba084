from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from plantgrid.llm.lines import drop_repeated_lines


def by_hand(rows, run, words=50):
    """Brute force over all runs in document order; rows are distinct."""
    seen, out = set(), []
    for doc, text in sorted(rows, key=lambda r: r[0]):
        if text is None:
            out.append((doc, 0, 0, None))
            continue
        lines = re.split(r"\n(?=[^\n]*\S)", text)
        keys = [line.rstrip(" \t\r\n") for line in lines]
        gone = set()
        for n in range(1, run + 1):
            for i in range(len(keys) - n + 1):
                key = tuple(keys[i : i + n])
                if n < run and len(" ".join(key).split()) < words:
                    continue
                if key in seen:
                    gone |= set(range(i, i + n))
                seen.add(key)
        out.append((doc, len(lines), len(gone), "\n".join(x for i, x in enumerate(lines) if i not in gone)))
    return out


def result(found):
    rows = found.select("document.doc_id", "lines.n_lines", "lines.n_removed", "document.text").collect()
    return sorted((tuple(r) for r in rows), key=str)


def test_matches_brute_force(docs_of):
    rng = random.Random(5)
    line = lambda: rng.choice(["a", "b", "c ", "", "  ", "é\r", "d", "long " * 9])
    rows = [(i, "\n".join(line() for _ in range(rng.randint(0, 14)))) for i in range(80)]
    rows += [(200, None), (201, ""), (202, "\n\n"), (203, rows[7][1]), (204, "x\ny\nz\n" * 400)]
    for run in (2, 3, 5):
        assert result(drop_repeated_lines(docs_of(rows), run)) == sorted(by_hand(rows, run), key=str)
        assert result(drop_repeated_lines(docs_of(rows), run, 10)) == sorted(by_hand(rows, run, 10), key=str)


def test_long_passages_of_one_or_two_lines(docs_of):
    passage = " ".join(f"word{i}" for i in range(50))
    halves = passage.replace(" word25", "\nword25")
    short = passage.removesuffix(" word49")
    rows = [(1, f"a\n{passage}\nb"), (2, f"c\n{passage} \nd"), (3, passage), (4, f"{halves}\ne"), (5, f"f\n{halves}"), (6, short), (7, short)]
    texts = {doc: text for doc, _, _, text in result(drop_repeated_lines(docs_of(rows)))}
    assert texts == {1: rows[0][1], 2: "c\nd", 3: "", 4: rows[3][1], 5: "f", 6: short, 7: short}


def test_repeated_rows_nulls_and_clashing_columns(docs_of):
    text = "one\ntwo\nthree"
    docs = docs_of([(1, text), (1, text), (None, text), (3, text + "\nfour")]).withColumn("removed", F.lit(1))
    found = drop_repeated_lines(docs)
    assert found.select("document.*").columns == docs.columns
    assert result(found) == [(1, 3, 3, ""), (1, 3, 3, ""), (3, 4, 3, "four"), (None, 3, 0, text)]
    assert drop_repeated_lines(docs.limit(0)).count() == 0
