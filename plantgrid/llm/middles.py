"""Fill-in-the-middle training texts: two cuts at unit ends, and the parts in a new order.

A text is a sequence of units, which are lines or sentences. Two of its unit ends are drawn and
cut it into prefix, middle and suffix; marks tell a model which part it reads, and the middle comes
last, so it learns to fill gaps. The draws follow from a seed and doc_id alone.

A wavelet matrix over the classes of the text's UTF-8 bytes answers how many bytes of a class
stand before any position. Sums of such ranks count the unit ends before a position, so both cuts are
found by bisection, for all texts of a pass at once; the rank of continuation bytes turns byte
positions into characters.

Null and empty texts, and texts that hold a mark, stay plain. A null doc_id draws like an empty
one. Repeated rows give repeated results. All columns are kept, whatever their names.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantgrid.llm.texts import passes

#: Classes of bytes: what begins any other character, a line break, the rest of a character, the end of a sentence.
PLAIN, BREAK, INNER, STOP = range(4)
CLASSES = np.array([INNER if b & 0xC0 == 0x80 else BREAK if b == 10 else STOP if b in b".!?" else PLAIN for b in range(256)], np.uint8)
#: The classes whose bytes end a unit.
UNITS = {"line": (BREAK,), "sentence": (BREAK, STOP)}
MARKS = ("<P>", "<S>", "<M>")
CUTS = "units bigint, prefix bigint, middle bigint"


class WaveletMatrix:
    """Ranks in a sequence of small numbers, from one array of running counts per bit."""

    def __init__(self, values: np.ndarray, bits: int = 2):
        self.levels = []
        for bit in reversed(range(bits)):
            ones = (values >> bit) & 1 == 1
            before = np.zeros(len(values) + 1, np.int64)
            np.cumsum(ones, out=before[1:])
            self.levels.append((bit, before, len(values) - int(before[-1])))
            values = np.concatenate([values[~ones], values[ones]])

    def rank(self, value: int, end: np.ndarray) -> np.ndarray:
        """How often ``value`` stands before each position."""
        start = 0
        for bit, before, zeros in self.levels:
            if value >> bit & 1:
                start, end = zeros + before[start], zeros + before[end]
            else:
                start, end = start - before[start], end - before[end]
        return end - start


def cut_places(data: np.ndarray, offsets: np.ndarray, draws: Sequence[np.ndarray], unit: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each text of a pass: its units, and the characters before the first and the second cut."""
    matrix = WaveletMatrix(CLASSES[data])
    first, last = offsets[:-1], offsets[1:]

    def ends(at: np.ndarray) -> np.ndarray:
        return sum(matrix.rank(kind, at) for kind in UNITS[unit])

    def characters(at: np.ndarray) -> np.ndarray:
        return at - first - matrix.rank(INNER, at) + matrix.rank(INNER, first)

    before = ends(first)
    whole = ends(last) - before
    units = whole + ((last > first) & (ends(np.maximum(last - 1, first)) - before == whole))  # a last unit may lack its end
    chosen = np.sort(np.stack([draw % (units + 1) for draw in draws]), axis=0)
    places = []
    for count in chosen:
        low, high = first.copy(), last.copy()  # the least position with ``count`` ends before it
        while (low < high).any():
            middle = (low + high) // 2
            reached = ends(middle) - before >= count
            low, high = np.where(reached, low, np.minimum(middle + 1, high)), np.where(reached, middle, high)
        places.append(characters(np.where(count == units, last, low)))
    return units, *places


def cuts_of(unit: str):
    """A column function: a text's number of units, and the characters in its prefix and its middle."""

    @F.arrow_udf(CUTS)
    def cuts(text: pa.Array, one: pa.Array, other: pa.Array) -> pa.Array:
        draws = [draw.to_numpy(zero_copy_only=False) for draw in (one, other)]
        columns = np.zeros((3, len(text)), np.int64)
        for row, rows, data, offsets in passes(text):
            units, start, end = cut_places(data, offsets, [draw[row : row + rows] for draw in draws], unit)
            columns[:, row : row + rows] = units, start, end - start
        return pa.StructArray.from_arrays([pa.array(column) for column in columns], ["units", "prefix", "middle"])

    return cuts


def unambiguous(marks: Sequence[str]) -> None:
    """Marks must be found again whatever stands before them, so none may begin with an end of its own."""
    for mark in marks:
        if not mark or any(mark.startswith(mark[-i:]) for i in range(1, len(mark))):
            raise ValueError(f"a mark that overlaps itself can't be found again: {mark!r}")


def fill_in_middle(
    docs: DataFrame, seed: int = 7, share: int = 100, suffix_first: int = 50, unit: str = "line", marks: Sequence[str] = MARKS
) -> DataFrame:
    """Every row as struct ``document``, with units, form, prefix_chars, middle_chars and output.

    ``share`` % of the texts are rearranged, ``suffix_first`` % of them as suffix, prefix, middle
    (form spm), the others as prefix, suffix, middle (psm). The rest are plain: their output is the
    text and their characters are null.
    """
    unambiguous(marks)
    prefix, suffix, middle = (F.lit(mark) for mark in marks)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("bigint") for i in range(4)]
    rows = docs.select(F.struct("*").alias("document"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), F.array(*draws).alias("draws"))
    rows = rows.withColumn("cuts", cuts_of(unit)("text", F.col("draws")[0], F.col("draws")[1]))
    plain = (F.col("text") == "") | (F.col("draws")[2] % 100 >= share)
    for mark in marks:
        plain = plain | F.contains("text", F.lit(mark))
    form = F.when(plain, "plain").when(F.col("draws")[3] % 100 < suffix_first, "spm").otherwise("psm")
    parts = {
        "before": "substring(text, 1, int(cuts.prefix))",
        "between": "substring(text, int(cuts.prefix) + 1, int(cuts.middle))",
        "after": "substring(text, int(cuts.prefix + cuts.middle) + 1)",
    }
    before, between, after = (F.expr(part) for part in parts.values())
    rows = rows.withColumn("form", form)
    arranged = F.when(F.col("form") == "plain", F.col("text")).when(
        F.col("form") == "spm", F.concat(suffix, after, prefix, before, middle, between)
    ).otherwise(F.concat(prefix, before, suffix, after, middle, between))
    moved = F.col("form") != "plain"
    return rows.select(
        "document",
        F.col("cuts.units").alias("units"),
        "form",
        F.when(moved, F.col("cuts.prefix")).alias("prefix_chars"),
        F.when(moved, F.col("cuts.middle")).alias("middle_chars"),
        arranged.alias("output"),
    )


def restored(form: str = "form", output: str = "output", marks: Sequence[str] = MARKS) -> Column:
    """The text that an output was made from; null texts come back empty."""
    prefix, suffix, middle = (mark.replace("\\", "\\\\").replace("'", "\\'") for mark in marks)

    def halves(text: str, mark: str) -> tuple[str, str]:
        """What stands before the first ``mark``, and what after it."""
        at = f"locate('{mark}', {text})"
        return f"substring({text}, 1, {at} - 1)", f"substring({text}, {at} + char_length('{mark}'))"

    def order(first: str, second: str, prefix_leads: bool) -> str:
        one, rest = halves(f"substring({output}, char_length('{first}') + 1)", second)
        two, last = halves(rest, middle)
        return f"concat({one}, {last}, {two})" if prefix_leads else f"concat({two}, {last}, {one})"

    return F.expr(f"CASE {form} WHEN 'psm' THEN {order(prefix, suffix, True)} WHEN 'spm' THEN {order(suffix, prefix, False)} ELSE {output} END")
