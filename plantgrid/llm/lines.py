r"""Removal of line runs that repeat earlier text, found by winnowing over line hashes.

A run is ``run`` consecutive lines, or fewer that hold at least ``words`` words together, so a long
passage counts however few lines it fills. A line goes when it lies in a run that also stands earlier,
in the same or another document (documents in order of doc_id, lines from top to bottom), so
the first appearance of every passage stays. Overlaps count.

The smallest line hash of every run is a fingerprint: two equal runs share theirs, so only
the surroundings of repeated fingerprints have to be compared. All
steps are Spark expressions, aggregations and joins.

A blank line belongs to the line before it, and white space at a line's end is not compared.
Words are separated by white space. A null text has no lines and stays null; a text that holds no
run stays as it is. Rows
that repeat both doc_id and text count as one document and get equal results. All columns are
kept, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantgrid.llm.texts import written

#: A line break before a line that is not blank.
BREAK = r"\n(?=[^\n]*\S)"


def hashed_lines(docs: DataFrame, words: int) -> DataFrame:
    """Per document: id, text hash, the hashes of its lines and their numbers of words, counted up to ``words``."""
    lines = F.expr(rf"transform(split(text, r'{BREAK}'), line -> xxhash64(trim(TRAILING ' \t\r\n' FROM line)))")
    sizes = F.expr(rf"transform(split(text, r'{BREAK}'), line -> least(regexp_count(line, r'\S++'), {words}))")
    rows = docs.where(F.col("text").isNotNull())
    return rows.select("doc_id", F.xxhash64("text").alias("version"), lines.alias("lines"), sizes.alias("sizes"))


def is_run(start: str, length: str, sizes: str, run: int, words: int) -> str:
    """Whether ``length`` lines from ``start`` (counted from 0) are a run."""
    return f"({length} = {run} or aggregate(slice({sizes}, int({start}) + 1, {length}), 0, (sum, size) -> sum + size) >= {words})"


def fingerprints(lines: DataFrame, run: int, words: int) -> DataFrame:
    """The least line hash of every run of lines, each place once.

    ``around`` has the hashes of all lines within a run's length and ``sizes`` their numbers of
    words, the first of them at ``start``; the fingerprint is the line at ``mark`` among them.
    """
    starts = f"filter(sequence(0, size(lines) - 1), i -> i + n <= size(lines) and {is_run('i', 'n', 'sizes', run, words)})"
    least = f"""array_distinct(flatten(transform(sequence(1, {run}), n -> transform({starts},
        i -> i - 1 + array_position(slice(lines, i + 1, n), array_min(slice(lines, i + 1, n)))))))"""
    places = lines.select("doc_id", "version", "lines", "sizes", F.explode(F.expr(least)).alias("place"))
    start = f"greatest(place - {run - 1}, 0L)"
    return places.select(
        "doc_id",
        "version",
        F.expr(start).alias("start"),
        F.expr(f"int(place - {start})").alias("mark"),
        F.expr("lines[int(place)]").alias("fingerprint"),
        F.expr(f"slice(lines, int({start}) + 1, int(place + {run} - {start}))").alias("around"),
        F.expr(f"slice(sizes, int({start}) + 1, int(place + {run} - {start}))").alias("sizes"),
    )


def repeated_runs(lines: DataFrame, run: int, words: int) -> DataFrame:
    """Every run of lines that has an earlier equal: doc_id, version, place of its first line and number of lines."""
    marks = fingerprints(lines, run, words)
    often = marks.groupBy("fingerprint").count().where("count > 1").select("fingerprint")
    often = written(often, "line-fingerprints")
    # from a repeated fingerprint the comparison extends both ways: to every run that holds it
    shifts = f"""flatten(transform(sequence(1, {run}), n -> transform(
        filter(sequence(greatest(mark - n + 1, 0), mark), i -> i + n <= size(around) and {is_run("i", "n", "sizes", run, words)}),
        i -> struct(i as shift, n as length))))"""
    near = marks.join(often, "fingerprint", "left_semi").select("doc_id", "version", "start", "around", F.inline(F.expr(shifts)))
    runs = near.select(
        F.expr("struct(doc_id, version, start + shift as start)").alias("at"), F.expr("slice(around, shift + 1, length)").alias("run")
    )
    runs = written(runs, "line-run-places")
    first = runs.groupBy("run").agg(F.min("at").alias("first"), F.max("at").alias("last")).where("first != last")
    first = written(first.select("run", "first"), "line-runs")
    return runs.join(first, "run").where("at != first").select("at.*", F.size("run").alias("length"))


def drop_repeated_lines(docs: DataFrame, run: int = 3, words: int = 50) -> DataFrame:
    """The documents with shortened texts, and columns n_lines and n_removed in a struct ``lines``.

    The result has columns ``document`` (a struct of the input's columns, with the new text) and
    ``lines``.
    """
    lines = written(hashed_lines(docs, words), "line-hashes")
    removed = (
        repeated_runs(lines, run, words)
        .select("doc_id", "version", F.explode(F.expr("sequence(start, start + length - 1)")).alias("line"))
        .groupBy("doc_id", "version")
        .agg(F.collect_set("line").alias("removed"))
    )
    removed = written(removed, "removed-lines")
    rows = docs.select(F.struct("*").alias("document"), F.xxhash64("text").alias("text_version"))
    same = rows["document.doc_id"].eqNullSafe(removed["doc_id"]) & (rows["text_version"] == removed["version"])
    # what is removed grows with the corpus, so it is never sent to every executor
    marked = rows.join(removed.hint("merge"), same, "left").withColumn("pieces", F.expr(rf"split(document.text, r'{BREAK}')"))
    kept = F.expr("transform(array_except(sequence(0L, size(pieces) - 1L), removed), i -> pieces[int(i)])")
    text = F.when(F.col("removed").isNull(), F.col("document.text")).otherwise(F.array_join(kept, "\n"))
    return marked.select(
        F.col("document").withField("text", text).alias("document"),
        F.struct(
            F.greatest(F.size("pieces"), F.lit(0)).cast("long").alias("n_lines"),
            F.coalesce(F.size("removed"), F.lit(0)).cast("long").alias("n_removed"),
        ).alias("lines"),
    )
