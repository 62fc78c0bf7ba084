r"""Credentials in texts, found with Spark's own expressions.

Clear credentials are reported wherever they stand: assignments to a password-like name,
access key identifiers, and long hexadecimal strings. Other traces are too common to report
alone: login names, random-looking strings and endpoints. Such weak candidates are reported
only when a part that complements them lies within ``scope`` characters of the same text: a
login name or an endpoint needs a secret nearby, a random-looking string needs an identifier
or an endpoint.

Parts are located by summing the lengths of the pieces between matches, so no text is scanned
more than once per pattern, and linked by an interval join on blocks of the text.

A null text is an empty one; repeated rows are separate documents with equal results; other
columns of the documents are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantgrid.llm.texts import written

#: kind: (pattern, group that holds the value, least length of that value, role)
CLEAR = {
    "assign": (
        r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
        "secret",
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20, "identifier"),
    "hex": (r"[0-9a-f]{24,}+", 0, 24, "secret"),
}
WEAK = {
    "login": (r"""((?i)username|user|login|client_?id)["']?\x20*[:=]\x20*["']?([A-Za-z0-9@._-]+)""", 2, 3, "identifier"),
    "random": (r"[A-Za-z0-9+/_.=-]{32,}+", 0, 32, "secret"),
    "endpoint": (r"""https?://[^\s"'<>]++|[0-9]{1,3}(?:\.[0-9]{1,3}){3}:[0-9]++""", 0, 8, "endpoint"),
}
PARTS = CLEAR | WEAK
KINDS = list(PARTS)
ROLES = {kind: part[3] for kind, part in PARTS.items()}


def matches(kind: str) -> Column:
    """Every match of a kind: characters since the match before, own length, whether it holds."""
    pattern, group, least, _ = PARTS[kind]
    text, regex = F.col("text"), F.lit(pattern)
    value = F.regexp_extract_all(text, regex, F.lit(group))
    zipped = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        F.regexp_extract_all(text, regex, F.lit(0)).alias("whole"),
        value.alias("value"),
    )

    def holds(value: Column) -> Column:
        enough = F.length(value) >= least
        if kind == "random":
            return enough & value.rlike("[0-9]") & value.rlike("[a-z]") & value.rlike("[A-Z]")
        return enough

    found = F.transform(
        zipped,
        lambda m: F.struct(
            F.lit(KINDS.index(kind)).alias("kind"),
            F.length(m["gap"]).alias("gap"),
            F.length(m["whole"]).alias("size"),
            holds(m["value"]).alias("holds"),
        ),
    )
    empty = F.expr("cast(array() as array<struct<kind:int,gap:int,size:int,holds:boolean>>)")
    return F.when(text.rlike(pattern), F.filter(found, lambda m: m["size"].isNotNull())).otherwise(empty)


def located(rows: DataFrame) -> DataFrame:
    """One row per part: row, kind, start and end in characters (end exclusive)."""
    before = Window.partitionBy("row", "part.kind").orderBy("place")
    parts = rows.select("row", F.posexplode("found").alias("place", "part"))
    end = F.sum(F.col("part.gap") + F.col("part.size")).over(before)
    parts = parts.select("row", "part.kind", "part.holds", end.alias("end"), (end - F.col("part.size")).alias("start"))
    return parts.where("holds").select("row", "kind", "start", "end")


def linked(parts: DataFrame, scope: int) -> DataFrame:
    """The weak parts that have a complementary part within ``scope`` characters.

    Each part stands in all blocks from its start to its end, and a weak part also looks in the
    blocks next to its own, so parts inside a long one meet it. A weak part that ends where a clear one ends is that one's value.
    """
    role = F.element_at(F.array(*[F.lit(ROLES[k]) for k in KINDS]), F.col("kind") + 1)
    sided = parts.withColumn("role", role)
    blocks = F.expr(f"sequence(start div {scope}, end div {scope})")
    others = sided.select(
        "row", F.explode(blocks).alias("block"), *[F.col(c).alias(f"other_{c}") for c in ("kind", "start", "end", "role")]
    )
    around = F.expr(f"sequence(start div {scope} - 1, end div {scope} + 1)")
    weak = sided.where(F.col("kind") >= len(CLEAR)).withColumn("block", F.explode(around))
    near = (F.col("other_start") - F.col("end") <= scope) & (F.col("start") - F.col("other_end") <= scope)
    pairs = weak.join(others, ["row", "block"]).where(near)
    completes = (F.col("role") != F.col("other_role")) & ((F.col("role") == "secret") | (F.col("other_role") == "secret"))
    same = (F.col("other_kind") < len(CLEAR)) & (F.col("end") == F.col("other_end"))
    verdict = pairs.groupBy("row", "kind", "start", "end").agg(
        F.bool_or(completes).alias("complete"), F.bool_or(same).alias("same")
    )
    return verdict.where("complete and not same").select("row", "kind", "start", "end")


def find_secrets(docs: DataFrame, scope: int = 200) -> DataFrame:
    """Per document: doc_id and spans, an array of (start, kind, end) ordered by start and kind.

    ``kind`` counts through ``KINDS``: the clear kinds come first.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = texts.select("doc_id", F.concat(*[matches(kind) for kind in KINDS]).alias("found"))
    rows = written(found.withColumn("row", F.monotonically_increasing_id()), "secret-parts")
    parts = located(rows.where(F.size("found") > 0))
    spans = parts.where(F.col("kind") < len(CLEAR)).union(linked(parts, scope))
    spans = spans.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "kind", "end"))).alias("spans"))
    empty = F.expr("cast(array() as array<struct<start:bigint,kind:int,end:bigint>>)")
    return rows.select("row", "doc_id").join(spans, "row", "left").select("doc_id", F.coalesce("spans", empty).alias("spans"))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ","
    )
