"""Benchmark decontamination with one Aho-Corasick automaton.

Test items are cut into windows of consecutive words; all windows go into one automaton, and
each document is scanned once. Words are runs of ASCII letters and digits and of any
characters beyond ASCII, with A-Z lower-cased; everything else only separates them.

Results for odd input: a null or wordless text has no words and no hits; an item of fewer
words than a window is one window; an item without words matches nothing; repeated rows give
repeated results; :func:`drop_contaminated` keeps every column of the documents, whatever its name.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantgrid.llm.texts import written

#: UTF-8 bytes: A-Z to lower case, every other ASCII byte that is no letter or digit to a space.
NORMAL = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
    for b in range(256)
)

HIT_TYPE = pa.list_(
    pa.struct([("start", pa.int64()), ("end", pa.int64()), ("item", pa.string()), ("first", pa.int64()), ("last", pa.int64())])
)
HIT_SQL = "array<struct<start:bigint,end:bigint,item:string,first:bigint,last:bigint>>"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(NORMAL).split()


def windows_of(items: list[tuple[str, str | None]], window: int) -> dict[bytes, list[str]]:
    """Each distinct window of the items with the ids of the items that hold it."""
    found: dict[bytes, set[str]] = defaultdict(set)
    for item, text in items:
        words = words_of(text)
        for i in range(max(1, len(words) - window + 1) if words else 0):
            found[b" " + b" ".join(words[i : i + window]) + b" "].add(item)
    return {key: sorted(ids) for key, ids in found.items()}


def item_blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[list[tuple[str, str]]]:
    """The items in blocks of bounded size, so one automaton's memory has a bound."""
    block, size = [], 0
    for row in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        if block and size + len(row[1] or "") > block_bytes:
            yield block
            block, size = [], 0
        block.append((row[0] or "", row[1]))
        size += len(row[1] or "")
    if block:
        yield block


def hits_in(text: str, words: list[bytes], ends: list[tuple[int, tuple[int, list[str]]]], flat: str) -> list[dict]:
    """Matches in the joined words, mapped to word places and code points of the text.

    A match ends at a space of ``flat``; the spaces before it count its last word.
    """
    raw = text.encode()
    normal = raw.translate(NORMAL)
    starts, at = [], 0
    for word in words:
        at = normal.index(word, at)
        starts.append(at)
        at += len(word)
    found, seen, spaces = [], 0, 0
    point, point_at = 0, 0
    chars: dict[int, int] = {}
    places = []
    for end, (length, ids) in ends:
        spaces += flat.count(" ", seen, end)
        seen = end
        places.append((spaces - length, spaces - 1, ids))
    for byte in sorted({starts[f] for f, _, _ in places} | {starts[z] + len(words[z]) for _, z, _ in places}):
        point += len(raw[point_at:byte].decode())
        point_at = byte
        chars[byte] = point
    for first, last, ids in places:
        start, end = chars[starts[first]], chars[starts[last] + len(words[last])]
        found += [{"start": start, "end": end, "item": i, "first": first, "last": last} for i in ids]
    return found


def scan(windows: dict[bytes, list[str]], with_text: bool):
    """A batch function that counts words and adds each document's hits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = ahocorasick.Automaton()
        for key, ids in windows.items():
            automaton.add_word(key.decode("latin-1"), (key.count(b" ") - 1, ids))
        automaton.make_automaton()
        for batch in batches:
            counts, hits = [], []
            for text in batch.column("text"):
                text = text.as_py() or ""
                words = words_of(text)
                flat = (b" " + b" ".join(words) + b" ").decode("latin-1")
                ends = list(automaton.iter(flat)) if windows and words else []
                counts.append(len(words))
                hits.append(hits_in(text, words, ends, flat) if ends else [])
            kept = {n: batch.column(n) for n in batch.schema.names if n != "text" or with_text}
            yield pa.RecordBatch.from_pydict(
                kept | {"n_words": pa.array(counts, pa.int64()), "new_hits": pa.array(hits, HIT_TYPE)}
            )

    return run


def scanned(docs: DataFrame, columns: list[str], benchmark: DataFrame, window: int, block_bytes: int) -> DataFrame:
    """Each row's ``columns`` as struct ``row``, with its n_words and hits."""
    found = docs.select(F.struct(*columns).alias("row"), "text", F.expr(f"cast(array() as {HIT_SQL})").alias("hits"))
    blocks = item_blocks(benchmark, block_bytes)
    block, following = next(blocks, []), next(blocks, None)
    while True:
        more = following is not None
        carried = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in found.schema if f.name != "text" or more)
        schema = f"{carried}, n_words bigint, new_hits {HIT_SQL}"
        found = found.mapInArrow(scan(windows_of(block, window), more), schema)
        found = found.withColumn("hits", F.concat("hits", "new_hits")).drop("new_hits")
        if not more:
            return found
        found = written(found.drop("n_words"), "benchmark-scan")
        block, following = following, next(blocks, None)


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = 10, block_bytes: int = 32 << 20) -> DataFrame:
    """Per document: doc_id, n_words and hits.

    A hit is one occurrence of a window of one item: ``start`` and ``end`` in code points of
    the original text (end exclusive), ``item``, and the places ``first`` and ``last`` of its
    words. A benchmark larger than ``block_bytes`` is scanned in several passes, each with an
    automaton of its own, so memory stays bounded.
    """
    return scanned(docs, ["doc_id"], benchmark, window, block_bytes).select("row.doc_id", "n_words", "hits")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10, block_bytes: int = 32 << 20) -> DataFrame:
    """The documents, all columns, without those that hold a window of a test item."""
    found = scanned(docs, docs.columns, benchmark, window, block_bytes)
    return found.where(F.size("hits") == 0).select("row.*")


def hit_words(hits: str = "hits") -> Column:
    """Number of distinct words inside hits: the size of the union of their word intervals."""
    return F.expr(
        f"""aggregate(array_sort(transform({hits}, h -> struct(h.first as first, h.last as last))),
                      named_struct('n', bigint(0), 'seen', bigint(-1)),
                      (a, h) -> named_struct('n', a.n + greatest(h.last - greatest(h.first - 1, a.seen), bigint(0)),
                                             'seen', greatest(a.seen, h.last)),
                      a -> a.n)"""
    )
