"""Near-duplicate documents: an exact Jaccard join over sets of word shingles.

Two documents link when they share at least ``percent`` % of their distinct shingles. Documents
with equal sets form one class and are compared once. A pair can only reach the threshold if it
shares one of the first shingles of both sets in a common order, so classes meet in tiles of
one such shingle and one band of sizes each. The order puts shingles of shared passages last, which keeps tiles
small, and large tiles are cut into parts that spread over the cluster.

Within a tile, sizes and hashed bitmaps decide first: a set's bitmap holds the parity of its
shingles per bit, so the bits in which two bitmaps differ are at most the shingles in which the
sets differ, and bound the overlap from above. What passes is intersected exactly. A tile
hands on just enough pairs to connect its classes, and others only where those fail the exact
test. So every link between different sets counts, without listing the pairs of a group.

Words are separated by ASCII white space, with A-Z lower-cased. A text of fewer words than a
shingle is one shingle; null and wordless texts are empty and link with nothing. Repeated rows
link. Columns other than doc_id and text are ignored by :func:`link_near_duplicates` and kept,
whatever their names, by :func:`drop_near_duplicates`.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantgrid.llm.graph import components
from plantgrid.llm.texts import lower_table, mixed, passes, prefix_hashes, span_hashes, word_spans, written

LOWER = lower_table()
WORD = np.array([not (b == 32 or 9 <= b <= 13) for b in range(256)])
#: Cells in which shingles are counted for the common order.
CELLS = 1 << 22
#: Widest bitmap, in bits.
WIDEST = 4096
#: Classes in one part of a tile.
PART = 4096


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int, rank: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each document with the document's place, ordered by document,
    ``rank`` of their cell and value."""
    data = LOWER[data]
    starts, ends, first = word_spans(data, offsets, WORD)
    hashes = span_hashes(prefix_hashes(data), starts, ends)
    counts = np.diff(first)
    doc = np.repeat(np.arange(len(counts)), counts)
    left = first[1:][doc] - np.arange(len(doc))  # words from here to the document's end
    shingle = np.zeros(len(doc), np.uint64)
    for i in range(words):
        inside = np.flatnonzero(left > i)
        shingle[inside] = mixed(shingle[inside] + hashes[inside + i] * np.uint64(2 * i + 3))
    whole = (left >= words) | ((counts[doc] < words) & (left == counts[doc]))
    doc, shingle = doc[whole], shingle[whole]
    keys = (shingle, doc) if rank is None else (shingle, rank[shingle % np.uint64(CELLS)], doc)
    order = np.lexsort(keys)
    doc, shingle = doc[order], shingle[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (shingle[1:] != shingle[:-1])
    return doc[new], shingle[new]


def common_cells(docs: DataFrame, words: int, most: int = 200_000) -> np.ndarray:
    """A rank for every cell of shingles: 0, or higher the more documents share its shingles.

    Each task reports the cells that stand out among its own; at most ``most`` get a rank.
    The ranks only steer how much work the join has, never its result.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(CELLS, np.int32)
        for batch in batches:
            for _, _, data, offsets in passes(batch.column("text")):
                _, shingles = shingle_sets(data, offsets, words)
                np.add.at(cells, (shingles % np.uint64(CELLS)).astype(np.int64), 1)
        usual = cells.mean()
        high = np.flatnonzero(cells > usual + 5 * np.sqrt(usual) + 2)
        yield pa.RecordBatch.from_pydict({"cell": high, "documents": cells[high].astype(np.int64)})

    found = docs.select("text").mapInArrow(count, "cell bigint, documents bigint").groupBy("cell").agg(F.sum("documents").alias("n"))
    top = found.where("n >= 8").orderBy(F.desc("n"), "cell").limit(most).toPandas()
    rank = np.zeros(CELLS, np.uint8)
    rank[top["cell"].to_numpy(np.int64)] = np.clip(np.log2(top["n"].to_numpy(float)) * 6, 1, 255).astype(np.uint8)
    return rank


def summaries(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Per document: the size and identity of its set, its bitmap and its first shingles."""
    rank = docs.sparkSession.sparkContext.broadcast(common_cells(docs, words))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, rows, data, offsets in passes(batch.column("text")):
                doc, shingles = shingle_sets(data, offsets, words, rank.value)
                size = np.bincount(doc, minlength=rows)
                first = np.cumsum(size) - size
                width = np.clip(2 ** np.ceil(np.log2(np.maximum(size, 1))).astype(np.int64), 64, WIDEST)
                base = np.cumsum(width) - width
                bits = base[doc] + (mixed(shingles) % width[doc].astype(np.uint64)).astype(np.int64)
                bitmap = np.packbits(np.bincount(bits, minlength=int(width.sum())).astype(np.uint8) & 1).tobytes()
                sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(x)]) for x in (shingles, mixed(shingles + np.uint64(1)))]
                identity = np.stack([s[first + size] - s[first] for s in sums], 1)
                ahead = size - -(-size * percent // 100) + 1
                keys = shingles.view(np.int64)
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": batch.column("doc_id").slice(row, rows),
                        "size": size.astype(np.int64),
                        "identity": pa.array([i.tobytes() for i in identity], pa.binary()),
                        "bitmap": pa.array([bitmap[b // 8 : (b + w) // 8] for b, w in zip(base.tolist(), width.tolist())], pa.binary()),
                        "keys": pa.array([keys[f : f + min(a, n)] for f, a, n in zip(first.tolist(), ahead.tolist(), size.tolist())], pa.list_(pa.int64())),
                    }
                )

    return written(docs.mapInArrow(run, "doc_id bigint, size bigint, identity binary, bitmap binary, keys array<bigint>"), "shingle-summaries")


@dataclass
class Member:
    """A class in a tile; ``bits`` is its bitmap of ``width`` bits as one number.

    ``own`` tells whether it belongs to the tile's band of sizes or visits from the one below.
    """

    node: int
    size: int
    width: int
    bits: int
    own: bool
    component: int
    failed: set[int]


def most_overlap(one: Member, other: Member, percent: int) -> int:
    """The most shingles that sizes and bitmaps let two sets share; 0 if that can't reach the threshold."""
    low, high = (one, other) if one.size < other.size else (other, one)
    if low.size * 100 < high.size * percent:
        return 0
    bits, width = high.bits, high.width
    while width > low.width:  # parities of a wider bitmap fold into a narrower one
        width //= 2
        bits = (bits >> width) ^ (bits & ((1 << width) - 1))
    overlap = (low.size + high.size - (low.bits ^ bits).bit_count()) // 2
    return overlap if overlap * 100 >= (low.size + high.size - overlap) * percent else 0


def first_partners(tile: list[Member], percent: int) -> Iterator[tuple[Member, Member]]:
    """Just enough pairs that may link to connect whatever they can connect."""
    trees: list[list[Member]] = []
    for one in tile:
        joined, apart = [one], []
        for tree in trees:
            partner = next((o for o in tree if (one.own or o.own) and most_overlap(one, o, percent)), None)
            if partner is None:
                apart.append(tree)
            else:
                yield one, partner
                tree += joined
                joined = tree
        trees = [*apart, joined]


def more_partners(tile: list[Member], percent: int, most: int) -> Iterator[tuple[Member, Member]]:
    """Untested pairs that may link two components, the likeliest first.

    No class gets more than ``most`` partners from one component.
    """
    groups: dict[int, list[Member]] = defaultdict(list)
    taken: Counter[tuple[int, int]] = Counter()
    for one in tile:
        likely = []
        for component, group in groups.items():
            if component != one.component and taken[one.node, component] < most:
                for o in group:
                    if (one.own or o.own) and taken[o.node, one.component] < most and o.node not in one.failed:
                        if overlap := most_overlap(one, o, percent):
                            likely.append((overlap / o.size, o))
        for _, o in sorted(likely, key=lambda pair: -pair[0]):
            if taken[one.node, o.component] < most and taken[o.node, one.component] < most:
                taken[one.node, o.component] += 1
                taken[o.node, one.component] += 1
                yield one, o
        groups[one.component].append(one)


def partners(tile: list[Member], percent: int, most: int) -> Iterator[tuple[Member, Member]]:
    return more_partners(tile, percent, most) if most else first_partners(tile, percent)


def tiles(classes: DataFrame, percent: int) -> DataFrame:
    """One row per class and tile it belongs to.

    A tile holds the classes of one band of sizes that share a key, and as visitors those of the band
    below, since sets that link lie at most one band apart. A large tile is cut into parts.
    """
    # a little wider than the greatest ratio of linked sizes, so that rounding can't part them by two bands
    band = F.floor(F.log("size") / F.log(F.lit(100 / percent + 0.05)))
    banded = classes.select("node", "keys", F.explode(F.array(band, band + 1)).alias("band"), band.alias("home"))
    keyed = banded.select("node", (F.col("band") == F.col("home")).alias("own"), "band", F.explode("keys").alias("key"))
    keyed = keyed.select("node", "own", F.xxhash64("key", "band").alias("key"))
    counts = keyed.groupBy("key").agg(F.count("*").alias("members"), F.max("own").alias("any"))
    counts = written(counts.where("members > 1 AND any").select("key", F.expr(f"int(ceil(members / {PART}))").alias("parts")), "shared-keys")
    shared = keyed.join(counts, "key").withColumn("part", F.expr("int(pmod(xxhash64(node), parts))"))
    pairs = F.expr("transform(sequence(0, parts - 1), p -> struct(least(p, part) as low, greatest(p, part) as high))")
    return written(shared.select("node", "own", "key", F.inline(pairs)), "shingle-tiles")


def compare(rows: DataFrame, classes: DataFrame, percent: int, most: int, connected: DataFrame, failed: DataFrame) -> DataFrame:
    """Pairs (a, b) that may link and aren't tested, with their tile's key.

    ``most`` is 0 at first. Later it bounds a class's partners from one component; ``connected`` then holds
    the components found so far, and ``failed`` the pairs tested in vain.
    """
    both = failed.select("a", "b").union(failed.select("b", "a"))
    known = both.groupBy(F.col("a").alias("node")).agg(F.collect_list("b").alias("failed"))
    details = classes.select("node", "size", "bitmap").join(connected, "node", "left").join(known, "node", "left")
    details = details.withColumn("component", F.coalesce("component", "node"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, members, found = None, [], []
        for batch in batches:
            for key, low, high, node, size, bitmap, own, component, failed in zip(*(column.to_pylist() for column in batch.columns)):
                if tile != (key, low, high):
                    found += [(min(a.node, b.node), max(a.node, b.node), tile[0]) for a, b in partners(members, percent, most)]
                    tile, members = (key, low, high), []
                members.append(Member(node, size, 8 * len(bitmap), int.from_bytes(bitmap, "big"), own, component, set(failed or ())))
            yield pairs_of(found)
            found = []
        yield pairs_of([(min(a.node, b.node), max(a.node, b.node), tile[0]) for a, b in partners(members, percent, most)])

    members = rows.join(details, "node").select("key", "low", "high", "node", "size", "bitmap", "own", "component", "failed")
    members = members.repartition("key", "low", "high").sortWithinPartitions("key", "low", "high", "size", "node")
    return members.mapInArrow(run, "a bigint, b bigint, key bigint")


def pairs_of(found: list[tuple[int, int, int]]) -> pa.RecordBatch:
    columns = zip(*found) if found else ([], [], [])
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["a", "b", "key"])


def exact(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs with ``linked``, by intersecting their sorted sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for one, other in zip(batch.column("one"), batch.column("other")):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (one, other))
                overlap = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(overlap * 100 >= (len(x) + len(y) - overlap) * percent)
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(linked, pa.bool_())], ["a", "b", "linked"])

    one = sets.select(F.col("node").alias("a"), F.col("shingles").alias("one"))
    other = sets.select(F.col("node").alias("b"), F.col("shingles").alias("other"))
    return pairs.select("a", "b").distinct().join(one, "a").join(other, "b").mapInArrow(run, "a bigint, b bigint, linked boolean")


def sets_of(docs: DataFrame, classes: DataFrame, nodes: DataFrame, words: int) -> DataFrame:
    """The whole sorted sets of some classes, from the text of one document each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, rows, data, offsets in passes(batch.column("text")):
                doc, shingles = shingle_sets(data, offsets, words)
                bounds = np.searchsorted(doc, np.arange(rows + 1)).tolist()
                sets = [shingles[a:b] for a, b in zip(bounds, bounds[1:])]
                ids = [np.array([s.sum(dtype=np.uint64), mixed(s + np.uint64(1)).sum(dtype=np.uint64)]).tobytes() for s in sets]
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.binary()), pa.array([s.tobytes() for s in sets], pa.binary())], ["identity", "shingles"])

    wanted = classes.join(nodes, "node", "left_semi").select("node", "doc_id", "identity")
    ids = wanted.select("doc_id").distinct()
    texts = docs.join(ids, docs["doc_id"].eqNullSafe(ids["doc_id"]), "left_semi").select("text")
    found = texts.mapInArrow(run, "identity binary, shingles binary").dropDuplicates(["identity"])
    return written(found.join(wanted, "identity").select("node", "shingles"), "shingle-sets")


def connect(docs: DataFrame, classes: DataFrame, words: int, percent: int) -> DataFrame:
    """The connected components of all links between classes: node, component.

    Every tile proposes just enough pairs to connect its classes. Where some fail the exact test, the
    tile proposes others, more of them each time, until none is left that could still connect anything.
    """
    spark, rows, most = docs.sparkSession, tiles(classes, percent), 0
    joined = spark.createDataFrame([], "node bigint, component bigint")
    links = failed = spark.createDataFrame([], "a bigint, b bigint")
    sets = None
    while True:
        pairs = written(compare(rows, classes, percent, most, joined, failed), "possible-links")
        if sets is None:  # whatever may link in some tile is proposed there at once
            sets = sets_of(docs, classes, pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), words)
        tested = written(exact(pairs, sets, percent), "tested-links")
        new = tested.where("linked").select("a", "b")
        if not new.isEmpty():
            links = links.union(new)
            joined = components(links)
        missed = tested.where("NOT linked").select("a", "b")
        if missed.isEmpty():
            return joined
        failed, most = failed.union(missed), most * 32 or 2
        rows = written(rows.join(pairs.join(missed, ["a", "b"], "left_semi").select("key").distinct(), "key", "left_semi"), "open-tiles")


def link_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Per document: doc_id, n_shingles and component_id, the least doc_id reachable by links."""
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = summaries(docs, words, percent)
    grouped = found.where("size > 0").groupBy("identity")
    classes = grouped.agg(F.min("doc_id").alias("doc_id"), *[F.first(c).alias(c) for c in ("size", "bitmap", "keys")])
    classes = written(classes.withColumn("node", F.monotonically_increasing_id()), "shingle-classes")
    joined = connect(docs, classes, words, percent)
    labels = classes.select("identity", "doc_id", "node").join(joined, "node", "left")
    labels = labels.withColumn("component", F.coalesce("component", "node"))
    least = labels.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    labels = labels.join(least, "component").select("identity", "component_id")
    result = found.select("doc_id", "size", F.when(F.col("size") > 0, F.col("identity")).alias("identity")).join(labels, "identity", "left")
    return result.select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The documents, all columns, with only the one of least doc_id from each linked group.

    Rows that share that doc_id stay together.
    """
    linked = link_near_duplicates(docs, words, percent).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(linked, "doc_id", "left_anti").select(docs.columns)
