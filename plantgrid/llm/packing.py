"""Best-fit packing of tokenised documents into sequences of a fixed length.

Only documents longer than a sequence are cut. The packing is planned over the histogram of
piece lengths, which has at most as many rows as a sequence has tokens, whatever the corpus:
lengths in falling order go where the least room is left. The plan names, for ranges of ranks
within a length, the sequences and offsets they take; pieces then take their places by joining
on length and rank.

A null or empty text is the closing token alone. Repeated rows are packed each on its own.
Columns other than doc_id and text are ignored.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantgrid.llm.texts import written
from plantgrid.llm.tokens import MEMORY, SMALL_MEMORY, encoder, tokenizer_file

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids binary, task int, place bigint"
PLAN = "length bigint, first_rank bigint, last_rank bigint, first_sequence bigint, each bigint, offset bigint"


def token_pieces(docs: DataFrame, capacity: int = 4096, tokenizer: str | None = None, end_id: int = 1, remember: bool = True) -> DataFrame:
    """The documents' token ids, each closed by ``end_id``, in pieces of at most ``capacity``.

    ``ids`` holds little-endian unsigned 32-bit numbers. ``task`` and ``place`` number the
    pieces of each length; the result is written, so the numbers hold. Workers ``remember`` the words
    they have met, or only a small number of them if other steps need the memory.
    """
    path, end = tokenizer_file(tokenizer), end_id.to_bytes(4, "little")
    memory = MEMORY if remember else SMALL_MEMORY

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, places = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows = []
            for doc, ids in zip(batch.column("doc_id").to_pylist(), encoder(path, memory).encode(batch.column("text").to_pylist())):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    length = len(part) // 4
                    rows.append((doc, piece, at // 4, length, part, task, places[length]))
                    places[length] += 1
            names = ("doc_id", "piece", "start", "length", "ids", "task", "place")
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64())
            columns = zip(*rows) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    source = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return written(source.mapInArrow(run, PIECES), "token-pieces")


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places for ``counts[length]`` pieces of each length, as rows of the plan.

    Pieces ``first_rank`` to ``last_rank`` (exclusive) of a length fill sequences from
    ``first_sequence`` on, ``each`` side by side in one sequence from ``offset``.
    """
    room: list[int] = [capacity]  # the amounts of room that some sequence has left, in order
    free: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room: runs of sequences (first, count)
    plan, opened = [], 0

    def leave(left: int, first: int, count: int) -> None:
        if left and count:
            if not free[left] and left != capacity:
                insort(room, left)
            free[left].append((first, count))

    for length in sorted(counts, reverse=True):
        rank, total = 0, counts[length]
        while rank < total:
            left = room[bisect_left(room, length)]
            each = left // length
            if free[left]:
                first, count = free[left].pop()
                if not free[left] and left != capacity:
                    room.remove(left)
            else:
                first, count = opened, -(-(total - rank) // each)
                opened += count
            full = min(count, (total - rank) // each)
            if full:
                plan.append((length, rank, rank + full * each, first, each, capacity - left))
                leave(left - each * length, first, full)
                rank += full * each
            if full < count:
                rest = total - rank
                if rest:
                    plan.append((length, rank, total, first + full, rest, capacity - left))
                    leave(left - rest * length, first + full, 1)
                    rank, full = total, full + 1
                leave(left, first + full, count - full)
    return plan


def placed(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """The pieces with ``sequence_id`` and ``offset``; columns other than task and place stay."""
    spark = pieces.sparkSession
    counts = pieces.groupBy("length", "task").count()
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("length", "task", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("base"))
    histogram = {r[0]: r[1] for r in counts.groupBy("length").agg(F.sum("count")).collect()}
    plan = spark.createDataFrame(best_fit(histogram, capacity), PLAN)
    ranked = pieces.join(bases, ["length", "task"]).withColumn("rank", F.col("base") + F.col("place"))
    # the plan's size follows the sequence length, not the corpus
    slots = ranked.join(F.broadcast(plan), "length").where("rank >= first_rank and rank < last_rank")
    return slots.select(
        *[c for c in pieces.columns if c not in ("task", "place")],
        F.expr("first_sequence + (rank - first_rank) div each").alias("sequence_id"),
        F.expr("offset + (rank - first_rank) % each * length").alias("offset"),
    )
