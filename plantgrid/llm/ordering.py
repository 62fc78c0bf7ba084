"""Token sequences materialised in training order, as shards that are read front to back.

The documents' token ids, each document closed by ``end_id``, run on through sequences of a fixed
number of tokens. A keyed Feistel permutation gives every sequence its slot in the global
order: it shuffles 0..n-1 without a table, and cycle-walking keeps it inside that range. Range
partitions then write shards of equal stride, so sequence ``slot`` lies at a known byte of a known
shard, and a reader that stopped goes on where it was.

Null and empty texts are the closing token alone. The last sequence of each task is filled up
with ``end_id``. Repeated rows are written each. Columns other than text are ignored. A tokenizer
with ids above 65,535 stops the run. The order holds for the written sequences; sequences written anew
from another split of the documents are other ones, so keep them to repeat an order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantgrid.llm.texts import mixed, written
from plantgrid.llm.tokens import encoder, tokenizer_file

ROUNDS = 6
SHARD = "shard bigint, first_slot bigint, sequences int, stride int, data binary"


def permuted(index: np.ndarray, count: int, key: int) -> np.ndarray:
    """The slot of each index: a permutation of 0..count-1 that depends on ``key``."""
    half = np.uint64(max(1, (max(count - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = mixed(np.arange(1, ROUNDS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(key))
    slots, outside = index.astype(np.uint64), np.arange(len(index))
    while len(outside):
        left, right = slots[outside] >> half, slots[outside] & mask
        for round_key in keys:
            left, right = right, left ^ (mixed(right + round_key) & mask)
        slots[outside] = (left << half) | right
        outside = outside[slots[outside] >= count]
    return slots.astype(np.int64)


def token_sequences(docs: DataFrame, length: int, tokenizer: str | None = None, end_id: int = 1) -> DataFrame:
    """Sequences of ``length`` ids as little-endian unsigned 16-bit numbers, written and numbered by task and place."""
    path = tokenizer_file(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, place, rest, stride = TaskContext.get().partitionId(), 0, b"", 2 * length
        end = np.array([end_id], "<u2").tobytes()

        def rows(sequences: list[bytes]) -> pa.RecordBatch:
            numbers = np.arange(place, place + len(sequences))
            return pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(sequences), task, np.int32)), pa.array(numbers), pa.array(sequences, pa.binary())],
                ["task", "place", "ids"],
            )

        if len(encoder(path).ends_unit) > 1 << 16:
            raise ValueError(f"{path} has token ids that don't fit into the 16 bits of a stored id")
        for batch in batches:
            parts = [rest]
            for ids in encoder(path).encode(batch.column("text").to_pylist()):
                parts += [np.frombuffer(ids, "<u4").astype("<u2").tobytes(), end]
            flat = b"".join(parts)
            whole = len(flat) // stride * stride
            rest = flat[whole:]
            yield rows([flat[at : at + stride] for at in range(0, whole, stride)])
            place += whole // stride
        if rest:
            yield rows([rest + end * ((stride - len(rest)) // 2)])

    texts = docs.select(F.col("text").cast("string").alias("text"))
    return written(texts.mapInArrow(run, "task int, place bigint, ids binary"), "token-sequences")


def training_order(sequences: DataFrame, length: int, key: int = 0, per_shard: int = 512) -> DataFrame:
    """Shards of ``per_shard`` sequences in the order that ``key`` gives.

    Each row is a shard: its number, first slot, number of sequences, bytes per sequence and data.
    """
    counts = sequences.groupBy("task").count().orderBy("task").collect()  # one row per task
    sizes = np.array([r[1] for r in counts], np.int64)
    total = int(sizes.sum())
    bases = dict(zip((r[0] for r in counts), (np.cumsum(sizes) - sizes).tolist()))

    @F.pandas_udf("bigint")
    def slot(task: pd.Series, place: pd.Series) -> pd.Series:
        return pd.Series(permuted((task.map(bases) + place).to_numpy(np.int64), total, key))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, first, data = -1, 0, []

        def row() -> pa.RecordBatch:
            values = [[shard], [first], [len(data)], [2 * length], [b"".join(data)]]
            types = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary()]
            return pa.RecordBatch.from_arrays(
                [pa.array(v, t) for v, t in zip(values, types)], ["shard", "first_slot", "sequences", "stride", "data"]
            )

        for batch in batches:
            for number, ids in zip(batch.column("slot").to_pylist(), batch.column("ids").to_pylist()):
                if number // per_shard != shard:
                    if data:
                        yield row()
                    shard, first, data = number // per_shard, number, []
                data.append(ids)
        if data:
            yield row()

    slots = sequences.select(slot("task", "place").alias("slot"), "ids")
    ranges = slots.repartitionByRange(F.expr(f"slot div {per_shard}")).sortWithinPartitions("slot")
    return ranges.mapInArrow(join, SHARD)


def read_from(shards: DataFrame, slot: int) -> DataFrame:
    """Every sequence from ``slot`` on, as slot and ids; earlier shards are not read."""
    later = shards.where(F.col("first_slot") + F.col("sequences") > slot)
    places = later.select("*", F.explode(F.expr("sequence(0, sequences - 1)")).alias("place"))
    ids = F.expr("substring(data, place * stride + 1, stride)")
    return places.select((F.col("first_slot") + F.col("place")).alias("slot"), ids.alias("ids")).where(F.col("slot") >= slot)
