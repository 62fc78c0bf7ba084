"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, docs, folder), works on all documents that the stage before kept, and
returns a DataFrame; :func:`run` writes it to the cluster's shared folder and reads it again as
the next stage's documents. All stages but the last return the columns of ``documents``.

Null and empty documents pass every stage and are packed as a closing token alone. Rows that repeat
both doc_id and text stay together: all are kept, or none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantgrid.llm.decontaminate import drop_contaminated
from plantgrid.llm.lines import drop_repeated_lines
from plantgrid.llm.near_duplicates import drop_near_duplicates
from plantgrid.llm.packing import placed, token_pieces
from plantgrid.llm.texts import load, written
from plantgrid.llm.toxicity import score_toxicity, train


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Without the documents that score 0.7 or more."""
    model = train(docs, load(spark, folder, "labels"))
    return score_toxicity(docs, model).where("score < 0.7").select("document.*")


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """With runs of three lines, or of fewer with 50 words, left only where they first stand; emptied documents go."""
    found = drop_repeated_lines(docs).where("lines.n_removed = 0 or lines.n_removed < lines.n_lines").select("document.*")
    return found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else found


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """With one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Without the documents that hold ten consecutive words of a benchmark item."""
    return drop_contaminated(docs, load(spark, folder, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token pieces with their places in sequences of 4096 tokens."""
    return placed(token_pieces(docs, remember=False))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", cut_repeated_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, applied to the documents table of ``folder``."""
    docs = load(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
