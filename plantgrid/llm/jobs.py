"""Text-corpus jobs over a table folder: each reads its tables whole and returns its full result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantgrid.llm.clusters import cluster_vectors
from plantgrid.llm.decontaminate import find_benchmark_text, hit_words
from plantgrid.llm.lines import drop_repeated_lines
from plantgrid.llm.middles import fill_in_middle, restored
from plantgrid.llm.near_duplicates import link_near_duplicates
from plantgrid.llm.neighbours import build_index, nearest
from plantgrid.llm.ordering import token_sequences, training_order
from plantgrid.llm.packing import placed, token_pieces
from plantgrid.llm.repeated_passages import cut_repeated_passages
from plantgrid.llm.repeated_strings import cut_repeated_strings
from plantgrid.llm.resampling import resample
from plantgrid.llm.secrets import CLEAR, KINDS, find_secrets, listed
from plantgrid.llm.texts import load
from plantgrid.llm.toxicity import score_toxicity, train


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many of its words lie in ten-word windows of benchmark items, and which items."""
    found = find_benchmark_text(load(spark, folder, "documents"), load(spark, folder, "benchmark"))
    items = F.expr("array_sort(array_distinct(transform(hits, h -> h.item)))")
    return found.select(
        "doc_id",
        "n_words",
        hit_words().alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the credentials found: counts and a digest of the clear kinds, and all spans."""
    found = find_secrets(load(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == KINDS.index(kind))).cast("long")
    clear = F.filter("spans", lambda s: s["kind"] < len(CLEAR))
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in CLEAR],
        F.sha2(listed(clear), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def repeated_line_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the runs of three lines, or of fewer with 50 words, that stand in earlier text."""
    found = drop_repeated_lines(load(spark, folder, "documents"))
    return found.select("document.doc_id", "lines.n_lines", "lines.n_removed", "document.text")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of the tokenised documents with its place in sequences of 4096 tokens."""
    pieces = token_pieces(load(spark, folder, "documents"))
    found = placed(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
    return found.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A sample of the documents drawn by likeness to those labelled good; as large as the share of good labels."""
    docs, labels = load(spark, folder, "documents"), load(spark, folder, "labels")
    share = labels.agg(F.avg("quality")).first()[0] or 0.0
    return resample(docs, labels.where("quality = 1"), round(share * docs.count()))


def held_out() -> Column:
    """Whether a document is kept from training, to measure on it."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of being toxic, from labels outside the held-out third."""
    docs, labels = load(spark, folder, "documents"), load(spark, folder, "labels")
    found = score_toxicity(docs, train(docs, labels.where(~held_out()))).select("document.doc_id", "score", "sentences")
    return found.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "sentences"
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty nearest vectors, by inner product, of every twentieth embedding."""
    index = build_index(load(spark, folder, "embeddings"))
    return nearest(index, index.where("vec_id % 20 = 0"))


def training_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as shards of 2048-token sequences in a shuffled training order."""
    return training_order(token_sequences(load(spark, folder, "documents"), 2048), 2048)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the group it falls into by links of at least 80 % common five-word shingles."""
    return link_near_duplicates(load(spark, folder, "documents"))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the bytes covered by 400-byte strings that also start elsewhere, and a digest of the rest."""
    found = cut_repeated_strings(load(spark, folder, "documents"))
    return found.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("rest")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("rest", 256).alias("kept_sha256"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many words lie in 13-word passages that an earlier document holds, and a digest of the rest."""
    found = cut_repeated_passages(load(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's cluster among 40, its squared distance, and the clusters' sums and centroids."""
    placed, clusters = cluster_vectors(load(spark, folder, "embeddings"))
    total = clusters.agg(F.coalesce(F.sum("inertia"), F.lit(0))).first()[0]
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    # one row per cluster
    details = F.broadcast(clusters.select("cluster", F.col("inertia").alias("cluster_inertia"), digest.alias("centroid_sha256")))
    return placed.join(details, "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", F.lit(total).cast("bigint").alias("inertia"), "centroid_sha256"
    )


def filled_middles(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rearranged for fill-in-the-middle training: its form, cuts and digests of output and restored text."""
    found = fill_in_middle(load(spark, folder, "documents"))
    return found.select(
        "document.doc_id",
        F.col("units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(), 256).alias("restored_sha256"),
    )
