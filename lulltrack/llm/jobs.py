"""Predefined corpus batch jobs. Each takes ``(spark, data_dir)`` and processes full tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lulltrack.llm.clustering import (
    assign_clusters,
    describe_clusters,
    fit_centroids,
    quantize,
)
from lulltrack.llm.decontamination import find_contamination
from lulltrack.llm.documents import text_bytes
from lulltrack.llm.language import fit_language_model, identify_languages
from lulltrack.llm.line_dedup import drop_shared_lines
from lulltrack.llm.mixing import schedule_documents
from lulltrack.llm.neighbours import find_nearest_neighbours
from lulltrack.llm.packing import pack_documents, write_packed
from lulltrack.llm.passage_dedup import remove_repeated_passages
from lulltrack.llm.quality import fit_quality_model, score_quality
from lulltrack.llm.sharding import assign_shards, stored_size
from lulltrack.llm.simhash import near_duplicate_groups
from lulltrack.llm.steps import with_exclusive_prefix_sum, materialize
from lulltrack.llm.swap_packing import SEQUENCE_TOKENS, pack_pieces
from lulltrack.llm.token_pieces import tokenize_into_pieces
from lulltrack.sources.datasets import table_path
from lulltrack.sources.workspace import new_folder_path

NUM_SHARDS = 24
TOKENIZER_FILE = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"

# Source weights at the start, middle and end of training. Their means are 3, 1 and 2, and they
# always sum to 6: weight shifts from the first schedule to the other two.
CURRICULUM = ((4.0, 3.0, 2.0), (0.5, 1.0, 1.5), (1.5, 2.0, 2.5))


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def build_rotating_schedules(docs: DataFrame) -> DataFrame:
    """Assign ``CURRICULUM`` schedules round-robin to sources in code point order, nulls last."""
    sources = materialize(docs.select("source").distinct(), "source-names")
    sources = sources.withColumns({"last": F.isnull("source"), "one": F.lit(1)})
    ranked = with_exclusive_prefix_sum(
        sources, "one", ["last", "source"], "one", "turn"
    )
    schedules = F.array(*[F.lit(list(weights)) for weights in CURRICULUM])
    return ranked.select(
        "source", schedules[F.col("turn") % len(CURRICULUM)].alias("weights")
    )


def packed_sequences(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Pack all documents into sequences of 2,048 token ids, write them and read them back.

    The vocabulary is loaded from ``tokenizer_dir`` (default: the ``TOKENIZER_DIR`` env variable).
    The files are kept in ``output`` (default: a new directory under ``spark.checkpoint.dir``).
    """
    tokenizer_path = _tokenizer(tokenizer_dir, TOKENIZER_FILE)
    sequences = pack_documents(read(spark, data_dir, "documents"), tokenizer_path)
    return write_packed(sequences, output or new_folder_path(spark, "packed"))


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line counts and a text digest per document after dropping lines a smaller id has."""
    cleaned = drop_shared_lines(
        read(spark, data_dir, "documents"), min_docs=2, min_length=10
    )
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", _kept_text_sha256(text_bytes())
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate top 20 neighbours by inner product for every 20th embedding."""
    vectors = read(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % 20 == 0), k=20
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards balanced by byte size, co-locating identical texts."""
    docs = read(spark, data_dir, "documents").select(
        "doc_id",
        "text",
        stored_size().alias("size"),
        F.crc32(text_bytes()).alias("text_crc32"),
    )
    return assign_shards(docs, NUM_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read(spark, data_dir, "documents").withColumn("held_out", _in_fold(2, of=4))
    model = fit_language_model(docs.filter(~F.col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id",
        "held_out",
        "lang_pred",
        F.col("lang_score").alias("score"),
        "rejected",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contaminated documents with their matching benchmark items and maximum containment."""
    docs = read(spark, data_dir, "documents")
    contaminated = find_contamination(docs, read(spark, data_dir, "benchmark")).filter(
        "contaminated"
    )
    return contaminated.select(
        "doc_id",
        "contaminated",
        F.col("matches.item_id").alias("item_ids"),
        F.array_max("matches.containment").alias("containment"),
    )


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document in a mix of 150% of the corpus, sorted by first use."""
    docs = read(spark, data_dir, "documents")
    scheduled = schedule_documents(
        docs, build_rotating_schedules(docs), budget=1.5, max_epochs=2
    )
    return scheduled.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.size("positions")).alias("taken"),
        F.array_min("positions").alias("first_position"),
        F.array_max("positions").alias("last_position"),
    ).orderBy(F.asc_nulls_last("first_position"), "doc_id")


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all copies of repeated 400-byte substrings; return per-document stats and a digest.

    Documents with a repeated passage of over 50 words are also flagged, even if the passage is
    shorter than 400 bytes.
    """
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    docs = docs.withColumn("n_bytes", F.length(text_bytes()).cast("bigint"))
    return remove_repeated_passages(
        docs, length=400, keep_first=False, report_words=51
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        _kept_text_sha256(F.col("kept_bytes")),
        (F.col("n_repeated_words") > 0).alias("has_repeated_passage"),
        "n_repeated_words",
        "removed_spans",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and connected component, linking at Hamming distance <= 4."""
    docs = read(spark, data_dir, "documents")
    groups = near_duplicate_groups(docs, shingle_words=4, max_distance=4)
    return groups.select("doc_id", "fingerprint", "component_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with a neural network, holding out a third of the labels."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    labels = (
        read(spark, data_dir, "labels")
        .filter(~_in_fold(1, of=3))
        .select("doc_id", "quality")
    )
    scored = score_quality(docs, fit_quality_model(docs.join(labels, "doc_id")))
    return scored.select(
        "doc_id",
        _in_fold(1, of=3).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.5).cast("int").alias("predicted"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Bin-pack document pieces into 4,096-token sequences; return their positions and checksums."""
    tokenizer_path = _tokenizer(tokenizer_dir, WORD_TOKENIZER_FILE)
    pieces = tokenize_into_pieces(
        read(spark, data_dir, "documents"), tokenizer_path, SEQUENCE_TOKENS, end_id=1
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-means (k=16, 3 iterations); return assignments with inertias and centroid digests."""
    vectors = quantize(read(spark, data_dir, "embeddings"), dimensions=64, scale=64)
    vectors = materialize(vectors, "vectors")
    centroids = fit_centroids(vectors, clusters=16, rounds=3, seed=1)
    assignments = materialize(
        assign_clusters(vectors, centroids).drop("vector"), "assignments"
    )
    clusters = materialize(describe_clusters(assignments, centroids), "clusters")
    serialized_centroid = F.array_join(F.col("centroid").cast("array<string>"), ",")
    cluster_stats = clusters.select(
        "cluster",
        F.col("inertia").alias("cluster_inertia"),
        assignments.agg(F.try_sum("distance")).scalar().alias("inertia"),
        F.sha2(serialized_centroid, 256).alias("centroid_sha256"),
    )
    # Safe to broadcast: there is only one row per centroid.
    joined = assignments.join(F.broadcast(cluster_stats), "cluster")
    return joined.select(*assignments.columns, *cluster_stats.columns[1:])


def _tokenizer(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC32 of ``doc_id`` modulo ``of`` is ``fold``; null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(
        fold
    )


def _kept_text_sha256(kept_bytes: Column) -> Column:
    return F.sha2(kept_bytes, 256).alias("kept_sha256")
