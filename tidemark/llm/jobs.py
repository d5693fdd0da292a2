"""Jobs over a folder of tables: each applies one operator to a whole table and returns its full result."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (byte_bpe, decontamination, first_passages, hard_negatives, jaccard_join, licences, neighbours, quality, suffix_dedup,
                          token_counts, toxicity, vector_codes, warc)
from tidemark.llm.arrow import read_table
from tidemark.session import fresh_path

LEAST_QUALITY, LEAST_TOXICITY, TOKEN_LIMIT, NEIGHBOURS = 0.7, 0.5, 1024, 20


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many of its words lie in passages of benchmark items, and a digest of those items' ids."""
    found = decontamination.find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest other vectors of every twentieth vector, by inner product."""
    rows = read_table(spark, folder, "embeddings")
    found = neighbours.nearest_neighbours(rows, rows.where(F.col("vec_id") % 20 == 0), NEIGHBOURS)
    return found.select(F.col("query").alias("query_id"), "rank", F.col("neighbour").alias("vec_id"), "score")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document by a classifier trained on the labelled ones."""
    documents = read_table(spark, folder, "documents")
    weights = quality.train_quality(documents, read_table(spark, folder, "labels"))
    return quality.score_quality(documents, weights).withColumn("predicted", (F.col("score") >= LEAST_QUALITY).cast("int"))


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document states, with the passages that were scored."""
    return licences.scan_licences(read_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document by a network trained on the labelled ones."""
    documents = read_table(spark, folder, "documents")
    net = toxicity.train_toxicity(documents, read_table(spark, folder, "labels"))
    return toxicity.score_toxicity(documents, net).withColumn("predicted", (F.col("score") >= LEAST_TOXICITY).cast("int"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document to token ids and decode them again, with digests of both."""
    decoded = byte_bpe.decode_ids(byte_bpe.encode_texts(read_table(spark, folder, "documents")))
    return decoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                          F.sha2(F.encode("text", "UTF-8"), 256).alias("decoded_sha256"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives in the shared folder and list what reading them back gives."""
    pages, path = read_table(spark, folder, "pages"), fresh_path(spark, "archives")
    warc.write_archives(pages, path)
    kind = pages.schema["page_id"].dataType
    return warc.read_archives(spark, path).select(
        F.col("record").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", F.col("type").alias("record_type"),
        F.col("refers_to").cast(kind).alias("refers_to"), "problem")


def token_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over the context limit."""
    return token_counts.count_tokens(read_table(spark, folder, "documents")).withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The class of alike documents that each document belongs to, and how many documents it is linked to."""
    return jaccard_join.similar_documents(read_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is left without passages that occur elsewhere, and a digest of it."""
    found = suffix_dedup.remove_repeats(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("bigint").alias("n_spans"), "kept_sha256")


def mined_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth vector, after every seventh vector has moved to the next label."""
    rows = read_table(spark, folder, "embeddings")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = rows.withColumn("label", moved)
    found = hard_negatives.hard_negatives(rows, rows.where(F.col("vec_id") % 100 == 0))
    return found.select(F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank",
                        F.col("negative").alias("negative_id"), "positive_score", "negative_score")


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The code of every vector with its error, and a digest of the codebooks."""
    coded, books = vector_codes.compress_vectors(read_table(spark, folder, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.select(F.col("key").alias("vec_id"), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def first_held_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is left without passages that an earlier one holds, and a digest of it."""
    found = first_passages.keep_first_passages(read_table(spark, folder, "documents"))
    return found.select(F.col("key").alias("doc_id"), "n_words", "n_removed", F.sha2(F.encode("kept", "UTF-8"), 256).alias("kept_sha256"))
