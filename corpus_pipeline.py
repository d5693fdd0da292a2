"""A training corpus from raw documents: five filters and edits in a row, then token ids.

``STAGES`` lists the stages in order.  Each takes ``(spark, docs, folder)``, works on all the documents that
the stage before it kept, and returns a DataFrame; all but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import byte_bpe, decontamination, jaccard_join, suffix_dedup, toxicity
from tidemark.llm.arrow import read_table
from tidemark.llm.jobs import LEAST_TOXICITY
from tidemark.session import fresh_path

# A passage of over 50 words that occurs again is taken out.
PASSAGE_WORDS = 51


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the toxicity network, trained on the labelled ones among them, rejects."""
    net = toxicity.train_toxicity(docs, read_table(spark, folder, "labels"))
    rejected = toxicity.score_toxicity(docs, net).where(F.col("score") >= LEAST_TOXICITY)
    return docs.join(rejected.select("doc_id"), "doc_id", "left_anti")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each class of near duplicates, keep the document with the least id."""
    classes = jaccard_join.similar_documents(docs.where("doc_id is not null"))
    return docs.join(classes.where("class_id != doc_id").select("doc_id"), "doc_id", "left_anti")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take out passages that several documents share, or that one repeats; ``n_chars`` follows the text."""
    kept = suffix_dedup.remove_repeats(docs.where("doc_id is not null"), words=PASSAGE_WORDS).select("doc_id", F.col("kept").alias("text"))
    edited = docs.drop("text", "n_chars").join(kept, "doc_id").withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return edited.select(docs.columns).unionByName(docs.where("doc_id is null"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold a passage of a benchmark item."""
    found = decontamination.find_contamination(docs, read_table(spark, folder, "benchmark"))
    return docs.join(found.where("n_hit > 0").select("doc_id"), "doc_id", "left_anti")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document that is left, ready to be packed into training sequences."""
    return byte_bpe.encode_texts(docs).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", drop_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is written to the shared folder and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = fresh_path(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
