"""The corpus pipeline over a small table."""

import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_the_columns_and_remove_what_they_find(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, folder).checkpoint()
        assert result.count() <= before and (name == "token ids" or result.columns == columns)
        before, docs = result.count(), result
    assert before > 500 and docs.where("n_tokens != size(ids)").count() == 0


def test_a_short_passage_of_51_words_is_taken_out_of_unrelated_documents(spark, texts):
    shared = " ".join(f"w{i}" for i in range(51))
    docs = texts([" ".join(f"{name}{i}" for i in range(80)) + f"\n{shared}\nend of {name}" for name in ("one", "two")])
    docs = docs.withColumn("n_chars", F.length("text"))
    kept = [r.text for r in corpus_pipeline.drop_repeated_passages(spark, docs, "").collect()]
    assert len(shared) < 300 and len(kept) == 2 and not any("w25" in t for t in kept)


def test_near_copies_and_benchmark_passages_are_dropped_and_others_stay(spark, texts):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    item = max((r.text for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()), key=lambda t: len(t.split()))
    long = " ".join(f"word{i}" for i in range(200))
    docs = texts([long, long + " end", "quite another text about rivers and boats", f"before it {item} and after it", None]).withColumn("n_chars", F.length("text"))
    alone = corpus_pipeline.keep_one_of_each(spark, docs, folder)
    left = sorted(r.doc_id for r in alone.collect())
    assert alone.columns == docs.columns and len(left) == 4 and {3, 4, 5} < set(left)
    clean = corpus_pipeline.drop_benchmark_leaks(spark, docs, folder)
    assert clean.columns == docs.columns and sorted(r.doc_id for r in clean.collect()) == [1, 2, 3, 5]


def test_toxic_documents_are_dropped_and_clean_ones_stay(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    kept = corpus_pipeline.drop_toxic(spark, docs, folder).select("doc_id").withColumn("kept", F.lit(1))
    shares = {r.toxic: r.kept for r in docs.join(labels, "doc_id").join(kept, "doc_id", "left").where("toxic is not null")
              .groupBy("toxic").agg(F.avg(F.coalesce("kept", F.lit(0))).alias("kept")).collect()}
    assert shares[1] < 0.4 and shares[0] > 0.95
