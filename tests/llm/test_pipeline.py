"""The corpus pipeline from end to end, with added rows that are NULL, empty, repeated or copies of others."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import corpus_pipeline
from tillbook.llm.contamination import benchmark_hits, is_contaminated
from tillbook.llm.near_duplicates import near_duplicates


def test_whole_pipeline(spark, mid_dir, scratch_dir):
    tables = {name: spark.read.parquet(os.path.join(mid_dir, f"{name}.parquet")) for name in ("documents", "labels", "benchmark")}
    docs = tables["documents"]
    copies = docs.filter("doc_id % 5 = 0").withColumn("doc_id", F.col("doc_id") + 1_000_000)
    blank = docs.limit(2).withColumn("doc_id", F.col("doc_id") + 2_000_000)
    odd = [copies, blank.withColumn("text", F.lit(None).cast("string")), blank.withColumn("text", F.lit("")).withColumn("source", F.lit(None).cast("string"))]
    for part in odd:
        tables["documents"] = tables["documents"].unionByName(part)
    for name, table in tables.items():
        table.write.parquet(os.path.join(scratch_dir, f"{name}.parquet"))

    mixed = corpus_pipeline.run(spark, scratch_dir).cache()
    assert set(docs.columns) | {"epoch", "n_words"} == set(mixed.columns)
    # Whole documents only: the one at which a budget ends is cut.
    kept = mixed.filter("epoch = 1").select("doc_id", "text").cache()
    assert 0 < kept.count() == kept.select("doc_id").distinct().count() < docs.count()
    assert kept.filter("doc_id >= 1000000").count() == 0
    assert near_duplicates(kept).filter("NOT kept").count() <= mixed.select("source").distinct().count()
    assert benchmark_hits(kept, tables["benchmark"]).filter(is_contaminated()).count() == 0
    assert mixed.filter(F.regexp_count("text", F.lit("[^\\x20\\x09-\\x0D]+")) != F.col("n_words")).count() == 0


def test_stages_on_an_empty_table(spark, mid_dir):
    docs = spark.read.parquet(os.path.join(mid_dir, "documents.parquet")).limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, mid_dir).collect() == [], name
