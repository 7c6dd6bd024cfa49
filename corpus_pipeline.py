"""From raw documents to a training mix: each stage works on what the one before has kept.

``run`` applies the stages to the documents of a folder.  Every stage's result is
written as Parquet below the cluster's shared checkpoint folder and read again, so a
lost executor costs at most the work of one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.contamination import remove_benchmark
from tillbook.llm.labelled import held_out
from tillbook.llm.mixing import first_words, mix_sources
from tillbook.llm.near_duplicates import near_duplicates
from tillbook.llm.personal_data import mask_personal_data
from tillbook.llm.quality import quality_scores
from tillbook.llm.queries import corpus_table
from tillbook.sources.store import checkpoint_root


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose quality score is at least 0.7."""
    scores = quality_scores(docs, corpus_table(spark, sf_dir, "labels"), ~held_out(4, 2))
    return docs.join(scores.filter("score < 0.7").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest doc_id."""
    copies = near_duplicates(docs).filter("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark passages; those that largely consist of them go."""
    return remove_benchmark(docs, corpus_table(spark, sf_dir, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return mask_personal_data(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix: one row per document and epoch, numbered by ``epoch``, with ``n_words`` taken.

    The document at which a source's budget ends gives only its first words.  Rows that
    share a doc_id are taken equally often.
    """
    shares = mix_sources(docs).groupBy("doc_id").agg(F.max("size").alias("_size"), F.max("taken").alias("_taken"))
    rows = docs.join(shares.filter("_taken > 0"), "doc_id").withColumn(
        "epoch", F.explode(F.expr("sequence(1, cast(ceil(_taken / _size) as int))"))
    )
    words = F.least(F.col("_size"), F.col("_taken") - F.col("_size") * (F.col("epoch") - 1))
    text = F.when(words < F.col("_size"), first_words(F.col("text"), words.cast("int"))).otherwise(F.col("text"))
    return rows.select(
        *[text.alias(c) if c == "text" else F.length(text).cast("long").alias(c) if c == "n_chars" else F.col(c) for c in docs.columns],
        "epoch",
        words.alias("n_words"),
    )


STAGES = [
    ("quality", drop_poor_documents),
    ("near duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_passages),
    ("personal data", hide_personal_data),
    ("mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = corpus_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        target = f"{folder}/{number}.parquet"
        stage(spark, docs, sf_dir).write.parquet(target)
        docs = spark.read.parquet(target)
    return docs
