"""The corpus operators applied to the tables of a folder, one function per result.

Each takes (spark, base_dir), reads whole tables and returns one row per document,
vector, page or conversation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm import (
    contamination,
    hard_negatives,
    licenses,
    mixing,
    near_duplicates,
    page_text,
    personal_data,
    quality,
    sharding,
    toxicity,
    vector_codes,
    vector_duplicates,
)
from tillbook.llm.labelled import held_out
from tillbook.operators.sizing import bounded_broadcast, spread
from tillbook.sources.store import checkpoint_root
from tillbook.sources.tables import table_path


def corpus_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each document holds email addresses, IP addresses, card and phone numbers."""
    return personal_data.personal_data(corpus_table(spark, base_dir, "documents"))


def license_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which licences each document names, and where."""
    return licenses.license_statements(corpus_table(spark, base_dir, "documents"))


def duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share at least 80% of their four-word shingles."""
    return near_duplicates.near_duplicates(corpus_table(spark, base_dir, "documents"), shingle_words=4, percent=80)


def similar_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of vectors linked by a cosine of at least 0.9."""
    return vector_duplicates.near_duplicate_vectors(corpus_table(spark, base_dir, "embeddings"), cosine=0.9)


def source_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words a mix by source weights takes from each document."""
    mixed = mixing.mix_sources(corpus_table(spark, base_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score and verdict per document; a fifth of the labels is held out for testing."""
    test = held_out(5, 0)
    scores = toxicity.toxicity_scores(
        corpus_table(spark, base_dir, "documents"), corpus_table(spark, base_dir, "labels"), ~test
    )
    return scores.select("doc_id", test.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def benchmark_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document stands in the benchmark, and in which items."""
    found = contamination.benchmark_hits(
        corpus_table(spark, base_dir, "documents"), corpus_table(spark, base_dir, "benchmark")
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        contamination.is_contaminated().alias("contaminated"),
    )


def article_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The article text of each web page."""
    return page_text.page_texts(corpus_table(spark, base_dir, "pages"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score and verdict per document; a quarter of the labels is held out for testing."""
    test = held_out(4, 2)
    scores = quality.quality_scores(
        corpus_table(spark, base_dir, "documents"), corpus_table(spark, base_dir, "labels"), ~test
    )
    return scores.select("doc_id", test.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shard of each document and its place there, and where it would be with one more shard."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    documents = corpus_table(spark, base_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    tree = sharding.even_tree(regions=2, racks=2, shards=2)
    return sharding.assign_shards(documents, tree).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("key").alias("law"),
        "shard",
        "slot",
        sharding.shard_of(F.col("doc_id"), sharding.grown(tree)).cast("int").alias("grown_shard"),
    )


def compressed_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each vector as a code of 16 bytes, with what the code loses, also summed over its label."""
    checkpoint_root(spark)
    vectors = spread(corpus_table(spark, base_dir, "embeddings"))
    books = vector_codes.fit_codebooks(vectors, parts=16, entries=64, rounds=2, scale=256)
    coded = vector_codes.encode_vectors(vectors.select("vec_id", "label", "embedding"), books).checkpoint()
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(bounded_broadcast(by_label), F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.sha2(F.lit(books.text()).cast("binary"), 256).alias("codebooks_sha256"),
    )


def mined_negatives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hard negatives for every fiftieth vector; a seventh of the labels is moved on by one first, as wrong labels would be."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = corpus_table(spark, base_dir, "embeddings").withColumn("label", label)
    return hard_negatives.hard_negatives(vectors, F.col("vec_id") % 50 == 0, positives=5, negatives=3, percent=(50, 95), scale=256)
