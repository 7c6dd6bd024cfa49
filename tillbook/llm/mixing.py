"""Mixing sources to target weights: random order, distributed prefix sums, exact budgets.

Every document gets a hash-random key.  The keys of a source are range-partitioned
into buckets of about BUCKET_ROWS documents; sums per bucket and running sums inside
each bucket give every document the number of words before it in its source's random
order.  A source may therefore be of any size: no task ever sorts a whole source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.operators.sizing import bounded_broadcast
from tillbook.sources.store import checkpoint_root

#: Documents of a source that one bucket holds on average.
BUCKET_ROWS = 50_000
WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3

_SPACE = r"\x20\x09-\x0D"


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add each source's ``target`` to a table of sources (source, source_size).

    Sources in order of their names, NULL last, take the weights in turn and share
    the total size by them.  No target exceeds ``max_epochs`` times its source; what
    is cut off goes to the other sources by weight.  In order of their limit per
    weight, sources are at their limit up to the first one that the level reached by
    sharing the rest leaves below it.  The table has one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    choice = F.array(*[F.lit(float(w)) for w in weights])
    return (
        sources.withColumn("weight", choice[(F.row_number().over(by_name) - 1) % len(weights)])
        .withColumn("limit", (F.col("source_size") * max_epochs).cast("double"))
        .withColumn("used", F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        .withColumn("sharing", F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", (F.sum("source_size").over(everything) - F.col("used")) / F.col("sharing"))
        .withColumn("level", F.when(F.col("level") <= F.col("limit") / F.col("weight"), F.col("level")))
        .withColumn("level", F.max("level").over(everything))
        .withColumn("target", F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit"))))
        .select("source", "source_size", "n", "target")
    )


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS, seed: int = 0) -> DataFrame:
    """``doc_id, source, size, source_size, target, taken`` for every row of ``docs`` (doc_id, text, source).

    ``size`` is the number of words, separated by white space, and ``taken`` how many
    words the mix takes from the document.  A source below its target is repeated as a
    whole; the rest of the budget goes to its documents in random order, and the last
    one gives only as many of its first words as are left.  So a source's taken words
    add up to its target, rounded down.  NULL texts and sources without words have size
    0 and give nothing; a NULL source is a source of its own.  The order depends on
    the seed and the doc_id only, so reruns agree.
    """
    checkpoint_root(docs.sparkSession)
    words = F.coalesce(F.regexp_count("text", F.lit(f"[^{_SPACE}]+")), F.lit(0)).cast("long")
    sizes = docs.select("doc_id", "source", words.alias("size")).checkpoint()
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n"))
    sources = source_targets(totals, weights, max_epochs).checkpoint().withColumnRenamed("source", "of")

    place = F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id")), F.lit(1 << 40))
    bucket = F.floor(F.col("place") * F.ceil(F.col("n") / BUCKET_ROWS) / float(1 << 40))
    placed = (
        sizes.join(bounded_broadcast(sources), F.col("source").eqNullSafe(F.col("of")))
        .drop("of")
        .withColumn("place", place)
        .withColumn("bucket", bucket)
    )
    starts = placed.groupBy("source", "bucket").agg(F.sum("size").alias("held"))
    starts = starts.select(
        F.col("source").alias("of"),
        F.col("bucket").alias("at"),
        F.coalesce(F.sum("held").over(Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("start"),
    )
    inside = Window.partitionBy("source", "bucket").orderBy("place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    budget = F.floor("target")
    whole = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - F.col("whole") * F.col("source_size") - F.col("ahead")
    return (
        placed.withColumn("ahead", F.coalesce(F.sum("size").over(inside), F.lit(0)))
        .join(starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("bucket") == F.col("at")))
        .withColumn("ahead", F.col("ahead") + F.col("start"))
        .withColumn("whole", whole)
        .withColumn("taken", F.col("whole") * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest)))
        .select("doc_id", "source", "size", "source_size", "target", F.col("taken").cast("long"))
    )


def first_words(text, count):
    """The text up to its ``count``-th word, white space between the words included."""
    pieces = F.split(F.regexp_replace(text, f"^[{_SPACE}]+", ""), f"(?<=[{_SPACE}])(?=[^{_SPACE}])")
    return F.regexp_replace(F.array_join(F.slice(pieces, F.lit(1), count), ""), f"[{_SPACE}]+$", "")
