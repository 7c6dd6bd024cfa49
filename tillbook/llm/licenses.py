"""Licence statements in whole texts, found through a positional index of rare words.

Each statement is a template: words at fixed distances, with gaps for words that say
little.  Of each text only the places of template words are kept.  How rare a word is
in the corpus decides where to look: a template is considered for a file only if the
file has the template's rarest word.  The places are then joined with the templates'
own postings, and words that agree on where the statement would start are counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.sources.store import checkpoint_root

#: Label and phrase; the words have to stand one after the other.
PHRASES = [
    ("gpl", "gnu general public license"),
    ("apache", "apache license"),
    ("cc-by", "cc by"),
    ("mit", "mit license"),
]

#: Label, statement with _ for any word, and the phrase in it that must be complete.
STATEMENTS = [
    ("gpl-3", "gnu general public license version 3", "license version 3"),
    ("gpl-2", "gnu general public license version 2", "license version 2"),
    ("lgpl", "gnu lesser general public license", "lesser general public"),
    ("agpl", "gnu affero general public license", "affero general public"),
    ("apache-2.0", "apache license version 2 0", "license version 2 0"),
    ("cc-by-nc", "licensed under cc by nc", "cc by nc"),
    ("cc-by-sa", "licensed under cc by sa", "cc by sa"),
    ("cc-by", "creative commons attribution _ _ international license", "creative commons attribution"),
    ("mpl", "mozilla public license", "mozilla public license"),
    ("mit", "permission _ hereby granted free _ charge _ _ person obtaining _ copy", "person obtaining"),
    ("bsd", "redistribution _ use _ source _ binary forms _ _ without modification _ permitted", "binary forms"),
    ("isc", "permission _ use copy modify _ _ distribute _ software", "use copy modify"),
    ("unlicense", "free _ unencumbered software released _ _ public domain", "unencumbered software released"),
]

#: Share of a statement's words, weighted by rarity, that has to be in place.
ENOUGH = 0.7

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def template_postings(spark: SparkSession) -> DataFrame:
    """``template, label, base, word, offset, key, keys``: one row per word of each template."""
    rows = []
    for number, (label, text, phrase) in enumerate([(*p, p[1]) for p in PHRASES] + STATEMENTS):
        words, key = text.split(), phrase.split()
        first = next(i for i in range(len(words)) if words[i : i + len(key)] == key)
        for offset, word in enumerate(words):
            if word != "_":
                rows.append((number, label, number < len(PHRASES), word, offset, first <= offset < first + len(key), len(key)))
    names = ["template", "label", "base", "word", "offset", "key", "keys"]
    structs = [F.struct(*[F.lit(value).alias(name) for name, value in zip(names, row)]) for row in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))


def license_statements(docs: DataFrame) -> DataFrame:
    """Licence phrases and statements of every row of ``docs`` (doc_id, text).

    Returns ``doc_id, n_words``; ``n_base``, the number of places where a phrase of
    PHRASES stands, with the smallest and largest start as ``first_word`` and
    ``last_word`` (NULL without any); ``base_labels`` and ``labels``, sorted and
    comma-joined, the latter with those of STATEMENTS too; and ``score``, how much of
    the best matching template is there, 0 if none is.  Words are runs of letters,
    digits and non-ASCII characters.  NULL and empty texts have no words.  Each row
    is searched for itself, also if its doc_id is repeated.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    postings = template_postings(spark)
    vocabulary = sorted({w for _, text in PHRASES for w in text.split()} | {w for _, text, _ in STATEMENTS for w in text.split()} - {"_"})

    words = F.regexp_extract_all(F.lower(F.coalesce("text", F.lit(""))), F.lit(_WORD), F.lit(0))
    places = F.filter(
        F.transform("words", lambda w, i: F.when(w.isin(vocabulary), F.struct(i.alias("at"), w.alias("word")))),
        lambda place: place.isNotNull(),
    )
    files = (
        docs.select("doc_id", words.alias("words"))
        .select("doc_id", F.size("words").cast("long").alias("n_words"), places.alias("places"))
        .withColumn("row", F.monotonically_increasing_id())
        .checkpoint()
    )

    n_files = files.count()
    used = files.select(F.explode(F.array_distinct("places.word")).alias("word")).groupBy("word").count()
    rarity = F.log((F.lit(n_files) + 2) / (F.coalesce("count", F.lit(0)) + 1))
    weighted = postings.join(used, "word", "left").withColumn("weight", rarity).drop("count").checkpoint()
    rarest = weighted.groupBy("template").agg(F.max_by("word", F.struct("weight", "word")).alias("rarest"), F.sum("weight").alias("all"))
    # At most as many rows as the templates have words.
    weighted = F.broadcast(weighted.join(rarest, "template"))

    found = (
        files.filter(F.size("places") > 0)
        .select("row", F.col("places.word").alias("held"), F.explode("places").alias("place"))
        .join(weighted, F.col("place.word") == F.col("word"))
        .filter(F.array_contains("held", F.col("rarest")))
        .groupBy("row", "template", "label", "base", "keys", "all", (F.col("place.at") - F.col("offset")).alias("start"))
        .agg(F.sum("weight").alias("weight"), F.sum(F.col("key").cast("int")).alias("in_place"))
        .withColumn("share", F.least(F.lit(1.0), F.col("weight") / F.col("all")))
        .filter((F.col("in_place") == F.col("keys")) & (F.col("base") | (F.col("share") >= ENOUGH)))
    )
    joined = lambda labels: F.array_join(F.array_sort(F.collect_set(labels)), ",")
    start = F.when(F.col("base"), F.col("start").cast("long"))
    per_file = found.groupBy("row").agg(
        F.count(start).alias("n_base"),
        F.min(start).alias("first_word"),
        F.max(start).alias("last_word"),
        joined(F.when(F.col("base"), F.col("label"))).alias("base_labels"),
        joined(F.col("label")).alias("labels"),
        F.max("share").alias("score"),
    )
    nothing = {"n_base": 0, "base_labels": "", "labels": "", "score": 0.0}
    return files.select("row", "doc_id", "n_words").join(per_file, "row", "left").drop("row").fillna(nothing)
