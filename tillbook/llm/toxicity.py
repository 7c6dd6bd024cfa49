"""Toxicity of documents by compression distance.

Two zstandard dictionaries are filled from labelled texts: one with the words of
ordinary documents, one that also has the words typical of toxic ones.  A window of
text that the second dictionary makes shorter than the first says things that only
toxic documents say.  How many bytes, in how many windows, make a document toxic is
calibrated on the labelled documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.boosting import train
from tillbook.llm.labelled import training_sample
from tillbook.sources.store import checkpoint_root

#: Labelled documents that are learnt from at most.
TRAINING_ROWS = 20_000
#: Words in a window.
WINDOW = 8
ORDINARY_WORDS = 12_000
TOXIC_WORDS = 160

_LETTERS = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
#: Put before each window: zstandard stores short data as it is unless it saves several bytes, which this run does.
_RUN = b" " * 64
_WORD = re.compile(_LETTERS.encode())
_GAINS = ["first", "second", "third", "mean", "share", "windows"]


@dataclass
class Dictionaries:
    ordinary: bytes
    toxic: bytes

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        """One compressor per dictionary; where one has the toxic words, nearest to the text, the other has nothing of use."""
        parameters = zstandard.ZstdCompressionParameters(
            format=zstandard.FORMAT_ZSTD1_MAGICLESS,
            strategy=zstandard.STRATEGY_LAZY,
            window_log=18,
            chain_log=16,
            hash_log=16,
            search_log=4,
            min_match=6,
            target_length=16,
            write_content_size=0,
            write_dict_id=0,
        )
        out = []
        for content in (self.ordinary + bytes(len(self.toxic)), self.ordinary + self.toxic):
            data = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            data.precompute_compress(compression_params=parameters)
            out.append(zstandard.ZstdCompressor(dict_data=data, compression_params=parameters))
        return out


def _dictionary(words: list[str]) -> bytes:
    """The words with the most important ones last, where they are nearest to the text."""
    return b" " + b" ".join(w.encode() for w in reversed(words)) + b" "


def learn_dictionaries(sample: DataFrame) -> Dictionaries:
    """Fill both dictionaries from texts with a 0/1 label, by how many documents of each class use a word."""
    used = sample.select("label", F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(_LETTERS), F.lit(0)))).alias("word"))
    counts = used.groupBy("word").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("ordinary"))
    n, toxic = sample.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0))).first()
    counts = counts.filter(F.length("word") <= 40).checkpoint()
    share = F.col("toxic") / max(toxic, 1)
    typical = counts.filter((F.col("toxic") >= 2) & (share > 0.01) & (share > 30 * (F.col("ordinary") + 0.5) / max(n - toxic, 1)))
    top = lambda rows, order, size: [r.word for r in rows.orderBy(F.desc(order), "word").limit(size).collect()]
    return Dictionaries(
        _dictionary(top(counts.filter("ordinary > 0"), "ordinary", ORDINARY_WORDS)),
        _dictionary(top(typical, "toxic", TOXIC_WORDS)),
    )


def gains(compressors: list[zstandard.ZstdCompressor], text: str) -> list[float]:
    """The bytes that the toxic words save: in the three best windows, on average, the share of windows, their number."""
    plain, toxic = compressors
    words = _WORD.findall(text.encode().lower())
    windows = (_RUN + b" ".join(words[i : i + WINDOW]) + b" " for i in range(0, len(words), WINDOW))
    saved = np.array([len(plain.compress(w)) - len(toxic.compress(w)) for w in windows] or [0], np.float64)
    best = np.sort(np.concatenate([saved, [0, 0]]))[::-1]
    return [*best[:3], saved.mean(), (saved >= 3).mean(), float(len(saved))]


def _measure(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = shared.value.compressors()
        for batch in batches:
            found = [gains(compressors, text.as_py() or "") for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.float64()) for c in np.array(found).reshape(-1, len(_GAINS)).T)],
                ["doc_id", *_GAINS],
            )

    return run


def _scorer(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.stack([batch.column(c).to_numpy() for c in _GAINS], axis=1)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(shared.value.score(x))], ["doc_id", "score"])

    return run


def toxicity_scores(docs: DataFrame, labels: DataFrame, learn: Column) -> DataFrame:
    """``doc_id, score`` for every row of ``docs`` (doc_id, text); a score of 0.5 or more means toxic.

    ``labels`` holds 0/1 marks (doc_id, toxic) of some documents; only rows for which
    ``learn``, a condition on doc_id, holds are learnt from, and of those at most
    TRAINING_ROWS.  Without usable labels every score is 0.5.  A NULL text counts as
    empty, and empty texts are scored like any other.  Repeated rows get equal scores;
    an empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    context = docs.sparkSession.sparkContext
    texts = docs.select("doc_id", "text")
    sample = training_sample(texts, labels, "toxic", learn, TRAINING_ROWS)
    dictionaries = context.broadcast(learn_dictionaries(sample))
    schema = "doc_id long, " + ", ".join(f"{c} double" for c in _GAINS)
    measured = texts.mapInArrow(_measure(dictionaries), schema).checkpoint()
    known = training_sample(measured, labels, "toxic", learn, TRAINING_ROWS).select(*_GAINS, "label").toPandas()
    model = train(known[_GAINS].to_numpy(np.float64), known["label"].to_numpy(), trees=60, depth=3)
    return measured.mapInArrow(_scorer(context.broadcast(model)), "doc_id long, score double")
