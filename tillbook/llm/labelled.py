"""Choosing the labelled rows that a classifier learns from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(folds: int, fold: int, doc_id: str = "doc_id") -> Column:
    """Whether a document belongs to the fold that no classifier learns from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold


def training_sample(rows: DataFrame, labels: DataFrame, label: str, learn: Column, size: int) -> DataFrame:
    """At most ``size`` of ``rows`` with their 0/1 ``label``, the same ones at every run.

    Only rows whose doc_id satisfies ``learn`` and has a label are taken, chosen by
    a hash of the doc_id, so the sample follows the corpus and no source or label
    is preferred.  A doc_id with contradicting labels is left out.
    """
    known = (
        labels.filter(F.col(label).isin(0, 1) & learn)
        .groupBy("doc_id")
        .agg(F.min(label).alias("label"), F.max(label).alias("other"))
        .filter("label = other")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .select("doc_id", "label")
        .limit(size)
    )
    return rows.join(F.broadcast(known), "doc_id")
