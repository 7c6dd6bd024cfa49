"""The chance that a member returns: as good a ranking as asked for, and learned from the past alone."""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.sql import functions as F

from tillbook.operators.returning import return_probabilities
from tillbook.plans import stages
from tillbook.sources.schemas import RECEIPTS_SCHEMA


def ranking(members, column):
    """Over all pairs of a member who returned and one who did not: how often the first one is ahead."""
    frame = members.assign(place=members[column].rank())
    ahead, behind = frame.returned.sum(), (~frame.returned).sum()
    return (frame.place[frame.returned].sum() - ahead * (ahead + 1) / 2) / (ahead * behind)


def test_ranks_as_well_as_counts_and_fits_the_share_that_returned(spark, data_root):
    members = return_probabilities(stages.unique_receipts(spark, os.path.join(data_root, "sf0.1"))).toPandas()
    assert members.returned.sum() > 1_000 < (~members.returned).sum()
    assert ranking(members, "return_probability") > ranking(members, "receipts") - 0.02
    assert abs(members.return_probability.mean() - members.returned.mean()) < 0.1


def test_later_receipts_change_no_probability(spark, mid_dir):
    day = datetime.date(2025, 10, 1)
    receipts = stages.unique_receipts(spark, mid_dir)
    changed = receipts.filter((F.col("tanggal") <= F.lit(day)) | (F.col("transaction_id") % 3 == 0))
    changed = changed.withColumn("member_name", F.when(F.col("tanggal") <= F.lit(day), F.col("member_name")).otherwise("Someone else"))
    before, after = ({r.member_name.lower(): r for r in return_probabilities(t, day).collect()} for t in (receipts, changed))
    assert before.keys() == after.keys() and len(before) > 1_000
    for name, member in before.items():
        assert member.receipts == after[name].receipts
        assert member.return_probability == pytest.approx(after[name].return_probability, abs=1e-9)
    assert sum(m.returned for m in before.values()) > 0 == sum(m.returned for m in after.values())


def test_members_counts_and_a_past_without_returns(spark):
    # Receipts are made up for the test.
    at = lambda days: datetime.date(2024, 6, 1) - datetime.timedelta(days=days)
    made = [("Ana", 0), ("ANA", 31), ("ana", 30), ("Budi", 45), ("Caca", 2), (" ", 40), (None, 41), ("Dodo", None)]
    receipts = [(i, None if d is None else at(d), None, name, None, 1) for i, (name, d) in enumerate(made)]
    got = return_probabilities(spark.createDataFrame(receipts, RECEIPTS_SCHEMA)).collect()
    assert sorted((r.member_name, r.receipts, r.returned) for r in got) == [("ANA", 2, True), ("Budi", 1, False)]
    assert {r.return_probability for r in got} == {0.5}
    assert return_probabilities(spark.createDataFrame([], RECEIPTS_SCHEMA)).collect() == []
