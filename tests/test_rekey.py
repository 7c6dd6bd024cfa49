"""The loyalty program by customer id: its laws on stored data, and versions that become valid as a whole."""

from __future__ import annotations

import os

import pytest

from tests.conftest import rows
from tillbook.operators.items import distinct_receipts
from tillbook.plans import rekey as R
from tillbook.sources.schemas import CUSTOMERS_SCHEMA, POINTS_SCHEMA, RECEIPTS_SCHEMA


# Names, phones and payments are made up for the test.
CUSTOMERS = [(1, "Ana Melati", "0811111111", "y"), (2, "ana  melati", "0822222222", "y"), (3, "Béa", "0833333333", "n"), (4, "Caca", None, "y")]
POINTS = [("ANA MELATI", 5), ("Ana Melati ", 9), ("Bea", None), ("Caca", 3), ("Dodo", 1), ("Dodo", 1)]


def made_up(spark, receipts):
    full = [(i, None, "Kiki", name, "Donut", paid) for i, name, paid in receipts]
    return tuple(spark.createDataFrame(*t) for t in ((CUSTOMERS, CUSTOMERS_SCHEMA), (full, RECEIPTS_SCHEMA), (POINTS, POINTS_SCHEMA)))


def test_case_accents_spaces_and_repeats_change_nothing(spark, scratch_dir):
    receipts = [(1, "Ana Melati", 250), (1, "Ana Melati", 250), (2, " ána  melati", 260), (3, "BEA", None), (4, "Dodo", 900), (5, None, 70)]
    tables = R.rekey_loyalty(*made_up(spark, receipts), scratch_dir)
    assert rows(tables["ledger"]) == [(1, 2, 9, 510, 5), (3, 1, None, None, None), (4, 1, 3, None, 3)]
    assert rows(tables["unlinked_points"]) == [("Dodo", 1), ("Dodo", 1)]


@pytest.mark.parametrize("stop", R.TABLES)
def test_a_stop_between_tables_leaves_the_last_version_whole(spark, scratch_dir, monkeypatch, stop):
    old = {k: rows(v) for k, v in R.rekey_loyalty(*made_up(spark, [(1, "Caca", 100)]), scratch_dir).items()}
    write = R.BatchStore.write

    def stopping(store, name, *rest):
        write(store, name, *rest)
        if name == stop:
            raise InterruptedError

    monkeypatch.setattr(R.BatchStore, "write", stopping)
    newer = made_up(spark, [(1, "Caca", 100), (2, "Bea", 900)])
    with pytest.raises(InterruptedError):
        R.rekey_loyalty(*newer, scratch_dir)
    assert {k: rows(v) for k, v in R.current_tables(spark, scratch_dir).items()} == old
    monkeypatch.setattr(R.BatchStore, "write", write)
    assert rows(R.rekey_loyalty(*newer, scratch_dir)["ledger"]) == [(1, 2, 9, None, 9), (3, 1, None, 900, 9), (4, 1, 3, 100, 1)]


def test_no_version_before_the_first_run(spark, scratch_dir):
    assert R.current_tables(spark, os.path.join(scratch_dir, "none")) == {}
