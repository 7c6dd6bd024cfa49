"""Name and text normalization expressions.

``F.trim`` strips the space character U+0020 only; tabs and line feeds are
kept, which is what the till rules ask for.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_name(c: str | Column) -> Column:
    """Join key for menu and product names: spaces trimmed, lower-cased."""
    return F.lower(F.trim(_col(c)))


def member_key(c: str | Column = "member_name") -> Column:
    """Key under which member names match: equal ignoring case only.

    Spaces and accents still count, so ``'Ani '`` and ``'Ani'`` are two
    members while ``'ANI'`` and ``'ani'`` are one.
    """
    return F.lower(_col(c))


def is_blank_name(c: str | Column = "member_name") -> Column:
    """True for a walk-in sale: name NULL, empty or made of spaces only."""
    col = _col(c)
    return col.isNull() | (F.trim(col) == F.lit(""))


def is_named(c: str | Column = "member_name") -> Column:
    """True for a name that is neither NULL nor exactly ''; names of spaces count."""
    col = _col(c)
    return col.isNotNull() & (col != F.lit(""))
