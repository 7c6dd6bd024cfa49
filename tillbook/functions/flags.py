"""Membership flag rules.

Customers type their membership flag freely (``Yes``, ``y``, `` y``,
``tidak``, ``unknown`` ...).  Two standardizations exist: the short one only
rewrites single letters, the full one also rewrites ``yes``/``no`` in any
case.  Neither trims, so padded values survive unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lower-cased spellings that standardize to 'Yes' and to 'No' (full rule).
FLAG_SYNONYMS = {"Yes": ("yes", "y"), "No": ("no", "n")}

# Lower-cased spellings rewritten by the short rule.
FLAG_YES_SHORT = ("y",)
FLAG_NO_SHORT = ("n",)

# Case-insensitive, unanchored pattern of a flag that says yes or no.
YES_NO_PATTERN = "(?i)yes|no"


def standardized_flag(c: str | Column = "member_flag", synonyms: dict = FLAG_SYNONYMS) -> Column:
    """Full rule: a flag whose lower-cased value is a synonym becomes its label."""
    col = F.col(c) if isinstance(c, str) else c
    low = F.lower(col)
    expr = None
    for label, spellings in synonyms.items():
        cond = low.isin(*spellings)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(col)


def standardized_flag_short(
    c: str | Column = "member_flag", guard: Column | None = None
) -> Column:
    """Short rule: exactly 'y'/'Y' -> 'Yes', 'n'/'N' -> 'No' where ``guard`` holds."""
    col = F.col(c) if isinstance(c, str) else c
    low = F.lower(col)
    yes = low.isin(*FLAG_YES_SHORT)
    no = low.isin(*FLAG_NO_SHORT)
    if guard is not None:
        yes = guard & yes
        no = guard & no
    return F.when(yes, F.lit("Yes")).when(no, F.lit("No")).otherwise(col)


def flag_lacks_yes_no(c: str | Column = "member_flag", pattern: str = YES_NO_PATTERN) -> Column:
    """True when the flag contains neither 'yes' nor 'no' anywhere, in any case.

    A NULL flag gives NULL, so filters drop it (it is not reported).
    """
    col = F.col(c) if isinstance(c, str) else c
    return ~col.rlike(pattern)
