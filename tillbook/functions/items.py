"""Receipt item parsing and product naming rules.

A receipt's ``items_text`` holds tokens such as ``Latte x2``, ``Muffin 3``,
``Mocha x 1`` or ``2x Latte``.  Only digits that end a token are a quantity.
Two parsers exist:

* strict: removes one final ``' '`` + optional ``x``/``X`` + digits, so
  ``Mocha x 1`` stays ``mocha x`` and ``Latte2`` stays ``latte2``;
* lenient: removes any spaces, an optional ``x``/``X``, any spaces and the
  final digits, so ``Mocha x 1`` -> ``mocha``, ``Latte2`` -> ``latte``, and a
  name's own final x goes too (``Flax 2`` -> ``fla``).

"End of token" also means just before one final line feed, which then stays
in the name.  Java's ``$`` in UNIX_LINES mode (``(?d)``) is exactly that.

Two naming rules map parsed names to menu names, each a first-match chain:
the staged rule looks for substrings, the in-place rule for prefixes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token endings removed from the name by each parser.
LENIENT_SUFFIX = r"(?d) *[xX]? *[0-9]+$"
STRICT_SUFFIX = r"(?d) [xX]?[0-9]+$"
# The quantity: the run of ASCII digits that ends the token.
QUANTITY_SUFFIX = r"(?d)[0-9]+$"

# LIKE pattern of the rule that runs first in both chains.
ICED_LATTE_PATTERN = "%iced%latte%"
ICED_LATTE = "iced latte"

# Staged naming rule: after the iced-latte rule, the first of these words found
# anywhere in the name becomes the name.
CONTAINS_RULES = (
    "cheesecake",
    "latte",
    "cappuccino",
    "americano",
    "espresso",
    "mocha",
    "croissant",
    "muffin",
    "donut",
)

# In-place naming rule: after the iced-latte rule, the first of these words the
# name starts with becomes the name.
PREFIX_RULES = (
    "latte",
    "cappuccino",
    "americano",
    "mocha",
    "muffin",
    "croissant",
    "donut",
    "cheesecake",
    "espresso",
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parsed_name(token: str | Column, suffix_pattern: str) -> Column:
    """Product name of a token: the quantity ending removed, lower-cased, spaces trimmed."""
    return F.trim(F.lower(F.regexp_replace(_col(token), suffix_pattern, "")))


def parsed_quantity(token: str | Column, default: int = 1) -> Column:
    """Trailing digits of a token as a number, else ``default`` (also for NULL tokens).

    The cast runs in ANSI mode, so a quantity too large for a long fails the
    job instead of turning into the default.
    """
    digits = F.regexp_substr(_col(token), F.lit(QUANTITY_SUFFIX))
    return F.coalesce(digits.cast("bigint"), F.lit(default).cast("bigint"))


def _chain(name: Column, first_rule: Column, rules: tuple, test) -> Column:
    expr = F.when(first_rule, F.lit(ICED_LATTE))
    for word in rules:
        expr = expr.when(test(name, word), F.lit(word))
    return expr.otherwise(name)


def canonical_contains(name: str | Column, rules: tuple = CONTAINS_RULES) -> Column:
    """Staged naming rule: 'iced ... latte', else the first rule word contained, else unchanged."""
    col = _col(name)
    return _chain(col, col.like(ICED_LATTE_PATTERN), rules, lambda c, w: F.instr(c, w) > 0)


def canonical_prefix(name: str | Column, rules: tuple = PREFIX_RULES) -> Column:
    """In-place naming rule: 'iced ... latte', else the first rule word it starts with, else unchanged."""
    col = _col(name)
    return _chain(col, col.like(ICED_LATTE_PATTERN), rules, lambda c, w: c.startswith(w))
