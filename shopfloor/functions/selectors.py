"""Product selectors: boolean columns over product attributes.

``name_has("eggs")`` is the shop's usual way to pick a product family: the
English name contains the word, ignoring case. Blanks and accents matter.
The match is literal (no wildcards), so a selector may contain ``%`` or ``_``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def name_has(text: str, column: str = "name_en") -> Column:
    """True where ``column`` contains ``text``, ignoring case."""
    return F.lower(F.col(column)).contains(F.lower(F.lit(text)))


def category_is(value: str, column: str = "category") -> Column:
    """Exact, case-sensitive category match; NULL never matches."""
    return F.col(column) == F.lit(value)


def unit_is(value: str, column: str = "unit") -> Column:
    """Exact, case-sensitive unit match; NULL never matches."""
    return F.col(column) == F.lit(value)


def matches(selector: Column | None) -> Column:
    """A selector as a filter that treats NULL as no match."""
    if selector is None:
        return F.lit(True)
    return F.coalesce(selector, F.lit(False))
