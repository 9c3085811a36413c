"""Glasgow Coma Scale (GCS) component scoring from free text, as column expressions.

A component text scores as the first of: its trailing integer, its leading
integer, the score of the first keyword it contains (case-insensitive).
The score is then clamped to the component's range. Text with no digits at
either end and no keyword has no score and clamps to the range's lower
bound, the worst score, unless ``unparsed="null"`` asks for NULL instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Per component: (lowest score, highest score, keywords in the order they are tested).
GCS_COMPONENTS = {
    "gcs_eye": (1, 4, [("spontan", 4), ("speech", 3), ("verbal", 3), ("pain", 2), ("none", 1)]),
    "gcs_verbal": (1, 5, [("oriented", 5), ("confused", 4), ("inappropriate", 3),
                          ("incompreh", 2), ("none", 1)]),
    "gcs_motor": (1, 6, [("obeys", 6), ("localiz", 5), ("withdraw", 4), ("flex", 3),
                         ("extend", 2), ("none", 1)]),
}

TRAILING_DIGITS = r"([0-9]+)\s*$"
LEADING_DIGITS = r"^\s*([0-9]+)"


def extract_digits(c: Column, pattern: str) -> Column:
    """Integer captured by ``pattern``'s first group, NULL when there is no match."""
    # regexp_extract gives '' on no match; make it NULL so the next rule applies.
    text = F.nullif(F.regexp_extract(c, pattern, 1), F.lit(""))
    return text.try_cast("bigint")


def keyword_score(c: Column, keywords: list[tuple[str, int]]) -> Column:
    """Score of the first keyword the text contains, ignoring case; NULL if none."""
    lowered = F.lower(c)
    expr = None
    for word, score in keywords:
        cond = lowered.contains(word)
        expr = F.when(cond, F.lit(score)) if expr is None else expr.when(cond, F.lit(score))
    return expr


def raw_score(c: Column, component: str) -> Column:
    """Unclamped score: trailing digits, else leading digits, else keyword; NULL if none."""
    _, _, keywords = GCS_COMPONENTS[component]
    return F.coalesce(extract_digits(c, TRAILING_DIGITS), extract_digits(c, LEADING_DIGITS),
                      keyword_score(c, keywords).cast("bigint"))


def clamp(c: Column, lo: int, hi: int) -> Column:
    """Clamp to [lo, hi]; like SQL GREATEST, a NULL input yields ``lo``."""
    return F.least(F.lit(hi), F.greatest(F.lit(lo), c))


def gcs_score(c: str | Column, component: str, unparsed: str = "worst") -> Column:
    """Clamped integer score of a GCS component text; NULL for NULL text.

    ``unparsed="worst"`` scores text that parses to nothing as the lowest
    score; ``unparsed="null"`` leaves it NULL.
    """
    c = F.col(c) if isinstance(c, str) else c
    lo, hi, _ = GCS_COMPONENTS[component]
    raw = raw_score(c, component)
    if unparsed == "null":
        scored = F.when(raw.isNotNull(), clamp(raw, lo, hi))
    else:
        scored = clamp(raw, lo, hi)
    return F.when(c.isNotNull(), scored.cast("int"))


def is_unparsed(c: str | Column, component: str) -> Column:
    """True for non-NULL text with no digits at either end and none of the component's keywords."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & raw_score(c, component).isNull()
