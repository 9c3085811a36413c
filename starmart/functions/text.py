"""Column expressions that clean and classify codes, labels, flags and lists.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never move rows into Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Recognised yes/no tokens, compared after trimming spaces and lower-casing.
TRUE_TOKENS = ("true", "t", "1", "y", "yes")
FALSE_TOKENS = ("false", "f", "0", "n", "no")

# Delimiters of free-text lists: pipe, semicolon and comma.
LIST_DELIMITERS = "|;,"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Remove leading and trailing spaces only; tabs and other white space stay."""
    return F.trim(col_(c))


def normalize_code(c: str | Column) -> Column:
    """Trim spaces and upper-case: the conformed form of unit and destination codes."""
    return F.upper(F.trim(col_(c)))


def blank_to_null(c: str | Column) -> Column:
    """Trim spaces; an empty result becomes NULL."""
    return F.nullif(F.trim(col_(c)), F.lit(""))


def is_blank(c: str | Column) -> Column:
    """True for text that is empty after trimming spaces (NULL for NULL)."""
    return F.trim(col_(c)) == F.lit("")


def classify_by_rules(c: str | Column, rules: Sequence[tuple[str, str, str]],
                      default: str) -> Column:
    """First matching rule wins. A rule is (kind, value, label) with kind 'exact' or 'prefix'."""
    c = col_(c)
    expr = None
    for kind, value, label in rules:
        if kind == "exact":
            cond = c == F.lit(value)
        elif kind == "prefix":
            cond = c.startswith(value)
        else:
            raise ValueError(f"unknown rule kind {kind!r}")
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


# Service level of a normalized unit code, first match wins.
SERVICE_LEVEL_RULES = [
    ("exact", "EMS1", "ALS"),
    ("exact", "EMS10", "ALS"),
    ("prefix", "P", "ALS"),
    ("prefix", "A", "BLS"),
]


def service_level(code: str | Column) -> Column:
    """ALS, BLS or UNKNOWN for a normalized unit code."""
    return classify_by_rules(code, SERVICE_LEVEL_RULES, "UNKNOWN")


def slugify(c: str | Column) -> Column:
    """snake_case identifier: runs outside [A-Za-z0-9] become one '_', outer '_' dropped, lower-cased."""
    replaced = F.regexp_replace(col_(c), r"[^a-zA-Z0-9]+", "_")
    return F.lower(F.regexp_replace(replaced, r"^_+|_+$", ""))


def boolean_token(c: str | Column) -> Column:
    """True or false for a recognised yes/no token, else NULL."""
    token = F.lower(F.trim(col_(c)))
    return (F.when(token.isin(*TRUE_TOKENS), F.lit(True))
            .when(token.isin(*FALSE_TOKENS), F.lit(False)))


def boolean_text(c: str | Column) -> Column:
    """'true' or 'false' for a recognised yes/no token, else NULL."""
    return F.lower(boolean_token(c).cast("string"))


def split_list(c: str | Column, delimiters: str = LIST_DELIMITERS) -> Column:
    """Split a delimited list into items trimmed of spaces, dropping empty items.

    Returns NULL for a NULL list. Item order is kept, so positions can be
    assigned afterwards with ``posexplode``.
    """
    pattern = "[" + "".join("\\" + d for d in delimiters) + "]"
    items = F.transform(F.split(col_(c), pattern), lambda x: F.trim(x))
    return F.filter(items, lambda x: x != F.lit(""))


def postal_code(c: str | Column) -> Column:
    """Five-character postal code from a trimmed scene postal code; NULL for blank or '00000'."""
    five = F.substring(F.trim(col_(c)), 1, 5)
    return F.when((five != F.lit("")) & (five != F.lit("00000")), five)
