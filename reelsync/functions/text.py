"""Text normalisation and analysis shared by search, quality and profiling queries."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, functions as F

# A term is a maximal run of Unicode letters and digits.
TERM_PATTERN = r"[\p{L}\p{N}]+"
# Any run of Unicode white space (spaces, tabs, ...).
WHITESPACE_RUN = r"(?U)\s+"


def normalise(text: Column) -> Column:
    """Lower-case (Unicode rules), collapse white-space runs to one space, trim."""
    return F.trim(F.regexp_replace(F.lower(text), WHITESPACE_RUN, " "))


def nonempty_normalised(text: Column) -> Column:
    """:func:`normalise`, with NULL for NULL input or an empty result."""
    n = normalise(text)
    return F.when(n != F.lit(""), n)


def last_token(normalised: Column) -> Column:
    """Last space-separated token of normalised text (a surname, for names)."""
    return F.element_at(F.split(normalised, " "), -1)


def terms(text: Column) -> Column:
    """Terms of a text: lower-cased maximal letter/digit runs, in order, repeats kept."""
    return F.regexp_extract_all(F.lower(text), F.lit(TERM_PATTERN), F.lit(0))


def fold_accents(names: Column) -> Column:
    """Canonical decomposition, combining marks removed, lower-cased, blanks collapsed.

    Spark has no built-in Unicode normalisation, so this is a vectorised pandas UDF,
    applied only to short name columns.  It is built inside this function so that it
    is shipped to the executors by value and needs no installed package there.
    """
    def fold_one(value):
        if value is None:
            return None
        decomposed = unicodedata.normalize("NFD", value)
        stripped = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
        return " ".join(stripped.lower().split())

    @F.pandas_udf("string")
    def fold(values: pd.Series) -> pd.Series:
        return values.map(fold_one)

    return fold(names)


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")
