"""Splitting texts into words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separators of word tokens: space, tab, newline, carriage return.
WORD_GAPS = r"[ \t\n\r]+"


def word_tokens(text: Column) -> Column:
    """Lower-cased word tokens of a text, in order, duplicates kept."""
    return F.filter(F.split(F.lower(text), WORD_GAPS, -1), lambda t: t != F.lit(""))


def plain_words(text: Column) -> Column:
    """Lower-cased maximal runs of letters, marks and numbers, in order."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
