"""Splitting one delimited text line into fields, as native expressions.

CSV rule: commas separate fields; a field opened by a double quote runs to
its closing quote (commas inside belong to the field) and ``""`` inside it
stands for one quote. The split is one regular-expression scan of the line
with ``regexp_extract_all``: prefixing the line with a comma makes every field
start with its separator, so every match is non-empty and empty fields are
kept. ``split_plain`` is the quote-blind split at every comma.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field with its leading comma: a quoted run, or anything up to the next comma.
# Possessive repeats keep the match free of recursion, so fields can be of any length.
CSV_FIELD_PATTERN = r',("(?:[^"]++|"")*+(?:"|$)|[^,]*)'


def split_csv(line: Column, sep: str = ",") -> Column:
    """Array of parsed field texts (quotes removed, ``""`` unescaped); ``sep`` is a comma or a semicolon."""
    raw = F.regexp_extract_all(F.concat(F.lit(sep), line), F.lit(CSV_FIELD_PATTERN.replace(",", sep)), 1)
    return F.transform(raw, unquote)


def unquote(field: Column) -> Column:
    """Remove the enclosing quotes of a quoted field and undouble its inner quotes."""
    quoted = F.startswith(field, F.lit('"'))
    closed = quoted & (F.length(field) >= 2) & F.endswith(field, F.lit('"'))
    inner = (F.when(closed, F.substring(field, F.lit(2), F.length(field) - 2))
             .otherwise(F.substring(field, F.lit(2), F.length(field))))
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def split_plain(line: Column, sep: str = ",") -> Column:
    """Split at every ``sep`` ignoring quotes, keeping empty fields."""
    return F.split(line, "\\" + sep if sep in ".^$|?*+()[]{}\\" else sep, -1)


def quote_csv_field(field: Column) -> Column:
    """Write one field for a CSV line: quoted, with quotes doubled, when it
    holds a comma or a double quote; unchanged otherwise."""
    needs = F.contains(field, F.lit(",")) | F.contains(field, F.lit('"'))
    return F.when(needs, F.concat(F.lit('"'), F.replace(field, F.lit('"'), F.lit('""')), F.lit('"'))) \
        .otherwise(field)
